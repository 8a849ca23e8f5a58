WITH current AS (
  SELECT DISTINCT * FROM plays QUALIFY received_at = max(received_at) OVER (PARTITION BY game_id, play_id)),
bearers AS (
  SELECT DISTINCT season, team, player_id, first_week, last_week,
         left(trim(player_name), 1) || '.' || substr(trim(player_name), instr(trim(player_name), ' ') + 1) AS short_name
  FROM rosters WHERE instr(trim(player_name), ' ') > 0),
named AS MATERIALIZED (
  SELECT game_id, play_id, player_id, short_name, replace(p."desc", b.short_name, chr(1)) AS marked
  FROM current p JOIN bearers b
    ON b.season = p.season AND b.team IN (p.home_team, p.away_team) AND p.week BETWEEN b.first_week AND b.last_week
  WHERE contains(p."desc", b.short_name))
SELECT game_id, play_id, short_name, list(DISTINCT player_id ORDER BY player_id) AS player_ids
FROM named WHERE regexp_matches(marked, '(^|[^\p{L}\p{N}''-])\x01($|[^\p{L}\p{N}''-])')
GROUP BY ALL
