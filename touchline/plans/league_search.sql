WITH names AS (
  SELECT team_abbr AS code, team_name AS name FROM (
    SELECT team_abbr, team_name, row_number() OVER (PARTITION BY team_abbr ORDER BY season DESC, team_name ASC) AS rn
    FROM team_seasons WHERE team_abbr IS NOT NULL) WHERE rn = 1
), texts AS (
  SELECT 'game' AS kind, g.game_id AS entry_id, CAST(NULL AS BIGINT) AS play_id,
         concat_ws(' ', coalesce(g.game_id, ''), coalesce(CAST(g.season AS VARCHAR), ''), coalesce(CAST(g.week AS VARCHAR), ''),
                   coalesce(g.home_team, ''), coalesce(g.away_team, ''), coalesce(h.name, g.home_team, ''),
                   coalesce(a.name, g.away_team, ''), coalesce(g.stadium, ''), '') AS text
  FROM schedule_snapshots g LEFT JOIN names h ON h.code = g.home_team LEFT JOIN names a ON a.code = g.away_team
  WHERE g.captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
  UNION ALL SELECT 'player', player_id, NULL, unnest([player_id, player_name]) FROM players
  UNION ALL SELECT 'play', game_id, play_id, "desc" FROM (
    SELECT *, rank() OVER (PARTITION BY game_id, play_id ORDER BY received_at DESC) AS r FROM plays) WHERE r = 1
)
SELECT DISTINCT s.search, kind, entry_id, play_id
FROM texts JOIN (SELECT unnest(['dome', 'wade', 'blocked', 'ø.']) AS search) s ON contains(lower(text), lower(trim(s.search)))
