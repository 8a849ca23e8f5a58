WITH reported AS (
  SELECT player_id, season, season_type, week, metric, sum(yards) AS reported
  FROM (SELECT DISTINCT * FROM player_weeks) w,
       LATERAL (VALUES ('passing_yards', w.passing_yards), ('rushing_yards', w.rushing_yards),
                       ('receiving_yards', w.receiving_yards)) m(metric, yards)
  GROUP BY ALL),
current AS (
  SELECT DISTINCT * FROM plays QUALIFY received_at = max(received_at) OVER (PARTITION BY game_id, play_id)),
derived AS (
  SELECT m.player_id, season, season_type, week, metric, sum(coalesce(yards_gained, 0)) AS derived
  FROM current c,
       LATERAL (VALUES ('passing_yards', c.passer_player_id), ('rushing_yards', c.rusher_player_id),
                       ('receiving_yards', c.receiver_player_id)) m(metric, player_id)
  WHERE m.player_id IS NOT NULL GROUP BY ALL)
SELECT player_id, season, season_type, week, metric, CAST(reported AS BIGINT) AS reported, CAST(derived AS BIGINT) AS derived,
       CAST(coalesce(reported, derived) AS BIGINT) AS value,
       CASE WHEN derived IS NULL THEN 'only_reported' WHEN reported IS NULL THEN 'only_derived'
            WHEN reported = derived THEN 'agree' ELSE 'conflict' END AS status
FROM reported FULL JOIN derived USING (player_id, season, season_type, week, metric)
WHERE coalesce(reported, derived) IS NOT NULL
