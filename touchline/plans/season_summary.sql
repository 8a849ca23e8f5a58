WITH games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
),
ov AS (SELECT season, game_type AS season_type, week, count(*) AS games FROM games GROUP BY season, game_type, week),
types AS (
  SELECT season, coalesce(season_type, 'UNK') AS k,
         coalesce(list_sort(list(DISTINCT week) FILTER (WHERE week IS NOT NULL)), []) AS weeks
  FROM ov GROUP BY season, coalesce(season_type, 'UNK')
),
tmap AS (SELECT season, map(list(k), list(weeks)) AS weeks_by_type FROM types GROUP BY season)
SELECT o.season, CAST(sum(games) AS BIGINT) AS games, count(*) AS slots,
       coalesce(list_sort(list(DISTINCT season_type) FILTER (WHERE season_type IS NOT NULL)), []) AS season_types,
       any_value(t.weeks_by_type) AS weeks_by_type
FROM ov o LEFT JOIN tmap t ON t.season IS NOT DISTINCT FROM o.season GROUP BY o.season
