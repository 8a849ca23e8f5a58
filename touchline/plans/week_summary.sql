WITH games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
)
SELECT season, week, count(*) AS games,
       (SELECT count(DISTINCT t) FROM (SELECT unnest([g2.home_team, g2.away_team]) AS t FROM games g2
         WHERE g2.season IS NOT DISTINCT FROM g.season AND g2.week IS NOT DISTINCT FROM g.week)) AS teams,
       list_sort(list(DISTINCT game_id)) AS game_ids
FROM games g GROUP BY season, week
