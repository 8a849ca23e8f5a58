WITH games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
), sides AS (
  SELECT home_team AS team, season, week, game_id, away_team AS opponent,
         home_score AS points_for, away_score AS points_against FROM games
  UNION ALL
  SELECT away_team AS team, season, week, game_id, home_team AS opponent,
         away_score AS points_for, home_score AS points_against FROM games
)
SELECT team, season, count(*) AS games,
       count(*) FILTER (WHERE points_for > points_against) AS wins,
       count(*) FILTER (WHERE points_for < points_against) AS losses,
       CAST(coalesce(sum(points_for), 0) AS BIGINT) AS points_for,
       CAST(coalesce(sum(points_against), 0) AS BIGINT) AS points_against
FROM sides WHERE team IS NOT NULL GROUP BY team, season
