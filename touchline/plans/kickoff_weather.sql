WITH games AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(gametime, '([01][0-9]|2[0-3]):[0-5][0-9]')
      THEN gameday + CAST(gametime || ':00' AS TIME) + INTERVAL 5 HOUR END AS kickoff_at
    FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots))
),
reports AS (SELECT DISTINCT * FROM weather)
SELECT any_value(g.game_id) AS game_id, any_value(g.home_team) AS home_team, any_value(g.kickoff_at) AS kickoff_at,
       count(r.observed_at) AS reports,
       first(r.temperature_c ORDER BY abs(epoch_us(r.observed_at) - epoch_us(g.kickoff_at)), r.observed_at, r.temperature_c)
         FILTER (r.temperature_c IS NOT NULL) AS temperature_c,
       max(r.wind_kph) AS max_wind_kph,
       CAST(round(sum(CAST(r.precipitation_mm AS DECIMAL(28,18))), 1) AS DOUBLE) AS precipitation_mm
FROM games g LEFT JOIN reports r ON r.home_team = g.home_team
  AND r.observed_at BETWEEN g.kickoff_at - INTERVAL 1 HOUR AND g.kickoff_at + INTERVAL 3 HOUR
GROUP BY g.n
