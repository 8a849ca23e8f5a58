WITH d AS (
  SELECT game_id, time_of_day,
         CAST(trunc((epoch_us(received_at) - epoch_us(time_of_day)) / 1000000) AS BIGINT) AS delay
  FROM plays
)
SELECT game_id,
       count(*) FILTER (WHERE time_of_day IS NOT NULL AND delay > 3600) AS late_rows,
       max(CASE WHEN time_of_day IS NOT NULL AND delay > 3600 THEN delay END) AS max_delay_seconds,
       count(*) AS total_rows
FROM d GROUP BY game_id HAVING late_rows > 0
