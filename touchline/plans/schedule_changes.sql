WITH seen AS (
  SELECT game_id, captured_at, min(gameday) AS gameday, min(gametime) AS gametime, min(nullif(trim(stadium), '')) AS stadium
  FROM schedule_snapshots WHERE captured_at IS NOT NULL GROUP BY game_id, captured_at
),
known AS (
  SELECT game_id, captured_at, last_value(gameday IGNORE NULLS) OVER w AS gameday,
         last_value(gametime IGNORE NULLS) OVER w AS gametime, last_value(stadium IGNORE NULLS) OVER w AS stadium
  FROM seen WINDOW w AS (PARTITION BY game_id ORDER BY captured_at ROWS UNBOUNDED PRECEDING)
),
pairs AS (
  SELECT captured_at AS a, lead(captured_at) OVER (ORDER BY captured_at) AS b
  FROM (SELECT DISTINCT captured_at FROM schedule_snapshots WHERE captured_at IS NOT NULL)
)
SELECT a AS captured_from, b AS captured_to, o.game_id, o.gameday AS old_gameday, n.gameday AS new_gameday,
       o.gametime AS old_gametime, n.gametime AS new_gametime, o.stadium AS old_stadium, n.stadium AS new_stadium,
       coalesce(o.gameday <> n.gameday, false) OR coalesce(o.gametime <> n.gametime, false) AS kickoff_changed,
       coalesce(o.stadium <> n.stadium, false) AS stadium_changed
FROM pairs JOIN known o ON o.captured_at = a JOIN known n ON n.captured_at = b AND n.game_id IS NOT DISTINCT FROM o.game_id
WHERE o.gameday <> n.gameday OR o.gametime <> n.gametime OR o.stadium <> n.stadium
