WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
),
scored AS (
  SELECT *, lag(total_home_score, 1, 0) OVER w AS ph, lag(total_away_score, 1, 0) OVER w AS pa,
         row_number() OVER w AS pos
  FROM cur WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL
  WINDOW w AS (PARTITION BY game_id ORDER BY play_id, received_at, total_home_score, total_away_score,
                                             qtr NULLS LAST, "desc" NULLS LAST)
),
events AS (
  SELECT game_id, CAST(row_number() OVER (PARTITION BY game_id ORDER BY pos) AS INTEGER) AS seq, play_id, qtr,
         game_seconds_remaining, total_home_score AS home_score, total_away_score AS away_score,
         CAST(total_home_score - ph AS INTEGER) AS home_points, CAST(total_away_score - pa AS INTEGER) AS away_points,
         CASE WHEN total_home_score - ph > 0 AND NOT (total_away_score - pa > 0) THEN home_team
              WHEN total_away_score - pa > 0 AND NOT (total_home_score - ph > 0) THEN away_team END AS scoring_team
  FROM scored WHERE total_home_score <> ph OR total_away_score <> pa
),
st AS (
  SELECT *, CASE WHEN home_score > away_score THEN 'home' WHEN home_score < away_score THEN 'away' ELSE 'tie' END AS state
  FROM events
),
st2 AS (
  SELECT *, lag(state, 1, 'tie') OVER (PARTITION BY game_id ORDER BY seq) AS prev_state,
         last_value(CASE WHEN state <> 'tie' THEN state END IGNORE NULLS) OVER (
           PARTITION BY game_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_lead
  FROM st
)
SELECT game_id, count(*) AS events,
       count(*) FILTER (WHERE state <> 'tie' AND prev_lead IS NOT NULL AND state <> prev_lead) AS lead_changes,
       count(*) FILTER (WHERE state = 'tie' AND prev_state <> 'tie') AS ties_after_lead,
       CAST(greatest(max(home_score - away_score), 0) AS INTEGER) AS max_home_lead,
       CAST(greatest(max(away_score - home_score), 0) AS INTEGER) AS max_away_lead
FROM st2 GROUP BY game_id
