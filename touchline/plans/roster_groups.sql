WITH preview AS (
  SELECT team, season, CAST(rn AS INTEGER) AS rank, player_id, sort_name AS player_name, position, jersey_number FROM (
    SELECT *, coalesce(player_name, player_id) AS sort_name,
           row_number() OVER (PARTITION BY team, season ORDER BY coalesce(player_name, player_id) NULLS LAST,
                              player_id NULLS LAST, first_week NULLS LAST, position NULLS LAST, jersey_number NULLS LAST,
                              last_week NULLS LAST, status NULLS LAST) AS rn
    FROM rosters) WHERE rn <= 30
)
SELECT team, season, CASE WHEN position IS NULL OR trim(position) = '' THEN 'n/a' ELSE position END AS position,
       count(*) AS players
FROM preview GROUP BY ALL
