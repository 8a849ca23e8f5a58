SELECT season, count(*) AS row_count FROM plays GROUP BY season ORDER BY season NULLS LAST LIMIT 25
