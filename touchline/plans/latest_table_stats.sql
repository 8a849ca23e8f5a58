WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_fqn ORDER BY captured_at DESC NULLS LAST, stat_id DESC NULLS LAST) AS rn
                 FROM table_stats) WHERE rn = 1
)
SELECT table_fqn, split_part(table_fqn, '.', 1) AS table_schema, split_part(table_fqn, '.', 2) AS table_name,
       captured_at, run_id, row_count, delta_row_count, note FROM newest
