WITH last AS (
  SELECT run_id, component, outcome, started_at, ended_at FROM ingest_runs
  ORDER BY started_at DESC NULLS LAST, run_id DESC LIMIT 1
),
f AS (
  SELECT list({'dataset': dataset, 'files': files, 'bytes': bytes} ORDER BY dataset) AS files FROM (
    SELECT dataset, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes FROM source_files
    WHERE run_id = (SELECT run_id FROM last) GROUP BY dataset)
),
s AS (
  SELECT list({'table_fqn': table_fqn, 'row_count': row_count, 'note': note} ORDER BY table_fqn, captured_at, row_count, note, stat_id) AS stats
  FROM table_stats WHERE run_id = (SELECT run_id FROM last)
)
SELECT l.run_id, l.component, l.outcome, l.started_at, l.ended_at, coalesce(f.files, []) AS files, coalesce(s.stats, []) AS stats
FROM last l, f, s
