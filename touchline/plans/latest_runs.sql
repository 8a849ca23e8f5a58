SELECT CAST(row_number() OVER (ORDER BY started_at DESC NULLS LAST, component NULLS LAST, run_id NULLS LAST) AS INTEGER) AS rank,
       run_id, started_at, component, source, outcome,
       CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000) AS BIGINT) AS duration_ms,
       counts_json, error_class, error_message
FROM ingest_runs ORDER BY started_at DESC NULLS LAST, component NULLS LAST, run_id NULLS LAST LIMIT 25
