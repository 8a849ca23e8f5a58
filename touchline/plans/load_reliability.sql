WITH decisive AS (
  SELECT component, started_at, run_id, outcome,
         lag(outcome) OVER (PARTITION BY component ORDER BY started_at, run_id, outcome) AS previous
  FROM ingest_runs WHERE outcome IN ('ok', 'fail')
),
begun AS (SELECT * FROM decisive WHERE outcome = 'fail' AND previous IS DISTINCT FROM 'fail'),
outages AS (
  SELECT b.component, b.started_at, (SELECT min(d.started_at) FROM decisive d WHERE d.component IS NOT DISTINCT FROM b.component
    AND d.outcome = 'ok' AND (d.started_at, d.run_id) > (b.started_at, b.run_id)) AS recovered_at
  FROM begun b
),
per_component AS (
  SELECT component, count(*) AS outages, bool_or(recovered_at IS NULL) AS outage_open,
         avg(epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS mean_recovery_seconds
  FROM outages GROUP BY component
)
SELECT r.*, coalesce(o.outages, 0) AS outages, coalesce(o.outage_open, false) AS outage_open, o.mean_recovery_seconds
FROM (SELECT component, count(*) AS runs, count(*) FILTER (outcome = 'ok') / count(*) AS success_rate,
             count(*) FILTER (outcome = 'partial') / count(*) AS partial_rate, coalesce(sum(retry_count), 0) / count(*) AS retry_pressure
      FROM ingest_runs GROUP BY component) r
LEFT JOIN per_component o ON o.component IS NOT DISTINCT FROM r.component
