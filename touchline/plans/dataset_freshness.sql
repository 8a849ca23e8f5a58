WITH ok AS (
  SELECT component, run_id, ended_at FROM (
    SELECT *, row_number() OVER (PARTITION BY component ORDER BY ended_at DESC NULLS LAST, run_id DESC) AS rn
    FROM ingest_runs WHERE outcome = 'ok') WHERE rn = 1
),
ref_time AS (SELECT max(started_at) AS t FROM ingest_runs),
c AS (SELECT component, count(*) AS runs, count(*) FILTER (WHERE outcome = 'fail') AS failed_runs FROM ingest_runs GROUP BY component)
SELECT c.component, ok.run_id AS latest_ok_run_id, ok.ended_at AS latest_ok_at,
       CAST(trunc((epoch_us((SELECT t FROM ref_time)) - epoch_us(ok.ended_at)) / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN ok.run_id IS NULL THEN 'never'
            WHEN trunc((epoch_us((SELECT t FROM ref_time)) - epoch_us(ok.ended_at)) / 1000000) <= 604800 THEN 'fresh' ELSE 'stale' END AS status,
       c.runs, c.failed_runs
FROM c LEFT JOIN ok USING (component)
