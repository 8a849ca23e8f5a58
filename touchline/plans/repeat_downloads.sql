WITH f AS (
  SELECT *, coalesce(sha256 = lag(sha256) OVER (PARTITION BY dataset ORDER BY retrieved_at, file_id), false) AS rep
  FROM source_files
)
SELECT dataset, count(*) AS downloads, count(DISTINCT sha256) AS distinct_digests, count(*) FILTER (WHERE rep) AS repeats,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE rep), 0) AS BIGINT) AS repeated_bytes,
       arg_max(retrieved_at, (retrieved_at, file_id)) FILTER (WHERE NOT rep) AS last_change_at
FROM f GROUP BY dataset
