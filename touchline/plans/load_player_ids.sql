WITH claims AS (
  SELECT DISTINCT * FROM player_id_map WHERE valid_to IS NULL OR valid_to >= valid_from),
days AS (
  SELECT source, external_id, valid_from AS day FROM claims
  UNION SELECT source, external_id, CAST(valid_to + INTERVAL 1 DAY AS DATE) FROM claims WHERE valid_to IS NOT NULL),
held AS (
  SELECT d.*, (SELECT list(DISTINCT c.player_id ORDER BY c.player_id) FROM claims c
               WHERE c.source = d.source AND c.external_id = d.external_id AND c.valid_from <= d.day
                 AND (c.valid_to IS NULL OR c.valid_to >= d.day)) AS player_ids
  FROM days d),
changes AS (
  SELECT * FROM held QUALIFY player_ids IS DISTINCT FROM lag(player_ids) OVER (PARTITION BY source, external_id ORDER BY day)),
runs AS (
  SELECT *, CAST(lead(day) OVER (PARTITION BY source, external_id ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to FROM changes)
SELECT source, external_id, day AS valid_from, valid_to, player_ids,
       CASE WHEN len(player_ids) = 1 THEN 'published' ELSE 'quarantined' END AS status
FROM runs WHERE player_ids IS NOT NULL
