WITH ranked AS (
  SELECT DISTINCT *, max(reported_at) OVER (PARTITION BY season, week, team, external_id) AS newest FROM injury_reports),
latest AS (
  SELECT season, week, team, external_id, reported_at, min(lower(trim(status))) AS status, min(body_part) AS body_part
  FROM ranked WHERE reported_at = newest GROUP BY ALL),
named AS (
  SELECT l.*, (SELECT count(DISTINCT m.player_id) FROM player_id_map m
               WHERE m.source = 'wire' AND m.external_id = l.external_id AND l.reported_at::DATE >= m.valid_from
                 AND (m.valid_to IS NULL OR l.reported_at::DATE <= m.valid_to)) AS players,
         (SELECT min(m.player_id) FROM player_id_map m
          WHERE m.source = 'wire' AND m.external_id = l.external_id AND l.reported_at::DATE >= m.valid_from
            AND (m.valid_to IS NULL OR l.reported_at::DATE <= m.valid_to)) AS smallest
  FROM latest l)
SELECT season, week, team, external_id, reported_at, status, body_part,
       CASE players WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS resolution,
       CASE WHEN players = 1 THEN smallest END AS player_id,
       CASE WHEN players = 1 THEN EXISTS (SELECT 1 FROM player_weeks w WHERE w.player_id = smallest
                                          AND w.season = n.season AND w.week = n.week) END AS played
FROM named n
