WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_fqn ORDER BY captured_at DESC NULLS LAST, stat_id DESC NULLS LAST) AS rn
                 FROM table_stats) WHERE rn = 1
),
ds AS (
  SELECT * FROM (VALUES ('Games', 'core.game', (SELECT count(*) FROM schedule_snapshots)),
                        ('Play-by-play', 'core.pbp', (SELECT count(*) FROM plays)),
                        ('Teams', 'core.team_season', (SELECT count(*) FROM team_seasons)),
                        ('Player week stats', 'core.player_week_stats', (SELECT count(*) FROM player_weeks)),
                        ('Team week stats', NULL, NULL),
                        ('Rosters', 'core.rosters', (SELECT count(*) FROM rosters))) t(dataset, table_fqn, current_rows)
)
SELECT d.dataset, d.table_fqn, d.table_fqn IS NOT NULL AS present, CAST(d.current_rows AS BIGINT) AS current_rows,
       s.row_count AS audited_rows, s.captured_at AS last_seen
FROM ds d LEFT JOIN newest s ON s.table_fqn = d.table_fqn
