WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m
), finals AS (
  SELECT game_id, arg_max(total_home_score, (play_id, -total_home_score, -total_away_score)) AS final_home,
         arg_max(total_away_score, (play_id, -total_home_score, -total_away_score)) AS final_away
  FROM cur WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL GROUP BY game_id
), games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
),
g AS (
  SELECT game_id, home_score AS gh, away_score AS ga FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY home_score NULLS LAST, away_score NULLS LAST) AS rn
    FROM games) WHERE rn = 1
),
p AS (SELECT DISTINCT c.game_id, f.final_home, f.final_away FROM cur c LEFT JOIN finals f USING (game_id)),
recon AS (SELECT coalesce(g.game_id, p.game_id) AS game_id, g.gh AS game_home_score, g.ga AS game_away_score,
       p.final_home AS play_home_score, p.final_away AS play_away_score,
       CASE WHEN g.game_id IS NULL THEN 'no_game'
            WHEN p.final_home IS NULL OR p.final_away IS NULL THEN 'no_plays'
            WHEN g.gh IS NOT NULL AND g.ga IS NOT NULL AND g.gh = p.final_home AND g.ga = p.final_away THEN 'match'
            WHEN g.gh IS NOT NULL AND g.ga IS NOT NULL THEN 'mismatch'
            ELSE 'unscored' END AS status
FROM g FULL OUTER JOIN p ON g.game_id = p.game_id
),
pk AS (SELECT count(*) AS n FROM plays GROUP BY game_id, play_id),
gk AS (SELECT count(*) AS n FROM (SELECT * FROM schedule_snapshots WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)) GROUP BY game_id),
tk AS (SELECT count(*) AS n FROM team_seasons GROUP BY season, team_abbr),
q AS (SELECT len(CASE WHEN completions > attempts THEN ['completions_gt_attempts'] ELSE [] END
       || CASE WHEN receptions > targets THEN ['receptions_gt_targets'] ELSE [] END
       || CASE WHEN completions < 0 OR attempts < 0 OR passing_tds < 0 OR interceptions < 0 OR carries < 0
                 OR rushing_tds < 0 OR receptions < 0 OR targets < 0 OR receiving_tds < 0 THEN ['negative_count'] ELSE [] END
       || CASE WHEN recent_team IS NULL THEN ['missing_team'] ELSE [] END) AS nf FROM player_weeks),
m AS (
  SELECT (SELECT coalesce(sum(n), 0) FROM pk) AS p_checked, (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM pk) AS p_failed,
         (SELECT count(*) FROM plays) AS e_checked, (SELECT count(*) FILTER (WHERE epa IS NULL) FROM plays) AS e_failed,
         (SELECT coalesce(sum(n), 0) FROM gk) AS g_checked, (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM gk) AS g_failed,
         (SELECT coalesce(sum(n), 0) FROM tk) AS t_checked, (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM tk) AS t_failed,
         (SELECT count(*) FROM recon) AS r_checked, (SELECT count(*) FILTER (WHERE status = 'mismatch') FROM recon) AS r_failed,
         (SELECT count(*) FROM q) AS q_checked, (SELECT count(*) FILTER (WHERE nf > 0) FROM q) AS q_failed
)
SELECT 'plays_duplicate_key' AS check_name, 'error' AS severity, CAST(p_checked AS BIGINT) AS checked_rows, CAST(p_failed AS BIGINT) AS failed_rows,
       CASE WHEN p_checked = 0 THEN NULL ELSE CAST(round(1 - CAST(p_failed AS DECIMAL(20,0)) / CAST(p_checked AS DECIMAL(20,0)), 4) AS DOUBLE) END AS pass_rate,
       CASE WHEN p_failed = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM m
UNION ALL SELECT 'plays_null_epa' AS check_name, 'warn' AS severity, CAST(e_checked AS BIGINT) AS checked_rows, CAST(e_failed AS BIGINT) AS failed_rows,
       CASE WHEN e_checked = 0 THEN NULL ELSE CAST(round(1 - CAST(e_failed AS DECIMAL(20,0)) / CAST(e_checked AS DECIMAL(20,0)), 4) AS DOUBLE) END AS pass_rate,
       CASE WHEN e_failed = 0 THEN 'pass' ELSE 'warn' END AS outcome FROM m
UNION ALL SELECT 'games_duplicate_key' AS check_name, 'error' AS severity, CAST(g_checked AS BIGINT) AS checked_rows, CAST(g_failed AS BIGINT) AS failed_rows,
       CASE WHEN g_checked = 0 THEN NULL ELSE CAST(round(1 - CAST(g_failed AS DECIMAL(20,0)) / CAST(g_checked AS DECIMAL(20,0)), 4) AS DOUBLE) END AS pass_rate,
       CASE WHEN g_failed = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM m
UNION ALL SELECT 'team_seasons_duplicate_key' AS check_name, 'error' AS severity, CAST(t_checked AS BIGINT) AS checked_rows, CAST(t_failed AS BIGINT) AS failed_rows,
       CASE WHEN t_checked = 0 THEN NULL ELSE CAST(round(1 - CAST(t_failed AS DECIMAL(20,0)) / CAST(t_checked AS DECIMAL(20,0)), 4) AS DOUBLE) END AS pass_rate,
       CASE WHEN t_failed = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM m
UNION ALL SELECT 'games_score_mismatch' AS check_name, 'warn' AS severity, CAST(r_checked AS BIGINT) AS checked_rows, CAST(r_failed AS BIGINT) AS failed_rows,
       CASE WHEN r_checked = 0 THEN NULL ELSE CAST(round(1 - CAST(r_failed AS DECIMAL(20,0)) / CAST(r_checked AS DECIMAL(20,0)), 4) AS DOUBLE) END AS pass_rate,
       CASE WHEN r_failed = 0 THEN 'pass' ELSE 'warn' END AS outcome FROM m
UNION ALL SELECT 'player_weeks_implausible' AS check_name, 'warn' AS severity, CAST(q_checked AS BIGINT) AS checked_rows, CAST(q_failed AS BIGINT) AS failed_rows,
       CASE WHEN q_checked = 0 THEN NULL ELSE CAST(round(1 - CAST(q_failed AS DECIMAL(20,0)) / CAST(q_checked AS DECIMAL(20,0)), 4) AS DOUBLE) END AS pass_rate,
       CASE WHEN q_failed = 0 THEN 'pass' ELSE 'warn' END AS outcome FROM m
