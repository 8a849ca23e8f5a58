WITH games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
)
SELECT (SELECT list_sort(list(DISTINCT season), 'DESC') FROM games WHERE season IS NOT NULL) AS seasons,
       (SELECT list_sort(list(DISTINCT week)) FROM games WHERE week IS NOT NULL) AS weeks,
       (SELECT list_sort(list(DISTINCT game_type)) FROM games WHERE game_type IS NOT NULL) AS season_types,
       (SELECT list_sort(list(DISTINCT c)) FROM (SELECT home_team AS c FROM games UNION ALL SELECT away_team FROM games
              UNION ALL SELECT team_abbr FROM team_seasons) WHERE c IS NOT NULL) AS teams
