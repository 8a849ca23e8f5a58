WITH names AS (
  SELECT team_abbr AS code, team_name AS name FROM (
    SELECT team_abbr, team_name,
           row_number() OVER (PARTITION BY team_abbr ORDER BY season DESC, team_name ASC) AS rn
    FROM team_seasons WHERE team_abbr IS NOT NULL) WHERE rn = 1
)
SELECT (SELECT list_sort(list(DISTINCT season), 'DESC') FROM player_weeks WHERE season IS NOT NULL) AS seasons,
       (SELECT coalesce(list_sort(list(DISTINCT "position")), []) FROM player_weeks WHERE "position" IS NOT NULL AND "position" <> '') AS positions,
       (SELECT list({'code': code, 'name': coalesce(n.name, code)} ORDER BY code)
          FROM (SELECT DISTINCT recent_team AS code FROM player_weeks WHERE recent_team IS NOT NULL) c
          LEFT JOIN names n USING (code)) AS teams
