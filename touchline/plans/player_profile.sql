WITH ids AS (SELECT player_id FROM players UNION SELECT player_id FROM rosters UNION SELECT player_id FROM player_weeks),
dim AS (
  SELECT player_id, min(CASE WHEN trim(CAST(birth_date AS VARCHAR)) = '' THEN NULL ELSE CAST(birth_date AS VARCHAR) END) AS birth_date,
         min(CASE WHEN trim(CAST(college AS VARCHAR)) = '' THEN NULL ELSE CAST(college AS VARCHAR) END) AS college,
         min(CASE WHEN trim(CAST(status AS VARCHAR)) = '' THEN NULL ELSE CAST(status AS VARCHAR) END) AS status,
         min(CASE WHEN trim(CAST(height AS VARCHAR)) = '' THEN NULL ELSE CAST(height AS VARCHAR) END) AS height,
         min(CASE WHEN trim(CAST(weight AS VARCHAR)) = '' THEN NULL ELSE CAST(weight AS VARCHAR) END) AS weight,
         min(CASE WHEN trim(CAST(rookie_year AS VARCHAR)) = '' THEN NULL ELSE CAST(rookie_year AS VARCHAR) END) AS rookie_year,
         min(CASE WHEN trim(CAST(draft_team AS VARCHAR)) = '' THEN NULL ELSE CAST(draft_team AS VARCHAR) END) AS draft_team,
         min(CASE WHEN trim(CAST(draft_round AS VARCHAR)) = '' THEN NULL ELSE CAST(draft_round AS VARCHAR) END) AS draft_round,
         min(CASE WHEN trim(CAST(draft_pick AS VARCHAR)) = '' THEN NULL ELSE CAST(draft_pick AS VARCHAR) END) AS draft_pick,
         min(CASE WHEN trim(player_name) = '' THEN NULL ELSE player_name END) AS player_name
  FROM players GROUP BY player_id
),
ros AS (
  SELECT player_id, st AS status, nm AS player_name FROM (
    SELECT player_id, CASE WHEN trim(status) = '' THEN NULL ELSE status END AS st, CASE WHEN trim(player_name) = '' THEN NULL ELSE player_name END AS nm,
           row_number() OVER (PARTITION BY player_id ORDER BY season DESC NULLS LAST, last_week DESC NULLS LAST,
                              CASE WHEN trim(status) = '' THEN NULL ELSE status END DESC NULLS LAST, CASE WHEN trim(player_name) = '' THEN NULL ELSE player_name END DESC NULLS LAST) AS rn
    FROM rosters) WHERE rn = 1
),
wk AS (
  SELECT player_id, nm AS name FROM (
    SELECT player_id, CASE WHEN trim(player_display_name) = '' THEN NULL ELSE player_display_name END AS nm,
           row_number() OVER (PARTITION BY player_id ORDER BY season DESC NULLS LAST, week DESC NULLS LAST,
                              CASE WHEN trim(player_display_name) = '' THEN NULL ELSE player_display_name END DESC NULLS LAST) AS rn
    FROM player_weeks) WHERE rn = 1
)
SELECT i.player_id, coalesce(d.player_name, r.player_name, w.name) AS player_name,
       d.birth_date, d.college, coalesce(d.status, r.status) AS status, d.height, d.weight, d.rookie_year,
       d.draft_team, d.draft_round, d.draft_pick
FROM ids i LEFT JOIN dim d USING (player_id) LEFT JOIN ros r USING (player_id) LEFT JOIN wk w USING (player_id)
