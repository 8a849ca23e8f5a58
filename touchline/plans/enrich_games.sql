WITH games AS (
  SELECT DISTINCT * FROM schedule_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM schedule_snapshots)
), names AS (
  SELECT team_abbr AS code, team_name AS name FROM (
    SELECT team_abbr, team_name,
           row_number() OVER (PARTITION BY team_abbr ORDER BY season DESC, team_name ASC) AS rn
    FROM team_seasons WHERE team_abbr IS NOT NULL) WHERE rn = 1
), enriched AS (
  SELECT g.game_id, g.season, g.game_type AS season_type, g.week, g.gameday, g.gametime AS kickoff,
         g.stadium AS venue, g.home_team, g.away_team, g.home_score, g.away_score,
         coalesce(hn.name, g.home_team) AS home_team_name, coalesce(an.name, g.away_team) AS away_team_name,
         coalesce(g.away_team, '') || ' @ ' || coalesce(g.home_team, '') AS matchup,
         CASE WHEN g.home_score IS NULL AND g.away_score IS NULL THEN ''
              ELSE trim(coalesce(CAST(g.away_score AS VARCHAR), '') || ' - ' || coalesce(CAST(g.home_score AS VARCHAR), '')) END AS score_text,
         CASE WHEN g.home_score > g.away_score THEN g.home_team WHEN g.away_score > g.home_score THEN g.away_team END AS winner,
         CASE WHEN g.home_score > g.away_score THEN coalesce(hn.name, g.home_team)
              WHEN g.away_score > g.home_score THEN coalesce(an.name, g.away_team) END AS winner_name,
         CAST(abs(g.home_score - g.away_score) AS INTEGER) AS margin
  FROM games g LEFT JOIN names hn ON hn.code = g.home_team LEFT JOIN names an ON an.code = g.away_team
)
SELECT * FROM enriched
