SELECT player_id, recent_team AS team, min(season) AS first_season, max(season) AS last_season,
       count(*) AS rows, max(player_name) AS player_name
FROM player_weeks GROUP BY player_id, recent_team
