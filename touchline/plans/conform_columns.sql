SELECT game_id, season, week, play_id, qtr AS quarter, posteam, down, ydstogo, yardline_100, "desc" AS description,
       epa, home_team, away_team FROM plays
