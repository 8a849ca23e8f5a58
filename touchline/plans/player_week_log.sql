SELECT player_id, season, week, season_type, recent_team AS team, opponent_team AS opponent,
       passing_yards, rushing_yards, receiving_yards, fantasy_points_ppr FROM player_weeks
