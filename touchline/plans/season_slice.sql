SELECT * FROM player_weeks WHERE season >= 2011
