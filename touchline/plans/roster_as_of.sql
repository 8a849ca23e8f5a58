SELECT w.player_id, w.season, w.week, w.recent_team, r.team AS roster_team, r.team = w.recent_team AS matches
FROM player_weeks w LEFT JOIN rosters r
  ON r.player_id = w.player_id AND r.season = w.season AND r.first_week <= w.week AND w.week <= r.last_week
