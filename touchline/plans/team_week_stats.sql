WITH cur AS (
  SELECT DISTINCT p.* FROM plays p
  JOIN (SELECT game_id, play_id, max(received_at) AS m FROM plays GROUP BY game_id, play_id) t
    ON p.game_id = t.game_id AND p.play_id = t.play_id AND p.received_at = t.m),
final AS (
  SELECT game_id, total_home_score AS h, total_away_score AS a FROM cur
  WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY play_id DESC, total_home_score DESC, total_away_score DESC) = 1),
sides AS (
  SELECT DISTINCT season, week, game_id, home_team AS team, 'home' AS side, away_team AS opponent FROM cur
  UNION ALL
  SELECT DISTINCT season, week, game_id, away_team, 'away', home_team FROM cur),
results AS (
  SELECT season, week, team, count(DISTINCT game_id) AS games,
         sum(CASE side WHEN 'home' THEN h ELSE a END)::BIGINT AS points_for,
         sum(CASE side WHEN 'home' THEN a ELSE h END)::BIGINT AS points_against
  FROM sides LEFT JOIN final USING (game_id) GROUP BY ALL),
offence AS (SELECT * FROM cur WHERE play_type IN ('pass', 'run') AND down IS NOT NULL)
SELECT r.season, r.week, r.team, any_value(games) AS games, any_value(points_for) AS points_for,
       any_value(points_against) AS points_against, count(o.play_id) AS plays,
       coalesce(sum(yards_gained) FILTER (play_type = 'pass'), 0)::BIGINT AS passing_yards,
       coalesce(sum(yards_gained) FILTER (play_type = 'run'), 0)::BIGINT AS rushing_yards,
       count(*) FILTER (down = 3) AS third_downs,
       count(*) FILTER (down = 3 AND yards_gained >= ydstogo) AS third_downs_converted,
       avg((epa > 0)::INT) AS success_rate
FROM results r LEFT JOIN offence o ON o.season = r.season AND o.week = r.week AND o.posteam = r.team
GROUP BY r.season, r.week, r.team
