WITH pw AS (SELECT * FROM player_weeks), agg AS (
  SELECT player_id,
         count(DISTINCT season) AS seasons, min(season) AS first_season, count(*) AS rows,
         CAST(sum(coalesce(passing_yards, 0)) AS BIGINT) AS passing_yards,
         CAST(sum(coalesce(rushing_yards, 0)) AS BIGINT) AS rushing_yards,
         CAST(sum(coalesce(receiving_yards, 0)) AS BIGINT) AS receiving_yards,
         CAST(sum(coalesce(CAST(fantasy_points_ppr AS DECIMAL(28,10)), 0)) AS DOUBLE) AS fantasy_points_ppr,
         CAST(sign(sum(coalesce(CAST(fantasy_points_ppr AS DECIMAL(28,10)), 0))) * ((abs(CAST(sum(coalesce(CAST(fantasy_points_ppr AS DECIMAL(28,10)), 0)) * 10000000000 AS HUGEINT)) * 200 + count(*) * CAST(10000000000 AS HUGEINT)) // (2 * count(*) * CAST(10000000000 AS HUGEINT))) AS DOUBLE) / 100 AS ppr_per_row,
         min(player_name) AS min_name
  FROM pw GROUP BY player_id
),
latest AS (
  SELECT * FROM (
    SELECT player_id, player_name, recent_team AS team, position, season AS latest_season, week AS latest_week,
           row_number() OVER (PARTITION BY player_id ORDER BY season DESC NULLS LAST, week DESC NULLS LAST,
                              recent_team ASC NULLS LAST, player_name ASC NULLS LAST, position ASC NULLS FIRST) AS rn
    FROM pw) WHERE rn = 1
),
players_agg AS (
  SELECT a.player_id, coalesce(l.player_name, a.min_name) AS player_name, l.team, l.position, l.latest_season,
         l.latest_week, a.seasons, a.first_season, a.rows, a.passing_yards, a.rushing_yards, a.receiving_yards,
         a.fantasy_points_ppr, a.ppr_per_row
  FROM agg a JOIN latest l USING (player_id)
)
SELECT CAST(row_number() OVER (ORDER BY player_name NULLS LAST, player_id NULLS LAST) AS INTEGER) AS rank, *
FROM players_agg ORDER BY player_name NULLS LAST, player_id NULLS LAST LIMIT 200
