WITH r AS (SELECT DISTINCT * FROM player_weeks),
l AS (SELECT *, 'Week ' || coalesce(CAST(week AS VARCHAR), 'n/a') || ' vs ' || coalesce(CAST(opponent_team AS VARCHAR), 'n/a') || ': ' || coalesce(CAST(passing_yards AS VARCHAR), 'n/a') || ' pass, ' || coalesce(CAST(rushing_yards AS VARCHAR), 'n/a') || ' rush, ' || coalesce(CAST(receiving_yards AS VARCHAR), 'n/a') || ' rec, ' || coalesce(CAST(CAST(round(CAST(fantasy_points_ppr AS DECIMAL(30,10)), 2) AS DECIMAL(30,2)) AS VARCHAR), 'n/a') || ' PPR' AS line FROM r),
head AS (
  SELECT player_id, season, coalesce(player_display_name, '') || ' (' || coalesce("position", '') || ', ' || coalesce(recent_team, '')
         || ') season ' || coalesce(CAST(season AS VARCHAR), '') AS header FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY week DESC NULLS LAST, recent_team ASC NULLS LAST,
                                  player_display_name NULLS FIRST, "position" NULLS FIRST) AS rn FROM r) WHERE rn = 1
),
body AS (
  SELECT player_id, season, count(*) AS weeks,
         string_agg(line, chr(10) ORDER BY week NULLS LAST, opponent_team NULLS LAST, fantasy_points_ppr NULLS LAST, line) AS b
  FROM l GROUP BY player_id, season
)
SELECT b.player_id, b.season, b.weeks, h.header || chr(10) || b.b AS doc_text
FROM body b JOIN head h ON h.player_id = b.player_id AND h.season IS NOT DISTINCT FROM b.season
