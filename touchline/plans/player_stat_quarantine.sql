SELECT player_id, season, week, season_type, recent_team, failed FROM (
  SELECT *, CASE WHEN completions > attempts THEN ['completions_gt_attempts'] ELSE [] END
       || CASE WHEN receptions > targets THEN ['receptions_gt_targets'] ELSE [] END
       || CASE WHEN completions < 0 OR attempts < 0 OR passing_tds < 0 OR interceptions < 0 OR carries < 0
                 OR rushing_tds < 0 OR receptions < 0 OR targets < 0 OR receiving_tds < 0 THEN ['negative_count'] ELSE [] END
       || CASE WHEN recent_team IS NULL THEN ['missing_team'] ELSE [] END AS failed FROM player_weeks) WHERE len(failed) > 0
