SELECT game_id, captured_at, md5(coalesce(CAST(game_id AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(season AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(game_type AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(week AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(gameday AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(gametime AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(away_team AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(away_score AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(home_team AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(home_score AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(location AS VARCHAR), '<NULL>') || '§' || coalesce(CAST(stadium AS VARCHAR), '<NULL>')) AS fingerprint FROM schedule_snapshots
