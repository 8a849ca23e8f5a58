"""Team plans: the team list, season records, week logs, totals, rosters and leaders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import is_blank
from touchline.operators.topk import top_k_per_group
from touchline.plans.common import current_games, current_plays, game_sides, newest_first, team_names
from touchline.sources.tables import RawTables

METRICS = ("passing_yards", "rushing_yards", "receiving_yards", "fantasy_points_ppr")


def player_source(rosters: DataFrame, player_weeks: DataFrame) -> DataFrame:
    """(team, player_id) pairs: rosters, or weekly statistics when rosters name no team.

    Whether rosters carry any team is decided by a probe that stops at the first such row
    (``limit(1)``) before the plan is built; only that one flag reaches the Spark driver."""
    from_rosters = rosters.select(F.col("team"), "player_id").filter(F.col("team").isNotNull())
    from_weeks = player_weeks.select(F.col("recent_team").alias("team"), "player_id").filter(F.col("team").isNotNull())
    has_roster = rosters.filter(F.col("team").isNotNull()).limit(1).count() > 0
    return from_rosters if has_roster else from_weeks


def team_list(t: RawTables, search: str | None = None) -> DataFrame:
    games = current_games(t.schedule_snapshots)
    names = team_names(t.team_seasons)
    people = player_source(t.rosters, t.player_weeks)
    # one row per (game row, code playing in it): a code on both sides counts once
    sides = games.select("game_id", "season", "week",
                         F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"))
    codes = (t.team_seasons.select(F.col("team_abbr").alias("code"))
             .unionByName(sides.select(F.col("team").alias("code")))
             .unionByName(people.select(F.col("team").alias("code")))
             .filter(F.col("code").isNotNull() & (F.col("code") != ""))
             .distinct())
    game_counts = (sides.filter(F.col("team").isNotNull())
                   .groupBy(F.col("team").alias("code"))
                   .agg(F.count(F.lit(1)).alias("games"),
                        F.countDistinct("season", "week").alias("weeks")))
    player_counts = (people.groupBy(F.col("team").alias("code"))
                     .agg(F.countDistinct("player_id").alias("players")))
    out = (codes.join(names, "code", "left")
           .join(game_counts, "code", "left")
           .join(player_counts, "code", "left")
           .select(F.col("code").alias("team_code"), F.coalesce("name", "code").alias("team_name"),
                   F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
                   F.coalesce("weeks", F.lit(0)).cast("bigint").alias("weeks"),
                   F.coalesce("players", F.lit(0)).cast("bigint").alias("players")))
    if search is not None:
        needle = str(search).strip().lower()
        out = out.filter(F.instr(F.lower(F.concat(F.col("team_code"), F.lit(" "), F.col("team_name"))), needle) > 0)
    return out


def list_teams(spark: SparkSession, tables_dir: str, search: str | None = None) -> DataFrame:
    """Every team code seen anywhere with name, games, distinct weeks and players."""
    return team_list(RawTables(spark, tables_dir), search)


def team_explorer(spark: SparkSession, tables_dir: str, search: str | None = None) -> DataFrame:
    """Team count and the sums of the team list's counts."""
    return (team_list(RawTables(spark, tables_dir), search)
            .agg(F.count(F.lit(1)).alias("teams"), F.coalesce(F.sum("games"), F.lit(0)).cast("bigint").alias("games"),
                 F.coalesce(F.sum("weeks"), F.lit(0)).cast("bigint").alias("weeks"),
                 F.coalesce(F.sum("players"), F.lit(0)).cast("bigint").alias("players")))


def season_records(games: DataFrame) -> DataFrame:
    sides = game_sides(games).filter(F.col("team").isNotNull())
    pf, pa = F.col("points_for"), F.col("points_against")
    return (sides.groupBy("team", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(pf > pa).alias("wins"),
                 F.count_if(pf < pa).alias("losses"),
                 F.coalesce(F.sum(pf.cast("bigint")), F.lit(0)).cast("bigint").alias("points_for"),
                 F.coalesce(F.sum(pa.cast("bigint")), F.lit(0)).cast("bigint").alias("points_against")))


def team_season_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and season: games, wins, losses, points for and against."""
    return season_records(current_games(RawTables(spark, tables_dir).schedule_snapshots))


def week_log(games: DataFrame) -> DataFrame:
    return (game_sides(games).filter(F.col("team").isNotNull())
            .select("team", "season", "week", "game_id", "opponent", "points_for", "points_against"))


def team_week_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team one line per game with opponent and points.  A team page shows its lines
    newest first (season, week desc, then game id); the table itself is keyed, not sorted."""
    return week_log(current_games(RawTables(spark, tables_dir).schedule_snapshots))


def team_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team over all seasons: seasons, weeks, points for and against, wins, losses."""
    return totals(current_games(RawTables(spark, tables_dir).schedule_snapshots))


def totals(games: DataFrame) -> DataFrame:
    sides = game_sides(games).filter(F.col("team").isNotNull())
    pf, pa = F.col("points_for"), F.col("points_against")
    return (sides.groupBy("team")
            .agg(F.countDistinct("season").alias("seasons"),
                 F.countDistinct("season", "week").alias("weeks"),
                 F.coalesce(F.sum(pf.cast("bigint")), F.lit(0)).cast("bigint").alias("points_for"),
                 F.coalesce(F.sum(pa.cast("bigint")), F.lit(0)).cast("bigint").alias("points_against"),
                 F.count_if(pf > pa).alias("wins"),
                 F.count_if(pf < pa).alias("losses")))


def roster_preview_df(rosters: DataFrame, k: int = 30) -> DataFrame:
    sort_name = F.coalesce(F.col("player_name"), F.col("player_id"))
    order = [F.col("__sort_name").asc_nulls_last(), F.col("player_id").asc_nulls_last(),
             F.col("first_week").asc_nulls_last(), F.col("position").asc_nulls_last(),
             F.col("jersey_number").asc_nulls_last(), F.col("last_week").asc_nulls_last(),
             F.col("status").asc_nulls_last()]
    top = top_k_per_group(rosters.withColumn("__sort_name", sort_name), ["team", "season"], order, k)
    return top.select("team", "season", F.col("rank").cast("int").alias("rank"), "player_id",
                      F.col("__sort_name").alias("player_name"), "position", "jersey_number")


def roster_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First thirty roster entries of each team and season, by name."""
    return roster_preview_df(RawTables(spark, tables_dir).rosters)


def roster_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per position among each team-season's previewed roster entries."""
    return position_groups(roster_preview_df(RawTables(spark, tables_dir).rosters))


def position_groups(prev: DataFrame) -> DataFrame:
    pos = F.when(is_blank(F.col("position")), F.lit("n/a")).otherwise(F.col("position"))
    return prev.groupBy("team", "season", pos.alias("position")).agg(F.count(F.lit(1)).alias("players"))


def leaders(player_weeks: DataFrame, k: int = 5) -> DataFrame:
    """Top k (player_id, player_name) per team for each metric: one aggregate, an
    unpivot to (metric, value), then one ranking window."""
    sums = (player_weeks.filter(F.col("recent_team").isNotNull())
            .groupBy(F.col("recent_team").alias("team"), "player_id", "player_name")
            .agg(*[F.sum(F.coalesce(F.col(m).cast("double"), F.lit(0.0))).alias(m) for m in METRICS[:3]],
                 F.sum(F.coalesce(F.col(METRICS[3]).cast("decimal(28,10)"), F.lit(0))).cast("double").alias(METRICS[3])))
    long = sums.unpivot(["team", "player_id", "player_name"], list(METRICS), "metric", "value")
    order = [F.col("value").desc_nulls_last(), F.col("player_name").asc_nulls_last(), F.col("player_id").asc_nulls_last()]
    top = top_k_per_group(long, ["team", "metric"], order, k)
    return top.select("team", "metric", F.col("rank").cast("int").alias("rank"), "player_id", "player_name",
                      F.col("value").cast("double").alias("value"))


def team_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team the top five players for passing, rushing, receiving yards and PPR points."""
    return leaders(RawTables(spark, tables_dir).player_weeks)


def team_detail(spark: SparkSession, tables_dir: str, team_code: str | None = None) -> DataFrame:
    """Team page payload, one row per team: list row, twelve newest games, season records,
    week log, totals, roster preview, position groups and leaders as arrays."""
    t = RawTables(spark, tables_dir)
    listing = team_list(t)
    games = current_games(t.schedule_snapshots)
    if team_code is not None:
        code = str(team_code).upper()
        listing = listing.filter(F.col("team_code") == code)
    log = week_log(games)
    newest = top_k_per_group(log, ["team"], [F.col("season").desc_nulls_last(), F.col("week").desc_nulls_last(),
                                             F.col("game_id").asc()], 12)
    newest = newest.groupBy("team").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "game_id", "season", "week", "opponent", "points_for", "points_against"))).alias("recent_games"))
    records = season_records(games).groupBy("team").agg(newest_first(
        ["season"], ["season", "games", "wins", "losses", "points_for", "points_against"]).alias("season_records"))
    weeks = log.groupBy("team").agg(newest_first(
        ["season", "week"], ["season", "week", "game_id", "opponent", "points_for", "points_against"]).alias("week_log"))
    sums = totals(games).select("team", F.struct(
        "seasons", "weeks", "points_for", "points_against", "wins", "losses").alias("totals"))
    preview = roster_preview_df(t.rosters)
    roster = preview.groupBy("team").agg(newest_first(
        ["season"], ["season", "rank", "player_id", "player_name", "position", "jersey_number"]).alias("roster_preview"))
    groups = position_groups(preview).groupBy("team").agg(newest_first(
        ["season"], ["season", "position", "players"]).alias("position_groups"))
    lead = leaders(t.player_weeks).groupBy("team").agg(
        F.array_sort(F.collect_list(F.struct("metric", "rank", "player_id", "player_name", "value"))).alias("leaders"))
    for part in (newest, records, weeks, sums, roster, groups, lead):
        listing = listing.join(part.withColumnRenamed("team", "team_code"), "team_code", "left")
    return listing


def standings(games: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Division standings per season from played games (both scores present).

    Records are one aggregate over game sides; the division of a team is its team_seasons
    row of that season (NULL league, conference and division for teams without one), and the rank
    and games behind are a window over each league's division, a handful of teams. Games behind
    are measured from the team ranked first, so a team with more games but a lower percentage can
    stand at less than zero."""
    sides = game_sides(games).filter(F.col("team").isNotNull() & F.col("points_for").isNotNull()
                                     & F.col("points_against").isNotNull())
    pf, pa = F.col("points_for"), F.col("points_against")
    rec = (sides.groupBy("season", "team")
           .agg(F.count(F.lit(1)).alias("games"), F.count_if(pf > pa).alias("wins"),
                F.count_if(pf < pa).alias("losses"), F.count_if(pf == pa).alias("ties")))
    div = (team_seasons.groupBy(F.col("team_abbr").alias("team"), "season")
           .agg(F.min(F.struct("team_conf", "team_division", "league_id")).alias("d"))
           .select("team", "season", F.col("d.league_id").alias("league_id"), F.col("d.team_conf").alias("team_conf"),
                   F.col("d.team_division").alias("team_division")))
    j = rec.join(div, ["team", "season"], "left")
    pct = F.round((F.col("wins").cast("decimal(20,1)") + F.col("ties") * F.lit(0.5).cast("decimal(2,1)"))
                  / F.col("games"), 3).cast("double")
    w = Window.partitionBy("season", "league_id", "team_conf", "team_division").orderBy(
        F.col("win_pct").desc(), F.col("wins").desc(), F.col("team").asc())
    ranked = j.withColumn("win_pct", pct).withColumn("division_rank", F.row_number().over(w).cast("int"))
    leader_diff = F.first(F.col("wins") - F.col("losses")).over(w)
    behind = ((leader_diff - (F.col("wins") - F.col("losses"))).cast("double") / 2)
    return ranked.select("season", "league_id", "team_conf", "team_division", "team", "games", "wins", "losses", "ties", "win_pct",
                         "division_rank", behind.alias("games_behind"))


def team_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and division: records, win percentage, rank and games behind the leader."""
    t = RawTables(spark, tables_dir)
    return standings(current_games(t.schedule_snapshots), t.team_seasons)


def week_stats(plays: DataFrame) -> DataFrame:
    """Per season, week and team: games, points for and against, and what its offence did.

    Points come from the last play of a game with both totals.  Offence counts the team's current runs and
    passes with a down."""
    columns = ("season", "week", "home_team", "away_team", "posteam", "play_type", "down", "ydstogo", "yards_gained",
               "epa", "total_home_score", "total_away_score")
    current = current_plays(plays, columns)
    home, away = F.col("total_home_score"), F.col("total_away_score")
    final = F.max(F.when(home.isNotNull() & away.isNotNull(), F.struct("play_id", home.alias("home"), away.alias("away"))))
    games = current.groupBy("game_id").agg(final.alias("final"), F.collect_set(F.struct(
        "season", "week", "home_team", "away_team")).alias("pairings"))

    def side(team: str, points_for: str, points_against: str) -> Column:
        return F.struct(F.col(team).alias("team"), F.col(f"final.{points_for}").alias("pf"), F.col(f"final.{points_against}").alias("pa"))

    sides = games.select("game_id", "final", F.inline("pairings")).select("game_id", "season", "week", F.inline(F.array(
        side("home_team", "home", "away"), side("away_team", "away", "home"))))
    results = sides.groupBy("season", "week", "team").agg(
        F.count_distinct("game_id").alias("games"), F.sum("pf").alias("points_for"), F.sum("pa").alias("points_against"))

    def yards(play_type: str) -> Column:
        return F.sum(F.when(F.col("play_type") == play_type, F.col("yards_gained")).otherwise(0))

    third = F.col("down") == 3
    counts = {"plays": F.count(F.lit(1)), "passing_yards": yards("pass"), "rushing_yards": yards("run"),
              "third_downs": F.count_if(third), "third_downs_converted": F.count_if(third & (F.col("yards_gained") >= F.col("ydstogo")))}
    offence = (current.filter(F.col("play_type").isin("pass", "run") & F.col("down").isNotNull())
               .groupBy("season", "week", F.col("posteam").alias("team"))
               .agg(*[c.alias(name) for name, c in counts.items()],
                    F.avg(F.when(F.col("epa").isNotNull(), (F.col("epa") > 0).cast("int"))).alias("success_rate")))
    return results.join(offence, ["season", "week", "team"], "left").select(
        "season", "week", "team", "games", "points_for", "points_against",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts], "success_rate")
