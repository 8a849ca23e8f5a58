"""Player plans: the player list and search, facets, profiles, histories and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import exact_double_sum, is_blank, round_half_away
from touchline.operators.latest import distinct_rows
from touchline.operators.topk import ranked_top_k, top_k_per_group
from touchline.plans.common import newest_first, team_names
from touchline.plans.teams import METRICS
from touchline.sources.tables import RawTables

LIST_COLUMNS = ["player_id", "player_name", "team", "position", "latest_season", "latest_week", "seasons",
                "first_season", "rows", "passing_yards", "rushing_yards", "receiving_yards", "fantasy_points_ppr",
                "ppr_per_row"]


def _latest_row_key() -> Column:
    """Struct whose minimum is the latest weekly row: season desc, week desc, team asc,
    NULLs last, then name asc."""
    return F.struct(F.col("season").isNull().alias("s_null"), (-F.col("season")).alias("s"),
                    F.col("week").isNull().alias("w_null"), (-F.col("week")).alias("w"),
                    F.col("recent_team").isNull().alias("t_null"), F.col("recent_team").alias("t"),
                    F.col("player_name").isNull().alias("n_null"), F.col("player_name").alias("n"),
                    F.col("position").alias("position"))


def search_filter(df: DataFrame, q: str) -> DataFrame:
    """Rows whose lower-cased id, name or team is LIKE %q% ('%' and '_' stay wildcards;
    a backslash is an ordinary character)."""
    pattern = "%" + str(q).lower().replace("!", "!!") + "%"
    lit = F.lit(pattern)
    return df.filter(F.like(F.lower(F.col("player_id")), lit, F.lit("!"))
                     | F.like(F.lower(F.col("player_name")), lit, F.lit("!"))
                     | F.like(F.lower(F.col("recent_team")), lit, F.lit("!")))


def aggregate_players(rows: DataFrame) -> DataFrame:
    """Per player career aggregates and the name, team and position of the latest row.

    One object-hash aggregate with map-side combine and a single exchange: the latest row
    is a ``min`` over a struct key, distinct seasons a per-player set (at most one entry
    per season) instead of a distinct-rewrite that would add a second shuffle."""
    return listed_players(rows.groupBy("player_id").agg(
        F.size(F.collect_set("season")).cast("bigint").alias("seasons"), F.min("season").alias("first_season"),
        F.count(F.lit(1)).alias("rows"), *yard_sums(), ppr_sum().alias("__ppr"), latest_row().alias("__latest"),
        F.min("player_name").alias("__min_name")))


def yard_sums() -> list[Column]:
    return [F.sum(F.coalesce(F.col(m).cast("bigint"), F.lit(0))).alias(m) for m in METRICS[:3]]


def ppr_sum() -> Column:
    return F.sum(F.coalesce(F.col("fantasy_points_ppr").cast("decimal(28,10)"), F.lit(0)))


def latest_row() -> Column:
    """Aggregate: what the list shows of a player's latest weekly row."""
    return F.min(F.struct(_latest_row_key().alias("k"), F.col("player_name").alias("player_name"),
                          F.col("recent_team").alias("team"), F.col("position").alias("position"),
                          F.col("season").alias("season"), F.col("week").alias("week")))


def listed_players(agg: DataFrame) -> DataFrame:
    """The columns of the player list from the aggregates of each player."""
    return agg.select(
        "player_id", F.coalesce(F.col("__latest.player_name"), F.col("__min_name")).alias("player_name"),
        F.col("__latest.team").alias("team"), F.col("__latest.position").alias("position"),
        F.col("__latest.season").alias("latest_season"), F.col("__latest.week").alias("latest_week"),
        "seasons", "first_season", "rows", *METRICS[:3],
        F.col("__ppr").cast("double").alias("fantasy_points_ppr"),
        round_half_away(F.col("__ppr") / F.col("rows"), 2).alias("ppr_per_row"))


def sort_order(sort: str | None) -> list[Column]:
    tail = [F.col("player_name").asc_nulls_last(), F.col("player_id").asc_nulls_last()]
    if sort == "latest":
        return [F.col("latest_season").desc_nulls_last(), F.col("latest_week").desc_nulls_last()] + tail
    if sort in METRICS:
        return [F.col(sort).desc_nulls_last()] + tail
    return tail


def filter_player_rows(rows: DataFrame, team=None, position=None, season=None, search=None) -> DataFrame:
    if team is not None:
        rows = rows.filter(F.col("recent_team") == str(team).upper())
    if position is not None:
        rows = rows.filter(F.upper(F.col("position")) == str(position).upper())
    if season is not None:
        rows = rows.filter(F.col("season") == int(season))
    if search is not None:
        rows = search_filter(rows, search)
    return rows


def list_players_df(player_weeks: DataFrame, search=None, limit: int = 200, team=None, position=None,
                    season=None, sort: str | None = "player_name") -> DataFrame:
    agg = aggregate_players(filter_player_rows(player_weeks, team, position, season, search))
    top = ranked_top_k(agg, sort_order(sort), int(limit))
    return top.select(F.col("rank").cast("int").alias("rank"), *LIST_COLUMNS)


def list_players(spark: SparkSession, tables_dir: str, search=None, limit: int = 200, team=None, position=None,
                 season=None, sort: str | None = "player_name") -> DataFrame:
    """Browse players: filters first, then career aggregates, sorted, up to ``limit``."""
    return list_players_df(RawTables(spark, tables_dir).player_weeks, search, limit, team, position, season, sort)


def player_search_rank(spark: SparkSession, tables_dir: str, q: str = "an", sort: str = "fantasy_points_ppr",
                       limit: int = 200) -> DataFrame:
    """Players whose id, name or team contains ``q``, ranked by a metric."""
    df = list_players_df(RawTables(spark, tables_dir).player_weeks, search=q, limit=limit, sort=sort)
    return df.select("rank", "player_id", "player_name", "team", "rows", *METRICS)


def players_from_roster(spark: SparkSession, tables_dir: str, team=None, position=None) -> DataFrame:
    """Fallback player list from rosters: one row per roster row, counts 0, metrics NULL."""
    r = RawTables(spark, tables_dir).rosters
    if team is not None:
        r = r.filter(F.col("team") == team)
    if position is not None:
        r = r.filter(F.col("position") == position)
    return r.select("player_id", "player_name", "team", "position", F.col("season").alias("latest_season"),
                    F.lit(None).cast("int").alias("latest_week"), F.lit(0).cast("bigint").alias("seasons"),
                    F.lit(0).cast("bigint").alias("rows"), F.lit(None).cast("int").alias("first_season"),
                    *[F.lit(None).cast("bigint").alias(m) for m in METRICS[:3]],
                    F.lit(None).cast("double").alias("fantasy_points_ppr"),
                    F.lit(None).cast("double").alias("ppr_per_row")).select(*LIST_COLUMNS)


def player_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: seasons (desc), non-empty positions and teams with names."""
    t = RawTables(spark, tables_dir)
    pw = t.player_weeks
    team_type = "struct<code:string,name:string>"
    teams = (pw.select(F.col("recent_team").alias("code")).filter(F.col("code").isNotNull()).distinct()
             .join(team_names(t.team_seasons), "code", "left")
             .select(F.lit(None).cast("int").alias("season"), F.lit(None).cast("string").alias("position"),
                     F.struct("code", F.coalesce("name", "code").alias("name")).alias("team")))
    values = pw.select("season", "position", F.lit(None).cast(team_type).alias("team")).unionByName(teams)
    return values.agg(F.sort_array(F.collect_set("season"), asc=False).alias("seasons"),
                      F.sort_array(F.collect_set(F.when(F.col("position") != "", F.col("position")))).alias("positions"),
                      F.sort_array(F.collect_list("team")).alias("teams"))


def player_explorer(spark: SparkSession, tables_dir: str, search=None, limit: int = 200, team=None, position=None,
                    season=None, sort: str | None = "player_name") -> DataFrame:
    """Summary of the player browser's limited result."""
    listed = list_players(spark, tables_dir, search, limit, team, position, season, sort)
    return listed.agg(F.count(F.lit(1)).alias("players"), F.countDistinct("team").alias("teams"),
                      F.countDistinct("position").alias("positions"),
                      F.countDistinct("latest_season").alias("latest_seasons"))


PROFILE_ATTRS = ("birth_date", "college", "status", "height", "weight", "rookie_year", "draft_team", "draft_round",
                 "draft_pick")


def _text(c: Column) -> Column:
    """Attribute as text; blank (NULL or empty after trim) becomes NULL."""
    s = c.cast("string")
    return F.when(is_blank(s), F.lit(None)).otherwise(s)


def profiles(players: DataFrame, rosters: DataFrame, player_weeks: DataFrame) -> DataFrame:
    """Per player, each attribute from the first source with a non-blank value:
    dimension, newest roster row, newest weekly row.  When the dimension repeats a player,
    each attribute takes the smallest non-blank value among those rows."""
    dim = (players.groupBy("player_id")
           .agg(F.struct(*[F.min(_text(F.col(a))).alias(a) for a in PROFILE_ATTRS],
                         F.min(_text(F.col("player_name"))).alias("player_name")).alias("d")))
    ros = (rosters.groupBy("player_id")
           .agg(F.max(F.struct(F.col("season"), F.col("last_week"), _text(F.col("status")).alias("status"),
                               _text(F.col("player_name")).alias("player_name"))).alias("r")))
    wk = (player_weeks.groupBy("player_id")
          .agg(F.max(F.struct(F.col("season"), F.col("week"),
                              _text(F.col("player_display_name")).alias("name"))).alias("w")))
    ids = (players.select("player_id").unionByName(rosters.select("player_id"))
           .unionByName(player_weeks.select("player_id")).distinct())
    j = ids.join(dim, "player_id", "left").join(ros, "player_id", "left").join(wk, "player_id", "left")
    cols = [F.coalesce(F.col("d.player_name"), F.col("r.player_name"), F.col("w.name")).alias("player_name")]
    for a in PROFILE_ATTRS:
        cols.append((F.coalesce(F.col("d.status"), F.col("r.status")) if a == "status" else F.col(f"d.{a}")).alias(a))
    return j.select("player_id", *cols)


def player_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's profile from dimension, roster and newest weekly row."""
    t = RawTables(spark, tables_dir)
    return profiles(t.players, t.rosters, t.player_weeks)


def team_history(player_weeks: DataFrame) -> DataFrame:
    return (player_weeks.groupBy("player_id", F.col("recent_team").alias("team"))
            .agg(F.min("season").alias("first_season"), F.max("season").alias("last_season"),
                 F.count(F.lit(1)).alias("rows"), F.max("player_name").alias("player_name")))


def player_team_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and team: first and last season, weekly rows and name (a player page
    shows them by last season desc, then team)."""
    return team_history(RawTables(spark, tables_dir).player_weeks)


def week_log(player_weeks: DataFrame) -> DataFrame:
    return player_weeks.select("player_id", "season", "week", "season_type", F.col("recent_team").alias("team"),
                               F.col("opponent_team").alias("opponent"), *METRICS)


def player_week_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's weekly lines (a player page shows them newest first)."""
    return week_log(RawTables(spark, tables_dir).player_weeks)


def season_totals(player_weeks: DataFrame) -> DataFrame:
    return (player_weeks.groupBy("player_id", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 *[F.sum(F.coalesce(F.col(m).cast("bigint"), F.lit(0))).alias(m) for m in METRICS[:3]],
                 F.sum(F.coalesce(F.col("fantasy_points_ppr").cast("decimal(28,10)"), F.lit(0))).cast("double")
                 .alias("fantasy_points_ppr")))


def player_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and season: weekly rows as games and the four metric sums."""
    return season_totals(RawTables(spark, tables_dir).player_weeks)


# Career total labels in display order, and the labels each position shows first.
CAREER_LABELS = [("passing_yards", "Passing Yards"), ("rushing_yards", "Rushing Yards"),
                 ("receiving_yards", "Receiving Yards"), ("fantasy_points_ppr", "Fantasy PPR")]
PREFERRED_LABELS = {
    "QB": ["Passing Yards", "Fantasy PPR", "Rushing Yards"],
    "RB": ["Rushing Yards", "Receiving Yards", "Fantasy PPR"],
    "WR": ["Receiving Yards", "Fantasy PPR", "Rushing Yards"],
    "TE": ["Receiving Yards", "Fantasy PPR"],
    "K": ["Fantasy PPR"],
}


def career_totals(player_weeks: DataFrame) -> DataFrame:
    agg = aggregate_players(player_weeks)
    long = agg.select("player_id", "position", F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(i).alias("natural"), F.col(m).cast("double").alias("value"))
        for i, (m, label) in enumerate(CAREER_LABELS)])).alias("x"))
    pref = F.create_map(*[x for pos, labels in PREFERRED_LABELS.items()
                          for x in (F.lit(pos), F.array(*[F.lit(lb) for lb in labels]))])
    preferred = F.coalesce(F.element_at(pref, F.col("position")), F.array().cast("array<string>"))
    pos_in_pref = F.array_position(preferred, F.col("x.label"))
    order_key = F.when(pos_in_pref > 0, pos_in_pref).otherwise(F.lit(100) + F.col("x.natural"))
    ranked = top_k_per_group(long.withColumn("__k", order_key), ["player_id"], [F.col("__k")], None)
    return ranked.select("player_id", F.col("x.label").alias("label"), F.col("rank").cast("int").alias("rank"),
                         F.col("x.value").alias("value"))


def player_career_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player four labelled career totals, the position's preferred metrics first."""
    return career_totals(RawTables(spark, tables_dir).player_weeks)


def player_detail(spark: SparkSession, tables_dir: str, player_id: str | None = None) -> DataFrame:
    """Player page payload, one row per player: list row, profile, team history, week log,
    season totals and career totals as nested values."""
    t = RawTables(spark, tables_dir)
    pw = t.player_weeks
    if player_id is not None:
        pw = pw.filter(F.col("player_id") == player_id)
    base = aggregate_players(pw)
    prof = profiles(t.players, t.rosters, t.player_weeks).select(
        "player_id", F.struct(*[c for c in ("player_name",) + PROFILE_ATTRS]).alias("profile"))
    hist = team_history(pw).groupBy("player_id").agg(newest_first(
        ["last_season"], ["team", "first_season", "last_season", "rows", "player_name"]).alias("team_history"))
    log = week_log(pw).groupBy("player_id").agg(newest_first(
        ["season", "week"], ["season", "week", "season_type", "team", "opponent", *METRICS]).alias("week_log"))
    seasons = season_totals(pw).groupBy("player_id").agg(F.array_sort(F.collect_list(F.struct(
        "season", "games", *METRICS))).alias("season_totals"))
    career = career_totals(pw).groupBy("player_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "label", "value"))).alias("career_totals"))
    return (base.join(prof, "player_id", "left").join(hist, "player_id", "left").join(log, "player_id", "left")
            .join(seasons, "player_id", "left").join(career, "player_id", "left"))


def stints_for_weeks(player_weeks: DataFrame, rosters: DataFrame) -> DataFrame:
    """Every weekly row with each roster stint valid in that week (or one row with NULL).

    An equi-join on (player_id, season) with the week range as a join condition; the
    candidates per key are a player's stints of one season, a handful at most."""
    w = player_weeks.select("player_id", "season", "week", "recent_team")
    r = rosters.select(F.col("player_id").alias("r_player_id"), F.col("season").alias("r_season"),
                       F.col("team").alias("roster_team"), "first_week", "last_week")
    cond = ((w["player_id"] == r["r_player_id"]) & (w["season"] == r["r_season"])
            & (r["first_week"] <= w["week"]) & (w["week"] <= r["last_week"]))
    j = w.join(r, cond, "left")
    return j.select("player_id", "season", "week", "recent_team", "roster_team",
                    (F.col("roster_team") == F.col("recent_team")).alias("matches"))


def roster_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly player rows with the roster stint valid that week and whether teams agree."""
    t = RawTables(spark, tables_dir)
    return stints_for_weeks(t.player_weeks, t.rosters)


def _num_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("n/a"))


def season_documents(player_weeks: DataFrame) -> DataFrame:
    """One text document per (player, season): a header from the latest row, then one
    line per distinct weekly row in week order."""
    rows = player_weeks.distinct()
    ppr = F.when(F.col("fantasy_points_ppr").isNull(), F.lit("n/a")).otherwise(
        F.round(F.col("fantasy_points_ppr").cast("decimal(30,10)"), 2).cast("decimal(30,2)").cast("string"))
    line = F.concat(F.lit("Week "), _num_text(F.col("week")), F.lit(" vs "), _num_text(F.col("opponent_team")),
                    F.lit(": "), _num_text(F.col("passing_yards")), F.lit(" pass, "),
                    _num_text(F.col("rushing_yards")), F.lit(" rush, "), _num_text(F.col("receiving_yards")),
                    F.lit(" rec, "), ppr, F.lit(" PPR"))
    latest = F.min(F.struct(F.col("week").isNull().alias("wn"), (-F.col("week")).alias("w"),
                            F.col("recent_team").isNull().alias("tn"), F.col("recent_team").alias("t"),
                            F.col("player_display_name").alias("name"), F.col("position").alias("position"),
                            F.col("recent_team").alias("team")))
    order = F.struct(F.col("week").isNull().alias("wn"), F.col("week").alias("w"),
                     F.col("opponent_team").isNull().alias("on"), F.col("opponent_team").alias("o"),
                     F.col("fantasy_points_ppr").isNull().alias("fn"), F.col("fantasy_points_ppr").alias("f"),
                     line.alias("line"))
    agg = rows.groupBy("player_id", "season").agg(latest.alias("h"), F.array_sort(F.collect_list(order)).alias("ls"))

    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    header = F.concat(txt("h.name"), F.lit(" ("), txt("h.position"), F.lit(", "), txt("h.team"),
                      F.lit(") season "), txt("season"))
    doc = F.array_join(F.concat(F.array(header), F.transform("ls", lambda x: x["line"])), "\n")
    return agg.select("player_id", "season", F.size("ls").cast("bigint").alias("weeks"), doc.alias("doc_text"))


def player_season_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One plain-text document per player and season from the weekly statistic lines."""
    return season_documents(RawTables(spark, tables_dir).player_weeks)


# Statistic categories of a weekly line and the counts that belong to each.
STAT_CATEGORIES = [
    ("passing", ["completions", "attempts", "passing_yards", "passing_tds", "interceptions"]),
    ("rushing", ["carries", "rushing_yards", "rushing_tds"]),
    ("receiving", ["receptions", "targets", "receiving_yards", "receiving_tds"]),
]


def stat_categories(player_weeks: DataFrame) -> DataFrame:
    """Weekly lines split into one row per statistic category that has any value, with the
    category's counts as a JSON object: a union view of per-category statistics in one
    projection (``inline`` of an array of structs, no shuffle)."""
    items = [F.struct(F.lit(cat).alias("category"),
                      F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias("stats_json"),
                      F.greatest(*[F.col(c).isNotNull().cast("int") for c in cols]).alias("present"))
             for cat, cols in STAT_CATEGORIES]
    long = player_weeks.select("player_id", "season", "season_type", "week", "recent_team",
                               F.inline(F.array(*items)))
    return long.filter(F.col("present") == 1).drop("present")


def player_stat_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly line and statistic category: the category's counts as JSON."""
    return stat_categories(RawTables(spark, tables_dir).player_weeks)


def player_week_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's rank by PPR fantasy points among players of the same position in a week; ties share
    a rank.  Players without points are listed without one.

    Ranks are computed over the distinct point totals with the players counted at each, so no task
    sorts all players of a position."""
    rows = distinct_rows(RawTables(spark, tables_dir).player_weeks,
                         ("season", "week", "player_id", "position", "fantasy_points_ppr"))
    players = rows.groupBy("season", "week", "player_id").agg(
        F.min("position").alias("position"), round_half_away(exact_double_sum("fantasy_points_ppr"), 2).alias("points"))
    group = ("season", "week", "position")
    totals = players.filter(F.col("points").isNotNull()).groupBy(*group, "points").agg(F.count(F.lit(1)).alias("players"))
    better = Window.partitionBy(*group).orderBy(F.col("points").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.withColumn("rank", F.coalesce(F.sum("players").over(better), F.lit(0)) + 1)
    p, r = players.alias("p"), ranks.alias("r")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"r.{c}")) for c in group]
    return p.join(r, [*same, F.col("p.points") == F.col("r.points")], "left").select(
        "p.season", "p.week", "p.player_id", "p.position", "p.points", F.col("r.rank").cast("int").alias("rank"))
