"""Play-by-play plans: scoring events, previews, possession and drive summaries, the
scoreboard timeline and the checks built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import exact_double_sum, round_half_away, seconds_between, text_or_empty
from touchline.operators.topk import top_k_per_group
from touchline.plans.common import current_games, current_plays
from touchline.sources.tables import RawTables

# What each step below reads of a current play, besides its key and arrival time.
RULE_COLUMNS = ("posteam", "defteam", "safety", "touchdown", "td_team", "field_goal_result", "extra_point_result",
                "two_point_conv_result")
EVENT_COLUMNS = (*RULE_COLUMNS, "season", "season_type", "week", "qtr", "game_seconds_remaining",
                 "quarter_seconds_remaining", "desc", "total_home_score", "total_away_score", "home_score", "away_score")
PREVIEW_COLUMNS = ("desc", "epa", "posteam", "down", "qtr", "ydstogo", "yardline_100")
POSSESSION_COLUMNS = ("posteam", "epa")
RESULT_COLUMNS = ("touchdown", "field_goal_result", "safety", "play_type")
DRIVE_COLUMNS = ("drive", "posteam", "qtr", "game_seconds_remaining", "yards_gained", *RESULT_COLUMNS)
TIMELINE_COLUMNS = ("total_home_score", "total_away_score", "qtr", "desc", "game_seconds_remaining", "home_team", "away_team")
FINAL_COLUMNS = ("total_home_score", "total_away_score")
CONSISTENCY_COLUMNS = (*RULE_COLUMNS, *FINAL_COLUMNS, "home_team", "away_team")
DOCUMENT_COLUMNS = ("qtr", "desc", "away_team", "home_team", "season", "week")


def _has(df: DataFrame, name: str) -> bool:
    return name in df.columns


def scoring_rules(plays: DataFrame) -> list[tuple[Column, str, int, Column]]:
    """Ordered (condition, type, points, team) rules; a rule whose column is absent is dropped.

    Scoring rules, first match wins: safety (2, defense), touchdown (6, ``td_team`` else
    offense), made field goal (3), good extra point (1), successful two-point try (2)."""
    rules = []
    posteam = F.col("posteam") if _has(plays, "posteam") else F.lit(None).cast("string")
    defteam = F.col("defteam") if _has(plays, "defteam") else F.lit(None).cast("string")
    if _has(plays, "safety"):
        rules.append((F.coalesce(F.col("safety"), F.lit(0)) == 1, "SAFETY", 2, defteam))
    if _has(plays, "touchdown"):
        td_team = F.coalesce(F.col("td_team"), posteam) if _has(plays, "td_team") else posteam
        rules.append((F.coalesce(F.col("touchdown"), F.lit(0)) == 1, "TD", 6, td_team))
    if _has(plays, "field_goal_result"):
        rules.append((F.col("field_goal_result") == "made", "FG", 3, posteam))
    if _has(plays, "extra_point_result"):
        rules.append((F.col("extra_point_result") == "good", "XP", 1, posteam))
    if _has(plays, "two_point_conv_result"):
        rules.append((F.col("two_point_conv_result") == "success", "2P", 2, posteam))
    return rules


def derive_scoring_events(plays: DataFrame, season: int | None = None) -> DataFrame:
    """One row per scoring play: a filter and a CASE chain, no shuffle."""
    rules = scoring_rules(plays)

    def opt(name: str, typ: str) -> Column:
        return F.col(name).cast(typ) if _has(plays, name) else F.lit(None).cast(typ)

    if not rules:
        return plays.limit(0).select(*[F.lit(None).cast(t).alias(c) for c, t in (
            ("season", "int"), ("season_type", "string"), ("week", "int"), ("game_id", "string"),
            ("play_id", "bigint"), ("qtr", "int"), ("game_seconds_remaining", "int"),
            ("quarter_seconds_remaining", "int"), ("posteam", "string"), ("defteam", "string"),
            ("play_desc", "string"), ("home_score", "int"), ("away_score", "int"),
            ("scoring_team", "string"), ("scoring_type", "string"), ("points", "int"))])

    def chain(pick):
        expr = None
        for rule in rules:
            expr = F.when(rule[0], pick(rule)) if expr is None else expr.when(rule[0], pick(rule))
        return expr

    any_rule = None
    for rule in rules:
        any_rule = rule[0] if any_rule is None else (any_rule | rule[0])
    if _has(plays, "total_home_score") and _has(plays, "total_away_score"):
        home, away = F.col("total_home_score"), F.col("total_away_score")
    elif _has(plays, "home_score") and _has(plays, "away_score"):
        home, away = F.col("home_score"), F.col("away_score")
    else:
        home, away = F.lit(None), F.lit(None)
    season_col = F.col("season").cast("int") if _has(plays, "season") else F.lit(season).cast("int")
    return plays.filter(any_rule).select(
        season_col.alias("season"), opt("season_type", "string").alias("season_type"),
        opt("week", "int").alias("week"), F.col("game_id").cast("string").alias("game_id"),
        F.col("play_id").cast("bigint").alias("play_id"), opt("qtr", "int").alias("qtr"),
        opt("game_seconds_remaining", "int").alias("game_seconds_remaining"),
        opt("quarter_seconds_remaining", "int").alias("quarter_seconds_remaining"),
        opt("posteam", "string").alias("posteam"), opt("defteam", "string").alias("defteam"),
        opt("desc", "string").alias("play_desc"),
        home.cast("int").alias("home_score"), away.cast("int").alias("away_score"),
        chain(lambda r: r[3]).cast("string").alias("scoring_team"),
        chain(lambda r: F.lit(r[1])).alias("scoring_type"),
        chain(lambda r: F.lit(r[2])).cast("int").alias("points"),
    )


def scoring_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scoring-event row per current scoring play."""
    return derive_scoring_events(current_plays(RawTables(spark, tables_dir).plays, EVENT_COLUMNS))


def preview_plays(current: DataFrame, k: int = 25) -> DataFrame:
    order = [F.col("play_id").asc_nulls_last(), F.col("received_at").asc_nulls_last(),
             F.col("desc").asc_nulls_last(), F.col("epa").asc_nulls_last(), F.col("posteam").asc_nulls_last(),
             F.col("down").asc_nulls_last(), F.col("qtr").asc_nulls_last(), F.col("ydstogo").asc_nulls_last(),
             F.col("yardline_100").asc_nulls_last()]
    top = top_k_per_group(current, ["game_id"], order, k)
    return top.select("game_id", F.col("rank").cast("int").alias("rank"), "play_id",
                      F.col("qtr").alias("quarter"), "posteam", "down", "ydstogo", "yardline_100",
                      F.col("desc").alias("description"), "epa")


def play_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 25 current plays of every game in play order."""
    return preview_plays(current_plays(RawTables(spark, tables_dir).plays, PREVIEW_COLUMNS))


def possession_summary_df(current: DataFrame) -> DataFrame:
    total = exact_double_sum(F.coalesce(F.col("epa"), F.lit(0.0)))
    agg = current.groupBy("game_id", "posteam").agg(F.count(F.lit(1)).alias("plays"), total.alias("__total"))
    return agg.select("game_id", "posteam", "plays",
                      round_half_away(F.col("__total") / F.col("plays"), 3).alias("epa_mean"),
                      round_half_away(F.col("__total"), 3).alias("epa_total"))


def possession_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and team in possession: plays, mean and total EPA (3 decimals).  A game
    page shows its rows by plays desc, then team; the table itself is keyed, not sorted."""
    return possession_summary_df(current_plays(RawTables(spark, tables_dir).plays, POSSESSION_COLUMNS))


def drive_result() -> Column:
    """Aggregate over a drive's plays: how the drive ended."""
    def any_play(condition: Column) -> Column:
        return F.count_if(condition) > 0

    return (F.when(any_play(F.col("touchdown") == 1), "TD")
            .when(any_play(F.col("field_goal_result") == "made"), "FG")
            .when(any_play(F.col("safety") == 1), "SAFETY")
            .when(any_play(F.col("field_goal_result").isin("missed", "blocked")), "MISSED_FG")
            .when(any_play(F.col("play_type") == "punt"), "PUNT").otherwise("OTHER"))


def drive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (game, drive): team, plays, first and last play, yards and how it ended."""
    cur = current_plays(RawTables(spark, tables_dir).plays, DRIVE_COLUMNS)
    first = F.min(F.struct("play_id", "received_at", "posteam", "qtr", "game_seconds_remaining"))
    last = F.max(F.struct("play_id", "received_at", "qtr", "game_seconds_remaining"))
    agg = cur.groupBy("game_id", "drive").agg(
        first.alias("f"), last.alias("l"), F.count(F.lit(1)).alias("plays"),
        F.sum(F.coalesce(F.col("yards_gained").cast("bigint"), F.lit(0))).alias("yards"),
        drive_result().alias("result"))
    return agg.select("game_id", "drive", F.col("f.posteam").alias("posteam"), "plays",
                      F.col("f.play_id").alias("first_play_id"), F.col("l.play_id").alias("last_play_id"),
                      F.col("f.qtr").alias("start_qtr"), F.col("l.qtr").alias("end_qtr"),
                      F.col("f.game_seconds_remaining").alias("start_seconds"),
                      F.col("l.game_seconds_remaining").alias("end_seconds"),
                      "yards", "result")


def timeline_events(current: DataFrame) -> DataFrame:
    """Scoreboard changes per game in play order (first pair compared with 0-0)."""
    scored = current.filter(F.col("total_home_score").isNotNull() & F.col("total_away_score").isNotNull())
    w = Window.partitionBy("game_id").orderBy(
        F.col("play_id").asc(), F.col("received_at").asc(), F.col("total_home_score").asc(),
        F.col("total_away_score").asc(), F.col("qtr").asc_nulls_last(), F.col("desc").asc_nulls_last())
    prev_h = F.lag("total_home_score", 1, 0).over(w)
    prev_a = F.lag("total_away_score", 1, 0).over(w)
    marked = (scored.withColumn("__ph", prev_h).withColumn("__pa", prev_a)
              .withColumn("__pos", F.row_number().over(w))
              .filter((F.col("total_home_score") != F.col("__ph")) | (F.col("total_away_score") != F.col("__pa"))))
    seq = F.row_number().over(Window.partitionBy("game_id").orderBy("__pos"))
    hp = (F.col("total_home_score") - F.col("__ph"))
    ap = (F.col("total_away_score") - F.col("__pa"))
    team = (F.when((hp > 0) & ~(ap > 0), F.col("home_team"))
            .when((ap > 0) & ~(hp > 0), F.col("away_team")))
    return marked.select("game_id", seq.cast("int").alias("seq"), "play_id", "qtr", "game_seconds_remaining",
                         F.col("total_home_score").alias("home_score"), F.col("total_away_score").alias("away_score"),
                         hp.cast("int").alias("home_points"), ap.cast("int").alias("away_points"),
                         team.alias("scoring_team"))


def scoring_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoreboard change of every game with the points each side gained."""
    return timeline_events(current_plays(RawTables(spark, tables_dir).plays, TIMELINE_COLUMNS))


def lead_changes_df(events: DataFrame) -> DataFrame:
    state = (F.when(F.col("home_score") > F.col("away_score"), "home")
             .when(F.col("home_score") < F.col("away_score"), "away").otherwise("tie"))
    w = Window.partitionBy("game_id").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    s = events.withColumn("state", state)
    s = (s.withColumn("prev_lead", F.last(F.when(F.col("state") != "tie", F.col("state")), ignorenulls=True).over(before))
         .withColumn("prev_state", F.lag("state", 1, "tie").over(w)))
    change = (F.col("state") != "tie") & F.col("prev_lead").isNotNull() & (F.col("state") != F.col("prev_lead"))
    return s.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(change).alias("lead_changes"),
        F.count_if((F.col("state") == "tie") & (F.col("prev_state") != "tie")).alias("ties_after_lead"),
        F.greatest(F.max(F.col("home_score") - F.col("away_score")), F.lit(0)).cast("int").alias("max_home_lead"),
        F.greatest(F.max(F.col("away_score") - F.col("home_score")), F.lit(0)).cast("int").alias("max_away_lead"))


def lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: scoreboard events, lead changes, ties after a lead and largest leads."""
    return lead_changes_df(timeline_events(current_plays(RawTables(spark, tables_dir).plays, TIMELINE_COLUMNS)))


def _final_pick() -> Column:
    """Aggregate picking the totals of the greatest play_id with both totals present
    (ties: the smallest totals); NULL when a game has no such play."""
    scored = F.col("total_home_score").isNotNull() & F.col("total_away_score").isNotNull()
    return F.max(F.when(scored, F.struct(F.col("play_id"), (-F.col("total_home_score")).alias("nh"),
                                         (-F.col("total_away_score")).alias("na"),
                                         F.col("total_home_score").alias("h"), F.col("total_away_score").alias("a"))))


def play_finals(current: DataFrame) -> DataFrame:
    """Per game of the current plays: final totals (NULL when no play has both)."""
    return (current.groupBy("game_id").agg(_final_pick().alias("p"))
            .select("game_id", F.col("p.h").alias("final_home"), F.col("p.a").alias("final_away")))


def consistency_df(current: DataFrame) -> DataFrame:
    """Per game: final totals, event point sums and whether the board never falls.

    One shuffle by game: a window pass carries the last non-NULL totals before each play
    and the game's teams, and the per-game aggregate that follows reuses that partitioning."""
    rules = scoring_rules(current)
    team = points = None
    for cond, _, pts, tm in rules:
        team = F.when(cond, tm) if team is None else team.when(cond, tm)
        points = F.when(cond, F.lit(pts)) if points is None else points.when(cond, F.lit(pts))
    ordered = Window.partitionBy("game_id").orderBy("play_id", "received_at")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("game_id")
    rows = (current.select("game_id", "play_id", "received_at", "total_home_score", "total_away_score",
                           "home_team", "away_team", team.alias("scoring_team"), points.alias("points"))
            .withColumn("ph", F.last("total_home_score", ignorenulls=True).over(before))
            .withColumn("pa", F.last("total_away_score", ignorenulls=True).over(before))
            .withColumn("game_home", F.min("home_team").over(whole))
            .withColumn("game_away", F.min("away_team").over(whole)))
    agg = rows.groupBy("game_id").agg(
        F.count_if((F.col("total_home_score") < F.col("ph")) | (F.col("total_away_score") < F.col("pa"))).alias("falls"),
        _final_pick().alias("p"),
        F.sum(F.when(F.col("scoring_team") == F.col("game_home"), F.col("points")).otherwise(0)).alias("eh"),
        F.sum(F.when(F.col("scoring_team") == F.col("game_away"), F.col("points")).otherwise(0)).alias("ea"))
    out = agg.select("game_id", F.col("p.h").cast("int").alias("final_home"), F.col("p.a").cast("int").alias("final_away"),
                     F.coalesce("eh", F.lit(0)).cast("bigint").alias("event_home"),
                     F.coalesce("ea", F.lit(0)).cast("bigint").alias("event_away"),
                     (F.col("falls") == 0).alias("monotone"))
    consistent = F.coalesce(F.col("monotone") & (F.col("event_home") == F.col("final_home"))
                            & (F.col("event_away") == F.col("final_away")), F.lit(False))
    return out.withColumn("consistent", consistent)


def scoring_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: does the scoreboard never fall and do event points add up to the final?"""
    return consistency_df(current_plays(RawTables(spark, tables_dir).plays, CONSISTENCY_COLUMNS))


def reconcile_df(games: DataFrame, current: DataFrame) -> DataFrame:
    g = (games.groupBy("game_id")
         .agg(F.min(F.struct(F.col("home_score").isNull().alias("hn"), F.col("home_score").alias("h"),
                             F.col("away_score").isNull().alias("an"), F.col("away_score").alias("a"))).alias("g"))
         .select("game_id", F.col("g.h").alias("game_home_score"), F.col("g.a").alias("game_away_score"),
                 F.lit(True).alias("has_game")))
    p = (play_finals(current)
         .select("game_id", F.col("final_home").alias("play_home_score"),
                 F.col("final_away").alias("play_away_score"), F.lit(True).alias("has_plays")))
    j = g.join(p, "game_id", "full_outer")
    has_final = F.col("play_home_score").isNotNull() & F.col("play_away_score").isNotNull()
    game_scored = F.col("game_home_score").isNotNull() & F.col("game_away_score").isNotNull()
    status = (F.when(F.col("has_game").isNull(), "no_game")
              .when(~has_final, "no_plays")
              .when(game_scored & (F.col("game_home_score") == F.col("play_home_score"))
                    & (F.col("game_away_score") == F.col("play_away_score")), "match")
              .when(game_scored, "mismatch")
              .otherwise("unscored"))
    return j.select("game_id", "game_home_score", "game_away_score",
                    F.col("play_home_score").cast("int").alias("play_home_score"),
                    F.col("play_away_score").cast("int").alias("play_away_score"), status.alias("status"))


def game_score_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games-file final score against the play feed's final score, with a status."""
    t = RawTables(spark, tables_dir)
    return reconcile_df(current_games(t.schedule_snapshots), current_plays(t.plays, FINAL_COLUMNS))


def late_arrivals_df(plays: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per game: feed rows that arrived more than ``threshold_seconds`` after the snap.
    Plain aggregates, so the same function runs on a streaming DataFrame."""
    delay = seconds_between(F.col("time_of_day"), F.col("received_at"))
    late = F.col("time_of_day").isNotNull() & (delay > threshold_seconds)
    return (plays.groupBy("game_id")
            .agg(F.count_if(late).alias("late_rows"),
                 F.max(F.when(late, delay)).cast("bigint").alias("max_delay_seconds"),
                 F.count(F.lit(1)).alias("total_rows")))


def late_play_arrivals(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Per game with late rows: how many arrived late and the worst delay."""
    return late_arrivals_df(RawTables(spark, tables_dir).plays, threshold_seconds).filter(F.col("late_rows") > 0)


def season_week_overview_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct games per (season, season type, week) estimated with HyperLogLog++.

    ``approx_count_distinct`` keeps a fixed-size sketch per group, so the aggregate is
    mergeable map-side and memory does not grow with the feed."""
    plays = RawTables(spark, tables_dir).plays
    return (plays.groupBy("season", "season_type", "week")
            .agg(F.approx_count_distinct("game_id", rsd).cast("double").alias("games")))


def player_game_epa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and player: the expected points of the plays that involve the player, in all and as
    passer, rusher and receiver.  A play counts once for a player, also for one with two roles."""
    roles = {"epa_pass": "passer_player_id", "epa_rush": "rusher_player_id", "epa_receive": "receiver_player_id"}
    current = current_plays(RawTables(spark, tables_dir).plays, ("epa", *roles.values()))
    involved = F.array_distinct(F.array_compact(F.array(*roles.values())))
    credits = current.select("game_id", "epa", *roles.values(), F.explode(involved).alias("player_id"))

    def total(epa: Column) -> Column:
        return F.coalesce(round_half_away(exact_double_sum(epa), 6), F.lit(0.0))

    return credits.groupBy("game_id", "player_id").agg(
        F.count(F.lit(1)).alias("plays"), total(F.col("epa")).alias("epa_total"),
        *[total(F.when(F.col(role) == F.col("player_id"), F.col("epa"))).alias(name) for name, role in roles.items()],
        F.avg(F.when(F.col("epa").isNotNull(), (F.col("epa") > 0).cast("int"))).alias("success_rate"))


def partition_row_counts(spark: SparkSession, tables_dir: str, limit: int = 25) -> DataFrame:
    """Rows per season of the play feed, ascending, first ``limit`` seasons."""
    plays = RawTables(spark, tables_dir).plays
    return (plays.groupBy("season").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("season").asc_nulls_last()).limit(int(limit)))


def game_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One plain-text document per game: a header line, then 'Q<qtr> <desc>' per play."""
    cur = current_plays(RawTables(spark, tables_dir).plays, DOCUMENT_COLUMNS)
    line = F.concat(F.lit("Q"), text_or_empty("qtr"), F.lit(" "), F.col("desc"))
    header_pick = F.min(F.struct("play_id", "received_at", "away_team", "home_team", "season", "week"))
    lines = F.array_sort(F.collect_list(F.when(F.col("desc").isNotNull(),
                                               F.struct("play_id", "desc", line.alias("line")))))
    agg = cur.groupBy("game_id").agg(header_pick.alias("h"), lines.alias("ls"))
    header = F.concat(text_or_empty("h.away_team"), F.lit(" @ "), text_or_empty("h.home_team"), F.lit(", season "),
                      text_or_empty("h.season"), F.lit(" week "), text_or_empty("h.week"))
    doc = F.array_join(F.concat(F.array(header), F.transform("ls", lambda x: x["line"])), "\n")
    return agg.select("game_id", F.col("h.season").alias("season"), F.col("h.week").alias("week"),
                      F.size("ls").cast("bigint").alias("lines"), doc.alias("doc_text"))


def drive_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One plain-text document per drive, for retrieval: a line naming game, drive and teams, a line per
    play with down and distance, and how the drive ended."""
    columns = ("drive", "season", "week", "posteam", "defteam", "qtr", "down", "ydstogo", "yardline_100", "desc",
               *RESULT_COLUMNS)
    current = current_plays(RawTables(spark, tables_dir).plays, columns)

    def text(*parts: str) -> Column:
        return F.concat(*[text_or_empty(p[1:]) if p.startswith("$") else F.lit(p) for p in parts])

    line = (F.when(F.col("down").isNull(), text("Q", "$qtr", ": ", "$desc"))
            .otherwise(text("Q", "$qtr", " ", "$down", " & ", "$ydstogo", " at ", "$yardline_100", ": ", "$desc")))

    def opening(team: str) -> Column:
        return F.min(F.struct(F.col("play_id"), F.col(team).isNull().alias("unknown"), F.col(team).alias("team")))["team"]

    drives = current.groupBy("game_id", "drive").agg(
        F.min("season").alias("season"), F.min("week").alias("week"), F.count(F.lit(1)).alias("plays"),
        opening("posteam").alias("offense"), opening("defteam").alias("defense"), drive_result().alias("result"),
        F.array_sort(F.collect_list(F.struct("play_id", line.alias("line")))).alias("lines"))
    header = text("$game_id", " drive ", "$drive", ": ", "$offense", " vs ", "$defense")
    return drives.select("game_id", "drive", "season", "week", "plays", F.concat_ws(
        "\n", header, F.transform("lines", lambda x: x["line"]), text("Result: ", "$result")).alias("doc_text"))
