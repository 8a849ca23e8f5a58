"""Game browser plans: enriched games, the filtered list, season and week summaries,
filter facets, the player spotlight and the game page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import exact_double_sum, moment, round_half_away, seconds_between, text_or_empty
from touchline.operators.changes import row_digest
from touchline.operators.topk import ranked_top_k
from touchline.plans.common import current_games, current_plays, newest_first, team_names, with_team_name
from touchline.session import new_run_dir
from touchline.sources.tables import RawTables

ENRICHED_COLUMNS = ["game_id", "season", "season_type", "week", "gameday", "kickoff", "venue",
                    "home_team", "away_team", "home_score", "away_score", "home_team_name",
                    "away_team_name", "matchup", "score_text", "winner", "winner_name", "margin"]


def enrich(games: DataFrame, names: DataFrame) -> DataFrame:
    """Team names, matchup, score text, winner and margin for every game row."""
    g = games.select("game_id", "season", F.col("game_type").alias("season_type"), "week", "gameday",
                     F.col("gametime").alias("kickoff"), F.col("stadium").alias("venue"),
                     "home_team", "away_team", "home_score", "away_score")
    g = with_team_name(g, names, "home_team", "home_team_name")
    g = with_team_name(g, names, "away_team", "away_team_name")
    h, a = F.col("home_score"), F.col("away_score")
    both = h.isNotNull() & a.isNotNull()
    winner = F.when(both & (h > a), F.col("home_team")).when(both & (a > h), F.col("away_team"))
    winner_name = (F.when(both & (h > a), F.col("home_team_name"))
                   .when(both & (a > h), F.col("away_team_name")))
    score_text = F.when(h.isNull() & a.isNull(), F.lit("")).otherwise(
        F.trim(F.concat(text_or_empty(a), F.lit(" - "), text_or_empty(h))))
    return g.select(
        "game_id", "season", "season_type", "week", "gameday", "kickoff", "venue",
        "home_team", "away_team", "home_score", "away_score", "home_team_name", "away_team_name",
        F.concat(text_or_empty("away_team"), F.lit(" @ "), text_or_empty("home_team")).alias("matchup"),
        score_text.alias("score_text"),
        winner.alias("winner"), winner_name.alias("winner_name"),
        F.abs(h - a).alias("margin"),
    )


def enriched_games(t: RawTables) -> DataFrame:
    return enrich(current_games(t.schedule_snapshots), team_names(t.team_seasons))


def game_search_text() -> Column:
    """What a search of the game browser looks at: the id, season, week, codes, names, venue and (absent) status
    of an enriched game, joined by spaces."""
    return F.concat_ws(" ", *[text_or_empty(c) for c in (
        "game_id", "season", "week", "home_team", "away_team", "home_team_name", "away_team_name", "venue")], F.lit(""))


def filter_games(enriched: DataFrame, season=None, week=None, team=None, season_type=None, q=None) -> DataFrame:
    """The browser's optional filters.  ``q`` is a literal, case-insensitive substring of the search text."""
    df = enriched
    if season is not None:
        df = df.filter(F.col("season") == int(season))
    if week is not None:
        df = df.filter(F.col("week") == int(week))
    if team is not None:
        code = str(team).upper()
        df = df.filter((F.col("home_team") == code) | (F.col("away_team") == code))
    if season_type is not None:
        df = df.filter(F.col("season_type") == str(season_type).upper())
    if q is not None and str(q).strip() != "":
        needle = str(q).strip().lower()
        df = df.filter(F.instr(F.lower(game_search_text()), needle) > 0)
    return df


def list_games_from(enriched: DataFrame, season=None, week=None, team=None, season_type=None, q=None,
                    limit: int = 200) -> DataFrame:
    df = filter_games(enriched, season, week, team, season_type, q)
    order = [F.col("season").desc_nulls_last(), F.col("week").desc_nulls_last(), F.col("game_id").asc_nulls_last(),
             F.col("home_team").asc_nulls_last(), F.col("away_team").asc_nulls_last(),
             F.col("home_score").asc_nulls_last(), F.col("away_score").asc_nulls_last(),
             F.col("gameday").asc_nulls_last(), F.col("kickoff").asc_nulls_last(), F.col("venue").asc_nulls_last()]
    top = ranked_top_k(df, order, int(limit))
    return top.select(F.col("rank").cast("int").alias("rank"), *ENRICHED_COLUMNS)


def list_games(spark: SparkSession, tables_dir: str, season=None, week=None, team=None, season_type=None,
               q=None, limit: int = 200) -> DataFrame:
    """Browse games newest first with optional filters, up to ``limit`` rows."""
    return list_games_from(enriched_games(RawTables(spark, tables_dir)), season, week, team, season_type, q, limit)


def enrich_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current game row with names, matchup, score text, winner and margin."""
    return enriched_games(RawTables(spark, tables_dir))


def games_from_plays_df(plays: DataFrame) -> DataFrame:
    return (plays.groupBy("game_id", "season", "week")
            .agg(F.min("home_team").alias("home_team"), F.min("away_team").alias("away_team"))
            .select("game_id", "season", "week", F.lit(None).cast("string").alias("season_type"),
                    "home_team", "away_team", F.lit(None).cast("int").alias("home_score"),
                    F.lit(None).cast("int").alias("away_score"), F.lit("").alias("score_text")))


def games_from_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback game list when no game table exists: one game per (id, season, week)."""
    return games_from_plays_df(RawTables(spark, tables_dir).plays)


def week_overview(games: DataFrame) -> DataFrame:
    return (games.groupBy("season", F.col("game_type").alias("season_type"), "week")
            .agg(F.count(F.lit(1)).alias("games")))


def week_overview_from_plays(plays: DataFrame) -> DataFrame:
    """Fallback without a game table: distinct game ids per season, type and week of the
    play feed (exact; see ``season_week_overview_approx`` for a bounded-memory estimate)."""
    return (plays.groupBy("season", "season_type", "week")
            .agg(F.countDistinct("game_id").alias("games")))


def facets_from_plays(plays: DataFrame) -> DataFrame:
    """Fallback filter values from the play feed when no game table exists."""
    values = plays.select("season", "week", "season_type", F.explode(F.array("home_team", "away_team")).alias("code"))
    return values.agg(F.sort_array(F.collect_set("season"), asc=False).alias("seasons"),
                      F.sort_array(F.collect_set("week")).alias("weeks"),
                      F.sort_array(F.collect_set("season_type")).alias("season_types"),
                      F.sort_array(F.collect_set("code")).alias("teams"))


def season_week_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games per season, season type and week (display order: season desc, type, week)."""
    ov = week_overview(current_games(RawTables(spark, tables_dir).schedule_snapshots))
    return ov.orderBy(F.col("season").desc_nulls_last(), F.col("season_type").asc_nulls_last(),
                      F.col("week").asc_nulls_last())


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: games, type-week slots, sorted types and the weeks of each type."""
    ov = week_overview(current_games(RawTables(spark, tables_dir).schedule_snapshots))
    per_type = (ov.groupBy("season", F.coalesce(F.col("season_type"), F.lit("UNK")).alias("type_key"))
                .agg(F.array_sort(F.collect_set("week")).alias("weeks")))
    types = (per_type.groupBy("season")
             .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("type_key", "weeks"))))
                  .alias("weeks_by_type")))
    totals = (ov.groupBy("season")
              .agg(F.sum("games").cast("bigint").alias("games"), F.count(F.lit(1)).alias("slots"),
                   F.array_sort(F.collect_set("season_type")).alias("season_types")))
    return (totals.join(types, totals["season"].eqNullSafe(types["season"]), "left")
            .select(totals["season"], "games", "slots", "season_types", "weeks_by_type"))


def week_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (season, week): games, distinct teams playing and the sorted game ids."""
    games = current_games(RawTables(spark, tables_dir).schedule_snapshots)
    sides = games.select("season", "week", "game_id", F.posexplode(F.array("home_team", "away_team")).alias("pos", "team"))
    return (sides.groupBy("season", "week")
            .agg(F.count_if(F.col("pos") == 0).alias("games"),
                 F.countDistinct("team").alias("teams"),
                 F.array_sort(F.collect_set("game_id")).alias("game_ids")))


def game_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of filter values: seasons (desc), weeks, season types and team codes."""
    t = RawTables(spark, tables_dir)
    games = current_games(t.schedule_snapshots)
    values = (games.select("season", "week", F.col("game_type").alias("season_type"),
                           F.explode(F.array("home_team", "away_team")).alias("code"))
              .unionByName(t.team_seasons.select(F.lit(None).cast("int").alias("season"),
                                                 F.lit(None).cast("int").alias("week"),
                                                 F.lit(None).cast("string").alias("season_type"),
                                                 F.col("team_abbr").alias("code"))))
    return values.agg(F.sort_array(F.collect_set("season"), asc=False).alias("seasons"),
                      F.sort_array(F.collect_set("week")).alias("weeks"),
                      F.sort_array(F.collect_set("season_type")).alias("season_types"),
                      F.sort_array(F.collect_set("code")).alias("teams"))


def explorer_summary(listed: DataFrame) -> DataFrame:
    codes = F.filter(F.array("home_team", "away_team"), lambda c: c.isNotNull())
    return listed.agg(F.count(F.lit(1)).alias("games"), F.countDistinct("season").alias("seasons"),
                      F.size(F.array_distinct(F.flatten(F.collect_list(codes)))).cast("bigint").alias("teams"),
                      F.count_if(F.col("home_score").isNotNull() | F.col("away_score").isNotNull())
                      .alias("scored_games"))


def game_explorer(spark: SparkSession, tables_dir: str, season=None, week=None, team=None, season_type=None,
                  q=None, limit: int = 200) -> DataFrame:
    """Summary of the game browser's limited result."""
    return explorer_summary(list_games(spark, tables_dir, season, week, team, season_type, q, limit))


SPOTLIGHT_COLUMNS = ["game_id", "rank", "side", "team", "player_id", "player_name", "position",
                     "passing_yards", "rushing_yards", "receiving_yards", "fantasy_points_ppr"]


def spotlight(games: DataFrame, player_weeks: DataFrame, overall: int = 24, per_team: int = 12) -> DataFrame:
    """Leading player lines of both teams of every game from that season and week."""
    sides = (games.select("game_id", "season", "week", "home_team", "away_team").distinct()
             .select("game_id", "season", "week", "home_team", "away_team",
                     F.explode(F.array_distinct(F.array("away_team", "home_team"))).alias("team"))
             .withColumn("side", F.when(F.col("team") == F.col("away_team"), "away").otherwise("home"))
             .filter(F.col("team").isNotNull()))
    lines = player_weeks.select("season", "week", F.col("recent_team").alias("team"), "player_id", "player_name",
                                "position", "passing_yards", "rushing_yards", "receiving_yards",
                                "fantasy_points_ppr")
    order = [F.col("fantasy_points_ppr").desc_nulls_last(), F.col("player_name").asc_nulls_last(),
             F.col("player_id").asc_nulls_last(), F.col("position").asc_nulls_last(),
             F.col("passing_yards").asc_nulls_last(), F.col("rushing_yards").asc_nulls_last(),
             F.col("receiving_yards").asc_nulls_last()]
    # No game shows more than `overall` lines of one team, so the rest need not meet its games.
    leading = (lines.withColumn("__line", F.row_number().over(Window.partitionBy("season", "week", "team").orderBy(*order)))
               .filter(F.col("__line") <= overall).drop("__line"))
    cand = sides.join(leading, ["season", "week", "team"], "inner")
    order = [*order, F.col("side").asc()]
    game_key = ["game_id", "season", "week", "home_team", "away_team"]
    top = (cand.withColumn("__overall", F.row_number().over(Window.partitionBy(*game_key).orderBy(*order)))
           .filter(F.col("__overall") <= overall))
    top = (top.withColumn("__team_rank",
                          F.row_number().over(Window.partitionBy(*game_key, "team").orderBy(*order)))
           .filter(F.col("__team_rank") <= per_team))
    side_first = F.when(F.col("side") == "away", 0).otherwise(1)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(*game_key).orderBy(side_first, *order)).cast("int"))
    return ranked.select(*SPOTLIGHT_COLUMNS)


def game_spotlight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every game the leading player lines of both teams (24 overall, 12 per team)."""
    t = RawTables(spark, tables_dir)
    return spotlight(current_games(t.schedule_snapshots), t.player_weeks)


def game_detail(spark: SparkSession, tables_dir: str, game_id: str | None = None) -> DataFrame:
    """Game page payload, one row per game: the enriched game, its title ('AWAY @ HOME'),
    its first 25 plays, the possession summary and the player spotlight as arrays."""
    from touchline.plans.plays import POSSESSION_COLUMNS, PREVIEW_COLUMNS, possession_summary_df, preview_plays

    t = RawTables(spark, tables_dir)
    games = current_games(t.schedule_snapshots)
    plays = current_plays(t.plays, (*PREVIEW_COLUMNS, *POSSESSION_COLUMNS))
    if game_id is not None:
        games = games.filter(F.col("game_id") == game_id)
        plays = plays.filter(F.col("game_id") == game_id)
    enriched = enrich(games, team_names(t.team_seasons))
    first_plays = (preview_plays(plays).groupBy("game_id")
                   .agg(F.array_sort(F.collect_list(F.struct(*[c for c in (
                       "rank", "play_id", "quarter", "posteam", "down", "ydstogo", "yardline_100",
                       "description", "epa")]))).alias("first_plays")))
    possession = possession_summary_df(plays).groupBy("game_id").agg(
        newest_first(["plays"], ["posteam", "plays", "epa_mean", "epa_total"]).alias("possession"))
    spot = (spotlight(games, t.player_weeks).groupBy("game_id")
            .agg(F.array_sort(F.collect_list(F.struct(*[c for c in SPOTLIGHT_COLUMNS if c != "game_id"])))
                 .alias("spotlight")))
    return (enriched.withColumn("title", F.concat(text_or_empty("away_team"), F.lit(" @ "), text_or_empty("home_team")))
            .join(first_plays, "game_id", "left")
            .join(possession, "game_id", "left")
            .join(spot, "game_id", "left"))


def capture_history(snapshots: DataFrame, capture_col: str = "captured_at") -> DataFrame:
    """Versioned game history (type-2 slowly changing rows) from successive captures.

    A game's value at a capture is its set of distinct rows there.  A version starts where
    the value is present and differs from the previous capture's value (absence counts as
    a value) and ends at the next capture, if any, whose value differs.  Each game is
    ordered over the few captures it appears in, so no game x capture grid is built:
    a gap in capture ranks is the absence."""
    cols = [c for c in snapshots.columns if c != capture_col and c != "game_id"]
    captures = (snapshots.select(capture_col).distinct()
                .withColumn("__r", F.row_number().over(Window.orderBy(capture_col))))
    rows = snapshots.select("game_id", capture_col, *cols).distinct()
    sig = (rows.withColumn("__d", row_digest(cols))
           .groupBy("game_id", capture_col).agg(F.array_sort(F.collect_list("__d")).alias("__sig"))
           .join(captures, capture_col))
    w = Window.partitionBy("game_id").orderBy("__r")
    marked = (sig.withColumn("__pr", F.lag("__r").over(w)).withColumn("__ps", F.lag("__sig").over(w))
              .withColumn("__nr", F.lead("__r").over(w)).withColumn("__ns", F.lead("__sig").over(w)))
    starts = (F.col("__pr").isNull() | (F.col("__pr") != F.col("__r") - 1) | (F.col("__ps") != F.col("__sig")))
    ends = (F.col("__nr").isNull() | (F.col("__nr") != F.col("__r") + 1) | (F.col("__ns") != F.col("__sig")))
    marked = marked.withColumn("__start", starts).withColumn("__end", ends)
    marked = marked.withColumn("__version", F.sum(F.col("__start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = (marked.groupBy("game_id", "__version")
                .agg(F.min("__r").alias("__from_r"), F.max("__r").alias("__to_r")))
    cap_from = captures.select(F.col("__r").alias("__from_r"), F.col(capture_col).alias("valid_from"))
    cap_to = captures.select((F.col("__r") - 1).alias("__to_r"), F.col(capture_col).alias("valid_to"))
    spans = versions.join(cap_from, "__from_r").join(cap_to, "__to_r", "left")
    value_rows = rows.withColumnRenamed(capture_col, "valid_from")
    out = spans.join(value_rows, ["game_id", "valid_from"])
    return out.select("game_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *cols)


def schedule_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history of the games file with validity ranges across its captures."""
    return capture_history(RawTables(spark, tables_dir).schedule_snapshots)


def merged_schedule_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """The versioned history of the games file, built by merging one capture after the other, oldest first."""
    snapshots, folder = RawTables(spark, tables_dir).schedule_snapshots, history_dir or new_run_dir(spark, "schedule_history")
    captures = snapshots.select("captured_at").distinct().orderBy("captured_at").collect()  # one row per delivery of the file
    for number, (at,) in enumerate(captures):
        merge_capture(folder, number, snapshots.filter(F.col("captured_at") == moment(at)), at)
    return read_history(spark, folder, len(captures)) if captures else capture_history(snapshots)


def merge_capture(folder: str, number: int, capture: DataFrame, captured_at, capture_col: str = "captured_at") -> None:
    """Apply capture ``number`` of the games file to the versioned history in ``folder``.

    A capture adds two small tables: the versions it opens, for games whose value is new or changed, and the
    ends of those it closes, for games that are absent or changed.  Nothing written earlier is written again,
    so a history grows with its changes.  Values are compared as sets of distinct rows through one
    signature per game."""
    spark, columns = capture.sparkSession, [c for c in capture.columns if c not in (capture_col, "game_id")]
    rows = capture.select("game_id", *columns).distinct()
    signature = F.sha2(F.array_join(F.array_sort(F.collect_list(row_digest(columns))), ""), 256)
    found = rows.groupBy("game_id").agg(signature.alias("signature"))
    if number:
        opened, closed = _history_tables(spark, folder, number)
        held = opened.select("game_id", "valid_from", F.col("signature").alias("held")).distinct().join(
            closed, ["game_id", "valid_from"], "left_anti")
    else:
        held = found.select("game_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("string").alias("held")).limit(0)
    changed = held.join(found, "game_id", "full_outer").filter(~F.col("held").eqNullSafe(F.col("signature")))
    changed.filter(F.col("held").isNotNull()).select("game_id", "valid_from", moment(captured_at).alias("valid_to")).write.parquet(
        f"{folder}/closed/{number}")
    rows.join(changed.filter(F.col("signature").isNotNull()).select("game_id", "signature"), "game_id").withColumn(
        "valid_from", moment(captured_at)).write.parquet(f"{folder}/opened/{number}")


def _history_tables(spark: SparkSession, folder: str, captures: int) -> tuple[DataFrame, DataFrame]:
    return tuple(spark.read.parquet(*[f"{folder}/{name}/{n}" for n in range(captures)]) for name in ("opened", "closed"))


def read_history(spark: SparkSession, folder: str, captures: int) -> DataFrame:
    """All versions that the first ``captures`` captures opened, each with its end, if it has one."""
    opened, closed = _history_tables(spark, folder, captures)
    columns = [c for c in opened.columns if c not in ("game_id", "signature", "valid_from")]
    return opened.join(closed, ["game_id", "valid_from"], "left").select(
        "game_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *columns)


def schedule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of successive captures of the games file, the games that moved: another kickoff day or
    time, or another stadium.  A value missing from a capture is taken from the newest earlier one
    that has it, so a gap in the file is no change."""
    snapshots = RawTables(spark, tables_dir).schedule_snapshots.filter(F.col("captured_at").isNotNull())
    values = {"gameday": F.col("gameday"), "gametime": F.col("gametime"),
              "stadium": F.nullif(F.regexp_replace("stadium", r"(?U)^\s+|\s+$", ""), F.lit(""))}
    games = snapshots.groupBy("game_id", "captured_at").agg(*[F.min(v).alias(name) for name, v in values.items()])
    captures = snapshots.select("captured_at").distinct()  # one row per delivery of the file
    captures = captures.withColumn("previous_capture", F.lag("captured_at").over(Window.orderBy("captured_at")))
    history = Window.partitionBy("game_id").orderBy("captured_at")
    known = games.join(captures, "captured_at").select(
        "game_id", "captured_at", "previous_capture", F.lag("captured_at").over(history).alias("captured_from"),
        *[F.last(name, ignorenulls=True).over(history).alias(f"new_{name}") for name in values],
        *[F.last(name, ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1)).alias(f"old_{name}")
          for name in values])

    def differs(name: str) -> Column:
        return F.coalesce(F.col(f"old_{name}") != F.col(f"new_{name}"), F.lit(False))

    return (known.filter(F.col("captured_from") == F.col("previous_capture"))
            .select("captured_from", F.col("captured_at").alias("captured_to"), "game_id",
                    *[f"{age}_{name}" for name in values for age in ("old", "new")],
                    (differs("gameday") | differs("gametime")).alias("kickoff_changed"),
                    differs("stadium").alias("stadium_changed"))
            .filter(F.col("kickoff_changed") | F.col("stadium_changed")))


def _hour_number(moment: Column) -> Column:
    return F.floor(seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), moment) / 3600)


def kickoff_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game of the newest capture with the weather at the home team's stadium from one hour before
    kickoff to three hours after.  Kickoff times are five hours behind UTC all year.

    The range join is an equality join on team and hour: each kickoff is listed under the hours its
    reports can fall in, so a team with very many games is spread over its hours."""
    t = RawTables(spark, tables_dir)
    games = current_games(t.schedule_snapshots).select("game_id", "home_team", kickoff_time("gameday", "gametime").alias("kickoff_at"))
    return with_kickoff_weather(games, t.weather)


def kickoff_time(day: str, clock: str) -> Column:
    """A kickoff in UTC from its day and its 'HH:MM' time; NULL if there is no such time."""
    parts = F.when(F.col(clock).rlike("^([01][0-9]|2[0-3]):[0-5][0-9]$"), F.split(clock, ":"))
    return F.col(day).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), parts[0].cast("int") + 5, parts[1].cast("int"))


def with_kickoff_weather(games: DataFrame, weather: DataFrame) -> DataFrame:
    """The given rows, which have `home_team` and `kickoff_at`, with the weather around the kickoff."""
    first, last = (F.col("kickoff_at") + F.make_dt_interval(F.lit(0), F.lit(h)) for h in (-1, 3))
    kickoffs = (games.select("home_team", "kickoff_at").dropna().distinct()
                .withColumn("hour", F.explode(F.sequence(_hour_number(first), _hour_number(last)))))
    reports = weather.distinct().withColumn("hour", _hour_number(F.col("observed_at")))
    distance = F.abs(F.timestamp_diff("MICROSECOND", F.col("kickoff_at"), F.col("observed_at")))
    nearest = F.min(F.when(F.col("temperature_c").isNotNull(), F.struct(distance, "observed_at", "temperature_c")))
    weather = (kickoffs.join(reports, ["home_team", "hour"]).filter(F.col("observed_at").between(first, last))
               .groupBy("home_team", "kickoff_at")
               .agg(F.count(F.lit(1)).alias("reports"), nearest["temperature_c"].alias("temperature_c"),
                    F.max("wind_kph").alias("max_wind_kph"),
                    round_half_away(exact_double_sum("precipitation_mm"), 1).alias("precipitation_mm")))
    return (games.join(weather, ["home_team", "kickoff_at"], "left")
            .select(*games.columns, F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
                    "temperature_c", "max_wind_kph", "precipitation_mm"))


def rescheduled_kickoff_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The games whose kickoff moved between two captures of the games file, with the weather at the old and at the
    new time.  Both kickoffs of a game go through one weather join."""
    t = RawTables(spark, tables_dir)
    moved = schedule_changes(spark, tables_dir).filter("kickoff_changed")
    homes = t.schedule_snapshots.groupBy("game_id", F.col("captured_at").alias("captured_to")).agg(F.min("home_team").alias("home_team"))
    ages = F.explode(F.array(*[F.struct(F.lit(age).alias("age"), kickoff_time(f"{age}_gameday", f"{age}_gametime").alias("kickoff_at"))
                               for age in ("old", "new")])).alias("kickoff")
    kickoffs = moved.join(homes, ["game_id", "captured_to"]).select("captured_from", "captured_to", "game_id", "home_team", ages).select(
        "captured_from", "captured_to", "game_id", "home_team", "kickoff.*")
    measured = ["kickoff_at", "reports", "temperature_c", "max_wind_kph", "precipitation_mm"]
    key = ["captured_from", "captured_to", "game_id", "home_team"]
    both = with_kickoff_weather(kickoffs, t.weather).groupBy(*key).agg(*[
        F.max(F.when(F.col("age") == age, F.col(c))).alias(f"{age}_{c}") for c in measured for age in ("old", "new")])
    return both.select(*key, *[f"{age}_{c}" for c in measured for age in ("old", "new")])
