"""Operations plans: run history, table statistics, freshness, coverage, inventories,
schema contracts and data-quality checks over the warehouse's raw and audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import millis_between
from touchline.operators import contracts as C
from touchline.operators.changes import change_counts, fingerprint
from touchline.operators.latest import nth_newest_capture
from touchline.operators.lineage import freshness, newest_stat_per_table, reliability, repeat_download_summary
from touchline.operators.quality import check_result, duplicate_key_stats, failed_checks, quarantine_split
from touchline.operators.topk import ranked_top_k
from touchline.plans.common import current_games, current_plays
from touchline.sources.tables import WAREHOUSE_TABLES, RawTables

# Physical tables the raw inputs stand for in the warehouse catalog.
CORE_TABLES = {
    "core.game": "schedule_snapshots",
    "core.pbp": "plays",
    "core.team_season": "team_seasons",
    "core.player_week_stats": "player_weeks",
    "core.rosters": "rosters",
    "core.team_week_stats": "team_week_stats",
    "core.players": "players",
}


def core_catalog(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The warehouse catalog: qualified core names mapped to lazily read tables."""
    t = RawTables(spark, tables_dir)
    return {fqn: t.table(name) for fqn, name in CORE_TABLES.items() if t.has(name)}


def warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame | None]:
    """Every warehouse table by name; a table that cannot be read maps to None."""
    out = {}
    for name in WAREHOUSE_TABLES:
        try:
            out[name] = RawTables(spark, tables_dir).table(name)
        except Exception:
            out[name] = None
    return out


# ---------------------------------------------------------------- runs and statistics

def _col_or_null(df: DataFrame, name: str, typ: str):
    return F.col(name).cast(typ) if name in df.columns else F.lit(None).cast(typ)


def conform_runs(runs: DataFrame) -> DataFrame:
    """Runs in one layout whatever the audit table carries: a stored ``duration_ms`` is
    used when present, else it is derived from ``started_at`` and ``ended_at``; absent
    columns are typed NULLs."""
    if "duration_ms" in runs.columns:
        duration = F.col("duration_ms").cast("bigint")
    elif "ended_at" in runs.columns:
        duration = millis_between(F.col("started_at"), F.col("ended_at")).cast("bigint")
    else:
        duration = F.lit(None).cast("bigint")
    return runs.select(_col_or_null(runs, "run_id", "string").alias("run_id"),
                       F.col("started_at").alias("started_at"),
                       _col_or_null(runs, "ended_at", "timestamp_ntz").alias("ended_at"),
                       _col_or_null(runs, "component", "string").alias("component"),
                       _col_or_null(runs, "source", "string").alias("source"),
                       _col_or_null(runs, "outcome", "string").alias("outcome"),
                       duration.alias("duration_ms"),
                       _col_or_null(runs, "counts_json", "string").alias("counts_json"),
                       _col_or_null(runs, "error_class", "string").alias("error_class"),
                       _col_or_null(runs, "error_message", "string").alias("error_message"))


def latest_runs_df(runs: DataFrame, limit: int = 25) -> DataFrame:
    runs = conform_runs(runs)
    order = [F.col("started_at").desc_nulls_last(), F.col("component").asc_nulls_last(), F.col("run_id").asc_nulls_last()]
    top = ranked_top_k(runs, order, int(limit))
    return top.select(F.col("rank").cast("int").alias("rank"), "run_id", "started_at", "component", "source", "outcome",
                      "duration_ms", "counts_json", "error_class", "error_message")


def latest_runs(spark: SparkSession, tables_dir: str, limit: int = 25) -> DataFrame:
    """The newest load runs with outcome, duration, counts and error."""
    return latest_runs_df(RawTables(spark, tables_dir).ingest_runs, limit)


def conform_table_stats(stats: DataFrame) -> DataFrame:
    """Statistics in one layout: ``table_fqn`` is rebuilt from ``table_schema`` and
    ``table_name`` when absent, the time is ``captured_at`` else ``started_at``, and
    absent columns (``row_count`` in some layouts) are typed NULLs."""
    if "table_fqn" in stats.columns:
        fqn = F.col("table_fqn")
    else:
        fqn = F.concat_ws(".", _col_or_null(stats, "table_schema", "string"), _col_or_null(stats, "table_name", "string"))
    when = F.col("captured_at") if "captured_at" in stats.columns else _col_or_null(stats, "started_at", "timestamp_ntz")
    return stats.select(fqn.alias("table_fqn"), when.cast("timestamp_ntz").alias("captured_at"),
                        _col_or_null(stats, "stat_id", "string").alias("stat_id"),
                        _col_or_null(stats, "run_id", "string").alias("run_id"),
                        _col_or_null(stats, "row_count", "bigint").alias("row_count"),
                        _col_or_null(stats, "delta_row_count", "bigint").alias("delta_row_count"),
                        _col_or_null(stats, "note", "string").alias("note"))


def latest_table_stats_df(table_stats: DataFrame) -> DataFrame:
    s = newest_stat_per_table(conform_table_stats(table_stats))
    return s.select("table_fqn", F.split_part(F.col("table_fqn"), F.lit("."), F.lit(1)).alias("table_schema"),
                    F.split_part(F.col("table_fqn"), F.lit("."), F.lit(2)).alias("table_name"),
                    "captured_at", "run_id", "row_count", "delta_row_count", "note")


def latest_table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest recorded statistic of every audited table."""
    return latest_table_stats_df(RawTables(spark, tables_dir).table_stats)


def dataset_freshness(spark: SparkSession, tables_dir: str, as_of=None, max_age_seconds: int = 604800) -> DataFrame:
    """Per load component the latest successful run, its age and fresh/stale/never."""
    return freshness(RawTables(spark, tables_dir).ingest_runs, as_of, max_age_seconds)


def repeat_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw dataset, downloads that fetched the same content as the one before."""
    return repeat_download_summary(RawTables(spark, tables_dir).source_files)


def load_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load component: how often it succeeds, how much it retries and how long it takes to recover."""
    return reliability(RawTables(spark, tables_dir).ingest_runs)


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last run with its files grouped by dataset and its table statistics."""
    t = RawTables(spark, tables_dir)
    last = (t.ingest_runs.agg(F.max(F.struct("started_at", "run_id", "component", "outcome", "ended_at")).alias("r"))
            .select(F.col("r.run_id").alias("run_id"), F.col("r.component").alias("component"),
                    F.col("r.outcome").alias("outcome"), F.col("r.started_at").alias("started_at"),
                    F.col("r.ended_at").alias("ended_at")))
    last_id = last.select("run_id")
    files = (t.source_files.join(F.broadcast(last_id), "run_id", "left_semi")
             .groupBy("run_id", "dataset")
             .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"))
             .groupBy("run_id")
             .agg(F.array_sort(F.collect_list(F.struct("dataset", "files", "bytes"))).alias("files")))
    stats = (t.table_stats.join(F.broadcast(last_id), "run_id", "left_semi")
             .groupBy("run_id")
             .agg(F.array_sort(F.collect_list(F.struct("table_fqn", "captured_at", "row_count", "note", "stat_id")))
                  .alias("s")))
    stat_type = "array<struct<table_fqn:string,row_count:bigint,note:string>>"
    file_type = "array<struct<dataset:string,files:bigint,bytes:bigint>>"
    return (last.join(files, "run_id", "left").join(stats, "run_id", "left")
            .select("run_id", "component", "outcome", "started_at", "ended_at",
                    F.coalesce(F.col("files"), F.array().cast(file_type)).alias("files"),
                    F.coalesce(F.transform("s", lambda x: F.struct(x["table_fqn"].alias("table_fqn"),
                                                                  x["row_count"].alias("row_count"),
                                                                  x["note"].alias("note"))),
                               F.array().cast(stat_type)).alias("stats")))


def new_load_counts(t: RawTables, season_min: int = 2011) -> DataFrame:
    """Row counts a new load would publish, with the change note of each core table."""
    snaps = t.schedule_snapshots
    inc = nth_newest_capture(snaps, 1).filter(F.col("season") >= season_min)
    ex = nth_newest_capture(snaps, 2).filter(F.col("season") >= season_min)
    cmp_cols = [c for c in snaps.columns if c != "captured_at"]
    game = change_counts(inc, ex, ["game_id"], cmp_cols).select(
        F.lit("core.game").alias("table_fqn"), F.col("incoming_rows").alias("row_count"),
        F.format_string("season >= %d; ins=%d upd=%d del=%d", F.lit(season_min), "inserted", "updated", "deleted")
        .alias("note"))
    pws = (t.player_weeks.filter(F.col("season") >= season_min).agg(F.count(F.lit(1)).alias("row_count"))
           .select(F.lit("core.player_week_stats").alias("table_fqn"), "row_count",
                   F.format_string("season >= %d; ins=%d upd=0 del=0", F.lit(season_min), "row_count").alias("note")))
    return game.unionByName(pws)


def table_stat_delta(spark: SparkSession, tables_dir: str, season_min: int = 2011) -> DataFrame:
    """Row count, previously recorded count, delta and change note of a new load."""
    t = RawTables(spark, tables_dir)
    prev = newest_stat_per_table(t.table_stats).select("table_fqn", F.col("row_count").alias("previous_row_count"))
    new = new_load_counts(t, season_min)
    return (new.join(prev, "table_fqn", "left")
            .select("table_fqn", "row_count", "previous_row_count",
                    (F.col("row_count") - F.col("previous_row_count")).alias("delta_row_count"), "note"))


# ---------------------------------------------------------------- catalog and contracts

def resolve_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each logical dataset the first candidate table that exists and its columns."""
    return C.resolve_datasets(spark, core_catalog(spark, tables_dir))


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play table under its logical field names, absent fields as typed NULLs."""
    return C.conform(RawTables(spark, tables_dir).plays)


def infer_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred weekly-player key and team key column of every warehouse table."""
    tables = {n: df for n, df in warehouse_tables(spark, tables_dir).items() if df is not None}
    return C.infer_keys(spark, tables)


# Key columns each load needs in its staged input.
LOAD_REQUIREMENTS = [
    ("plays", ["game_id", "play_id"]),
    ("schedule_snapshots", ["game_id"]),
    ("team_seasons", ["season"]),
    ("player_weeks", ["season", "player_id"]),
]


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each load's key columns exist in its staged input."""
    t = RawTables(spark, tables_dir)
    return C.required_columns_report(spark, [(name, t.table(name), cols) for name, cols in LOAD_REQUIREMENTS])


def schema_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logical dataset: resolved table, size, missing required fields, first columns."""
    return C.schema_diagnostics(spark, core_catalog(spark, tables_dir))


def season_slice(spark: SparkSession, tables_dir: str, season_min: int = 2011) -> DataFrame:
    """Weekly player rows of the seasons a load covers."""
    return C.season_slice(RawTables(spark, tables_dir).player_weeks, season_min=season_min)


def table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of every warehouse table, counted in one job."""
    tables = warehouse_tables(spark, tables_dir)
    readable = {n: df for n, df in tables.items() if df is not None}
    meta = spark.createDataFrame([(n, len(df.columns) if df is not None else None) for n, df in tables.items()],
                                 "table_name string, column_count int")
    return (meta.join(C.count_rows(spark, readable), "table_name", "left")
            .select("table_name", "row_count", "column_count"))


def column_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of every warehouse table with position, type and nullability."""
    tables = {n: df for n, df in warehouse_tables(spark, tables_dir).items() if df is not None}
    return C.column_inventory(spark, tables)


COVERAGE_DATASETS = ["Games", "Play-by-play", "Teams", "Player week stats", "Team week stats", "Rosters"]


def coverage_overview(spark: SparkSession, tables_dir: str, table_counts: DataFrame | None = None) -> DataFrame:
    """Per logical dataset: present, current rows, last audited rows and when last seen.

    ``table_counts`` (table_name, row_count) of the raw tables, when a caller has already
    counted them, is reused instead of scanning the tables again."""
    catalog = core_catalog(spark, tables_dir)
    resolved = [(label, C.resolve(catalog, cands)) for label, cands in C.DATASET_CANDIDATES
                if label in COVERAGE_DATASETS]
    meta = spark.createDataFrame([(label, fqn, CORE_TABLES.get(fqn)) for label, fqn in resolved],
                                 "dataset string, table_fqn string, raw_name string")
    if table_counts is None:
        table_counts = C.count_rows(spark, {CORE_TABLES[fqn]: catalog[fqn] for _, fqn in resolved if fqn})
    counts = table_counts.select(F.col("table_name").alias("raw_name"), F.col("row_count").alias("current_rows"))
    meta = meta.join(counts, "raw_name", "left").drop("raw_name")
    stats = newest_stat_per_table(RawTables(spark, tables_dir).table_stats).select(
        "table_fqn", F.col("row_count").alias("audited_rows"), F.col("captured_at").alias("last_seen"))
    return (meta.join(stats, "table_fqn", "left")
            .select("dataset", "table_fqn", F.col("table_fqn").isNotNull().alias("present"), "current_rows",
                    "audited_rows", "last_seen"))


def warehouse_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard payload in long form, one row per item: section, position and the item
    as JSON.  Sections: tables, runs (last ten), season_overview, coverage, latest_stats
    and latest_ok_run (the newest 'ok' run among those ten)."""
    from touchline.plans.games import week_overview

    t = RawTables(spark, tables_dir)

    def section(name: str, df: DataFrame, order: list) -> DataFrame:
        ranked = df.withColumn("__pos", F.row_number().over(Window.orderBy(*order)))
        return ranked.select(F.lit(name).alias("section"), F.col("__pos").cast("int").alias("position"),
                             F.to_json(F.struct(*[c for c in df.columns])).alias("item"))

    inventory = table_inventory(spark, tables_dir)
    runs = latest_runs_df(t.ingest_runs, 10)
    ok_run = (runs.filter(F.col("outcome") == "ok").orderBy("rank").limit(1))
    parts = [
        section("tables", inventory, ["table_name"]),
        section("runs", runs, ["rank"]),
        section("season_overview", week_overview(current_games(t.schedule_snapshots)),
                [F.col("season").desc_nulls_last(), F.col("season_type").asc_nulls_last(), F.col("week").asc_nulls_last()]),
        section("coverage", coverage_overview(spark, tables_dir, inventory.select("table_name", "row_count")),
                ["dataset"]),
        section("latest_stats", latest_table_stats_df(t.table_stats), ["table_fqn"]),
        section("latest_ok_run", ok_run, ["rank"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- gates and checks

def row_floor_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each staged input against its floor (all seasons, repeats included)."""
    t = RawTables(spark, tables_dir)
    inputs = [("games", nth_newest_capture(t.schedule_snapshots, 1), 1000), ("teams", t.team_seasons, 100),
              ("plays", t.plays, 10000), ("player_stats", t.player_weeks, 10000)]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("input_name"), "row_count", F.lit(floor).cast("bigint").alias("min_rows"))
        for name, df, floor in inputs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("row_count") >= F.col("min_rows"))


# Key of each loaded table for the duplicate-key gate.
LOAD_KEYS = [
    ("plays", ["game_id", "play_id"]),
    ("games", ["game_id"]),
    ("player_weeks", ["season", "season_type", "week", "player_id"]),
    ("team_seasons", ["season", "team_abbr"]),
    ("players", ["player_id"]),
]


def duplicate_key_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one row in each loaded table."""
    t = RawTables(spark, tables_dir)
    sources = {"plays": t.plays, "games": nth_newest_capture(t.schedule_snapshots, 1), "player_weeks": t.player_weeks,
               "team_seasons": t.team_seasons, "players": t.players}
    parts = [duplicate_key_stats(sources[name], keys).select(
        F.lit(name).alias("table_name"), F.array(*[F.lit(k) for k in keys]).alias("key_columns"),
        "duplicate_groups", "surplus_rows") for name, keys in LOAD_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("duplicate_groups") == 0)


def change_counts_between_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated and deleted rows between the two newest games-file captures."""
    snaps = RawTables(spark, tables_dir).schedule_snapshots
    cmp_cols = [c for c in snaps.columns if c != "captured_at"]
    return change_counts(nth_newest_capture(snaps, 1), nth_newest_capture(snaps, 2), ["game_id"], cmp_cols).drop("duplicate_keys")


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every games-file row with a digest of its values (NULL differs from empty text)."""
    snaps = RawTables(spark, tables_dir).schedule_snapshots
    cols = [c for c in snaps.columns if c != "captured_at"]
    return snaps.select("game_id", "captured_at", fingerprint(cols).alias("fingerprint"))


def implausible_checks() -> list:
    """Plausibility checks of a weekly player row, in report order."""
    counts = ["completions", "attempts", "passing_tds", "interceptions", "carries", "rushing_tds", "receptions",
              "targets", "receiving_tds"]
    negative = None
    for c in counts:
        term = F.col(c) < 0
        negative = term if negative is None else (negative | term)
    return [("completions_gt_attempts", F.col("completions") > F.col("attempts")),
            ("receptions_gt_targets", F.col("receptions") > F.col("targets")),
            ("negative_count", negative),
            ("missing_team", F.col("recent_team").isNull())]


def quarantine_player_rows(player_weeks: DataFrame) -> tuple[DataFrame, DataFrame]:
    return quarantine_split(player_weeks, implausible_checks())


QUARANTINE_COLUMNS = ("player_id", "season", "week", "season_type", "recent_team", "failed")


def player_stat_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly player rows failing a plausibility check, with the names of the checks."""
    bad, _ = quarantine_player_rows(RawTables(spark, tables_dir).player_weeks)
    return bad.select(*QUARANTINE_COLUMNS)


def data_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result row per named data-quality check with pass rate and outcome.

    Each check is a single aggregate (key checks count per key first, map-side combined)
    and the six one-row results are unioned."""
    from touchline.plans.plays import FINAL_COLUMNS, reconcile_df

    t = RawTables(spark, tables_dir)
    plays, pw = t.plays, t.player_weeks

    def key_check(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        return per_key.agg(check_result(name, "error", F.coalesce(F.sum("n"), F.lit(0)),
                                        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))).alias("r"))

    recon = reconcile_df(current_games(t.schedule_snapshots), current_plays(plays, FINAL_COLUMNS))
    flagged = pw.select(F.size(failed_checks(implausible_checks())).alias("n_failed"))
    # one pass over the feed serves both of its checks: counts per play key, with the
    # NULL-EPA rows of each key summed alongside
    per_play = (plays.groupBy("game_id", "play_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("epa").isNull()).alias("null_epa")))
    feed = per_play.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dup_rows"),
                        F.coalesce(F.sum("null_epa"), F.lit(0)).alias("null_epa"))
    feed_checks = feed.select(F.explode(F.array(
        check_result("plays_duplicate_key", "error", F.col("rows"), F.col("dup_rows")),
        check_result("plays_null_epa", "warn", F.col("rows"), F.col("null_epa")))).alias("r"))
    parts = [
        feed_checks,
        key_check("games_duplicate_key", nth_newest_capture(t.schedule_snapshots, 1), ["game_id"]),
        key_check("team_seasons_duplicate_key", t.team_seasons, ["season", "team_abbr"]),
        recon.agg(check_result("games_score_mismatch", "warn", F.count(F.lit(1)),
                               F.count_if(F.col("status") == "mismatch")).alias("r")),
        flagged.agg(check_result("player_weeks_implausible", "warn", F.count(F.lit(1)),
                                 F.count_if(F.col("n_failed") > 0)).alias("r")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("r.*")
