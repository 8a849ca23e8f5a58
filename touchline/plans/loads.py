"""Audited load jobs: stage, gate, diff, publish and record.

Every job follows the same shape: register the run, record the provenance of its input
files, stage the input (written once and read back), check required columns, row floors
and duplicate keys, count changes against what core holds, write run-scoped versions,
commit them together only when every gate passed, record table statistics and finish
the run.  A failure marks the run 'fail' and leaves the published data untouched.

Only bounded results reach the Spark driver: per-table counts and the outcome.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.changes import change_counts
from touchline.operators.contracts import check_required, infer_player_key, season_slice
from touchline.operators.key_ranges import change_counts_by_range, new_rows_by_range, range_digests
from touchline.operators.latest import latest_versions, nth_newest_capture
from touchline.operators.lineage import FINISH_EVENT_SCHEMA, START_EVENT_SCHEMA, UnknownRunError, fold_run_events
from touchline.operators.quality import duplicate_key_stats
from touchline.plans.common import PLAY_KEY
from touchline.plans.plays import derive_scoring_events
from touchline.sources.digests import file_digests
from touchline.sources.tables import RawTables
from touchline.sources.warehouse import Warehouse, new_run_id
from touchline.session import new_run_dir

RESULT_SCHEMA = ("table_fqn string, incoming_rows bigint, existing_rows bigint, inserted bigint, updated bigint, "
                 "deleted bigint, duplicate_keys bigint, outcome string")
TABLE_STAT_SCHEMA = ("stat_id string, run_id string, table_fqn string, captured_at timestamp_ntz, row_count bigint, "
                     "previous_row_count bigint, delta_row_count bigint, note string")
SCORING_KEY = ("game_id", "play_id", "scoring_type")
# Summaries published with each season of core.pbp: a digest per game, and a sketch of the games of each week.
PLAY_DIGESTS = "digest.pbp"
WEEK_SKETCHES = "sketch.pbp_week"


def _now() -> str:
    return time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())


# ---------------------------------------------------------------------------- run ledger

class RunLedger:
    """Append-only start and finish events of load runs, folded into one row per run."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark

    @staticmethod
    def new_id() -> str:
        return new_run_id()

    def start(self, component: str, source: str, params: dict) -> str:
        run_id = new_run_id()
        self.start_many([(run_id, component, source, params)])
        return run_id

    def start_many(self, runs: list[tuple[str, str, str, dict]]) -> None:
        """Append start events (run_id, component, source, params) in one write."""
        now = _now()
        rows = [(run_id, component, source, now, json.dumps(params, separators=(",", ":"), sort_keys=True))
                for run_id, component, source, params in runs]
        df = self.spark.createDataFrame(rows, "run_id string, component string, source string, started_at string, "
                                              "params_json string")
        self.wh.append_audit("run_start", df.withColumn("started_at", F.to_timestamp_ntz("started_at"))
                             .coalesce(1))

    def finish(self, run_id: str, outcome: str, counts: dict | None = None, retry_count: int = 0,
               error: BaseException | None = None) -> None:
        self.finish_many([(run_id, outcome, counts, error)], retry_count)

    def finish_many(self, finishes: list[tuple], retry_count: int = 0) -> None:
        """Append finish events (run_id, outcome, counts[, error]); a run id that never
        started raises :class:`UnknownRunError` and nothing is written."""
        ids = [f[0] for f in finishes]
        starts = self.wh.read_audit("run_start", START_EVENT_SCHEMA)
        known = {r.run_id for r in starts.filter(F.col("run_id").isin(ids)).select("run_id").distinct().collect()}
        unknown = [i for i in ids if i not in known]
        if unknown:
            raise UnknownRunError(f"unknown run id(s) {unknown}")
        now = _now()
        rows = []
        for f in finishes:
            run_id, outcome, counts = f[:3]
            error = f[3] if len(f) > 3 else None
            err_code = getattr(error, "code", None) if error is not None else None
            rows.append((run_id, now, outcome, json.dumps(counts or {}, separators=(",", ":"), sort_keys=True),
                         retry_count, type(error).__name__ if error is not None else None,
                         None if err_code is None else str(err_code), None if error is None else str(error)))
        df = self.spark.createDataFrame(rows, FINISH_EVENT_SCHEMA.replace("ended_at timestamp_ntz", "ended_at string"))
        self.wh.append_audit("run_finish", df.withColumn("ended_at", F.to_timestamp_ntz("ended_at")).coalesce(1))
        for f in finishes:
            if len(f) > 3 and f[3] is not None:
                f[3].recorded = True  # tells a caller that may go on from one that must not

    def ledger(self) -> DataFrame:
        return fold_run_events(self.wh.read_audit("run_start", START_EVENT_SCHEMA),
                               self.wh.read_audit("run_finish", FINISH_EVENT_SCHEMA))


def record_source_files(wh: Warehouse, run_id: str | list[str], source: str, dataset: str, df: DataFrame,
                        digests: bool = True) -> None:
    """Provenance of the files behind ``df``, appended to the source-file audit table (once per run
    when several runs read the same files).

    With ``digests`` the files are read once more as streams, for their SHA-256; loads through the same
    warehouse handle that read the same files do so once. Without, path and size come from the scan's
    file metadata, and nothing is read again."""
    run_ids = [run_id] if isinstance(run_id, str) else list(run_id)
    if digests:
        paths = df.inputFiles()
        if not paths:
            return
        known = wh.file_digests.get(dataset)
        if known is None or known[0] != paths:
            known = wh.file_digests[dataset] = paths, file_digests(wh.spark, paths)
        files = known[1]
    else:
        files = source_file_list(df).select("path", F.lit(None).cast("string").alias("sha256"), "length")
    rows = files.withColumn("run_id", F.explode(F.array(*[F.lit(r) for r in run_ids]))).select(
        F.expr("uuid()").alias("file_id"), "run_id", F.lit(source).alias("source"),
        F.lit(dataset).alias("dataset"), F.col("path").alias("url"), F.col("path").alias("local_path"),
        F.to_timestamp_ntz(F.lit(_now())).alias("retrieved_at"), "sha256", F.col("length").cast("bigint").alias("size_bytes"))
    wh.append_audit("ingest_source_file", rows)


def source_file_list(df: DataFrame) -> DataFrame:
    """`path`, `length` and `modified_at` of the files behind ``df``, from the metadata of their scan. The Spark driver
    sees no list of them."""
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("length"),
                     F.col("_metadata.file_modification_time").alias("modified_at")).distinct()


def record_table_stats(wh: Warehouse, run_id: str, stats: list[tuple[str, DataFrame | int, str]]) -> None:
    """Append (table, row count, previous recorded count, delta, note) for each table.
    A count is either known (the rows just published) or an aggregate of a DataFrame;
    previous counts come from the audit."""
    prev = wh.read_audit("ingest_table_stat", TABLE_STAT_SCHEMA)
    newest = (prev.groupBy("table_fqn").agg(F.max(F.struct("captured_at", "stat_id", "row_count")).alias("p"))
              .select("table_fqn", F.col("p.row_count").alias("previous_row_count")))

    def count_of(fqn: str, src, note: str) -> DataFrame:
        if isinstance(src, int):
            return wh.spark.range(1).select(F.lit(fqn).alias("table_fqn"), F.lit(src).cast("bigint").alias("row_count"),
                                            F.lit(note).alias("note"))
        return src.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(fqn).alias("table_fqn"), "row_count",
                                                                    F.lit(note).alias("note"))

    parts = [count_of(fqn, src, note) for fqn, src, note in stats]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    rows = (counts.join(newest, "table_fqn", "left")
            .select(F.expr("uuid()").alias("stat_id"), F.lit(run_id).alias("run_id"), "table_fqn",
                    F.to_timestamp_ntz(F.lit(_now())).alias("captured_at"), "row_count", "previous_row_count",
                    (F.col("row_count") - F.col("previous_row_count")).alias("delta_row_count"), "note"))
    wh.append_audit("ingest_table_stat", rows.coalesce(1))


@dataclass
class TableLoad:
    """Counts of one target table of a load."""
    table_fqn: str
    incoming_rows: int
    existing_rows: int
    inserted: int
    updated: int
    deleted: int
    duplicate_keys: int

    def note(self, prefix: str) -> str:
        return f"{prefix}; ins={self.inserted} upd={self.updated} del={self.deleted}"


def measure(table_fqn: str, incoming: DataFrame, existing: DataFrame | None, key: tuple | list,
            compare_cols: list[str]) -> TableLoad:
    """Change counts and duplicate keys of one target in one small collected result."""
    return TableLoad(table_fqn, **change_counts(incoming, existing, list(key), compare_cols).first().asDict())


def results_frame(spark: SparkSession, loads: list[TableLoad], outcome: str) -> DataFrame:
    rows = [(t.table_fqn, t.incoming_rows, t.existing_rows, t.inserted, t.updated, t.deleted, t.duplicate_keys, outcome)
            for t in loads]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def warehouse_for(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    wh = Warehouse(spark, warehouse_dir or new_run_dir(spark, "warehouse"))
    wh.ensure_areas()
    return wh


# ---------------------------------------------------------------------------- games and teams

def load_games_teams_run(wh: Warehouse, snapshots: DataFrame, team_seasons: DataFrame, season_min: int = 2011,
                         min_games: int = 1000, min_teams: int = 100) -> DataFrame:
    """Load the newest games capture and the team seasons into core.game and
    core.team_season.  Changes are counted against what core holds; while core has no games,
    the previous capture is the baseline."""
    spark = wh.spark
    ledger = RunLedger(wh)
    params = {"season_min": season_min, "min_games": min_games, "min_teams": min_teams}
    run_id = ledger.start("load_games_teams", "schedule_snapshots,team_seasons", params)
    try:
        record_source_files(wh, run_id, "league_schedule", "games", snapshots)
        record_source_files(wh, run_id, "league_schedule", "teams", team_seasons)
        check_required(snapshots, ["game_id"], "games")
        check_required(team_seasons, ["season"], "teams")
        games_stg, n_games = wh.stage_counted("games", nth_newest_capture(snapshots, 1))
        held_games, held_teams = wh.read("core.game"), wh.read("core.team_season")
        if held_games is None:
            held_games = wh.stage("games_previous", nth_newest_capture(snapshots, 2))
        teams_stg, n_teams = wh.stage_counted("teams", team_seasons)
        games_in = season_slice(games_stg, season_min=season_min)
        games_ex = season_slice(held_games, season_min=season_min)
        teams_in = season_slice(teams_stg, season_min=season_min)
        cmp_games = [c for c in games_in.columns if c != "captured_at"]
        game = measure("core.game", games_in, games_ex, ["game_id"], cmp_games)
        team = measure("core.team_season", teams_in, held_teams, ["season", "team_abbr"], list(teams_in.columns))
        ok = n_games >= min_games and n_teams >= min_teams and game.duplicate_keys == 0 and team.duplicate_keys == 0
        outcome = "ok" if ok else "fail"
        if ok:
            g_path = wh.write_version("core.game", games_in, run_id, by_season=False)
            t_path = wh.write_version("core.team_season", teams_in, run_id, by_season=False)
            wh.commit(run_id, [("core.game", None, g_path, games_in.schema, False),
                               ("core.team_season", None, t_path, teams_in.schema, False)])
            prefix = f"season >= {season_min}"
            record_table_stats(wh, run_id, [("core.game", game.incoming_rows, game.note(prefix)),
                                            ("core.team_season", team.incoming_rows, team.note(prefix))])
        counts = {"games": game.__dict__, "teams": team.__dict__, "floors": {"games": n_games, "teams": n_teams}}
        ledger.finish(run_id, outcome, counts)
        return results_frame(spark, [game, team], outcome)
    except Exception as exc:
        ledger.finish(run_id, "fail", error=exc)
        raise


def load_games_teams(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, season_min: int = 2011,
                     min_games: int = 1000, min_teams: int = 100) -> DataFrame:
    """Games and team seasons into core with floors, key gates, change counts and audit."""
    t = RawTables(spark, tables_dir)
    return load_games_teams_run(warehouse_for(spark, warehouse_dir), t.schedule_snapshots, t.team_seasons,
                                season_min, min_games, min_teams)


# ---------------------------------------------------------------------------- plays

def current_season_plays(plays: DataFrame, season: int) -> DataFrame:
    return latest_versions(plays.filter(F.col("season") == season), PLAY_KEY, "received_at")


def load_plays_seasons_run(wh: Warehouse, plays: DataFrame, seasons: list[int], min_rows: int = 10000,
                           staged: tuple[DataFrame, int] | None = None, feed_mark: str | None = None) -> DataFrame:
    """Load several seasons of the play feed, one audited run per season.

    Each season is its own load (own run record, own gates, own commit of core.pbp and
    core.scoring_event for that season), but the work is shared: the feed is staged once,
    change counts and duplicate keys are computed for all seasons in one grouped job each,
    and the passing seasons are written in one partitioned write.  Returns one row per
    (season, table) with the counts and the outcome of that season's load.  ``feed_mark`` is
    kept with the runs and names the feed they loaded."""
    spark = wh.spark
    if not seasons:
        return spark.createDataFrame([], "season int, " + RESULT_SCHEMA)
    ledger = RunLedger(wh)
    runs = {s: ledger.new_id() for s in seasons}
    params = {"min_rows": min_rows} | ({"feed": feed_mark} if feed_mark else {})
    ledger.start_many([(runs[s], "load_plays_season", "plays", params | {"season": s}) for s in seasons])
    try:
        record_source_files(wh, list(runs.values()), "league_pbp", "pbp", plays, digests=False)
        check_required(plays, list(PLAY_KEY), "plays")
        if staged is None:
            staged, n_feed = wh.stage_counted("pbp", plays)
        else:
            staged, n_feed = staged
        wanted = staged.filter(F.col("season").isin(seasons))
        batch_id = new_run_id()
        current = latest_versions(wanted, PLAY_KEY, "received_at", in_ranges=True)
        p_path = wh.write_version("core.pbp", current, batch_id, True, order=PLAY_KEY, in_ranges=True)
        incoming = wh.read_version(p_path, current.schema, True)  # readers see only the seasons committed below
        inc_events = derive_scoring_events(incoming)
        ex_events = wh.read("core.scoring_event", only_seasons=seasons)
        digests = range_digests(incoming, PLAY_KEY, [c for c in incoming.columns if c != "received_at"], ["season"])
        d_path = wh.write_version(PLAY_DIGESTS, digests, batch_id, True)
        metrics = season_metrics(seasons, {
            "core.pbp": play_changes(wh, incoming, wh.read_version(d_path, digests.schema, True), seasons),
            "core.scoring_event": change_counts(inc_events, ex_events, SCORING_KEY, by=["season"])})
        passing = [s for s in seasons
                   if n_feed >= min_rows and all(metrics[(s, f)].duplicate_keys == 0
                                                 for f in ("core.pbp", "core.scoring_event"))]
        if passing:
            sketches = week_sketches(incoming)
            s_path = wh.write_version(WEEK_SKETCHES, sketches, batch_id, True)
            e_path = wh.write_version("core.scoring_event", inc_events.filter(F.col("season").isin(passing)),
                                      batch_id, True, order=PLAY_KEY)
            wh.commit(batch_id, [entry for s in passing for entry in (
                ("core.pbp", s, p_path, incoming.schema, True, runs[s]),
                ("core.scoring_event", s, e_path, inc_events.schema, True, runs[s]),
                (PLAY_DIGESTS, s, d_path, digests.schema, True, runs[s]),
                (WEEK_SKETCHES, s, s_path, sketches.schema, True, runs[s]))])
            record_season_stats(wh, runs, passing, metrics)
        finishes = []
        for s in seasons:
            outcome = "ok" if s in passing else "fail"
            counts = {"pbp": metrics[(s, "core.pbp")].__dict__,
                      "scoring_event": metrics[(s, "core.scoring_event")].__dict__, "feed_rows": n_feed}
            finishes.append((runs[s], outcome, counts))
        ledger.finish_many(finishes)
        rows = [(s, *_result_tuple(metrics[(s, f)], "ok" if s in passing else "fail"))
                for s in seasons for f in ("core.pbp", "core.scoring_event")]
        return spark.createDataFrame(rows, "season int, " + RESULT_SCHEMA)
    except Exception as exc:
        ledger.finish_many([(runs[s], "fail", None, exc) for s in seasons])
        raise


def play_changes(wh: Warehouse, incoming: DataFrame, digests: DataFrame, seasons: list[int]) -> DataFrame:
    """Change counts per season between incoming plays and core.pbp.  Where core has digests of all these seasons, only
    games whose digests differ are read; where it has none of their plays, the digests alone tell the counts."""
    existing = wh.read("core.pbp", only_seasons=seasons)
    if existing is None:
        return new_rows_by_range(digests, by=["season"])
    compared = [c for c in incoming.columns if c != "received_at"]
    held = {c.season for c in wh.commits() if c.table_fqn == "core.pbp" and c.season in (None, *seasons)}
    if not held or held - wh.seasons_with("core.pbp", PLAY_DIGESTS):
        return change_counts(incoming, existing, PLAY_KEY, compared, by=["season"])
    stored = wh.read(PLAY_DIGESTS, only_seasons=seasons)
    return change_counts_by_range(incoming, existing, PLAY_KEY, compared, digests, stored, by=["season"])


def week_sketches(plays: DataFrame) -> DataFrame:
    """Per week a HyperLogLog sketch of its games, about 10 KB each."""
    return plays.groupBy("season", "season_type", "week").agg(F.hll_sketch_agg("game_id", 14).alias("games"))


def season_metrics(seasons: list[int], changes: dict[str, DataFrame]) -> dict:
    """Change counts and duplicate keys per (season, table) from each table's counts by season, collected once (one
    small row per season and table)."""
    parts = [counts.withColumn("table_fqn", F.lit(fqn)) for fqn, counts in changes.items()]
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    got = {(r.season, r.table_fqn): r for r in allm.collect()}
    out = {}
    for s in seasons:
        for fqn in changes:
            r = got.get((s, fqn))
            val = (lambda name: (getattr(r, name) or 0) if r is not None else 0)
            out[(s, fqn)] = TableLoad(fqn, val("incoming_rows"), val("existing_rows"), val("inserted"),
                                      val("updated"), val("deleted"), val("duplicate_keys"))
    return out


def _result_tuple(t: TableLoad, outcome: str) -> tuple:
    return (t.table_fqn, t.incoming_rows, t.existing_rows, t.inserted, t.updated, t.deleted, t.duplicate_keys, outcome)


def record_season_stats(wh: Warehouse, runs: dict, seasons: list[int], metrics: dict) -> None:
    """Per table and published season: the rows now visible (exactly the published
    incoming rows), the previous count recorded for that season, the delta and the note."""
    spark = wh.spark
    rows = [(runs[s], fqn, metrics[(s, fqn)].incoming_rows, metrics[(s, fqn)].note(f"season={s}"), f"season={s};")
            for s in seasons for fqn in ("core.pbp", "core.scoring_event")]
    new = spark.createDataFrame(rows, "run_id string, table_fqn string, row_count bigint, note string, prefix string")
    prev = wh.read_audit("ingest_table_stat", TABLE_STAT_SCHEMA)
    newest = (prev.withColumn("prefix", F.regexp_extract("note", r"^(season=[^;]*;)", 1))
              .groupBy("table_fqn", "prefix").agg(F.max(F.struct("captured_at", "stat_id", "row_count")).alias("p"))
              .select("table_fqn", "prefix", F.col("p.row_count").alias("previous_row_count")))
    out = (new.join(newest, ["table_fqn", "prefix"], "left")
           .select(F.expr("uuid()").alias("stat_id"), "run_id", "table_fqn",
                   F.to_timestamp_ntz(F.lit(_now())).alias("captured_at"), "row_count", "previous_row_count",
                   (F.col("row_count") - F.col("previous_row_count")).alias("delta_row_count"), "note"))
    wh.append_audit("ingest_table_stat", out.coalesce(1))


def load_plays_season_run(wh: Warehouse, plays: DataFrame, season: int, min_rows: int = 10000,
                          staged: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Load one season of the play feed into core.pbp and core.scoring_event, replacing
    only that season of both tables, together, and only when every gate passed."""
    return load_plays_seasons_run(wh, plays, [season], min_rows, staged).drop("season")


# ---------------------------------------------------------------------------- player statistics

def load_player_stats_run(wh: Warehouse, player_weeks: DataFrame, season_min: int = 2011,
                          min_rows: int = 10000) -> DataFrame:
    """Weekly player statistics under the inferred key into core.player_week_stats."""
    spark = wh.spark
    ledger = RunLedger(wh)
    run_id = ledger.start("load_player_stats", "player_weeks", {"season_min": season_min, "min_rows": min_rows})
    try:
        record_source_files(wh, run_id, "league_player_stats", "player_stats", player_weeks, digests=False)
        key, missing = infer_player_key(player_weeks.columns)
        if key is None:
            check_required(player_weeks, missing, "player_stats")
        staged, n_rows = wh.stage_counted("player_stats", player_weeks)
        incoming = season_slice(staged, season_min=season_min)
        existing = wh.read("core.player_week_stats")
        stats = measure("core.player_week_stats", incoming, existing, key, list(incoming.columns))
        ok = n_rows >= min_rows and stats.duplicate_keys == 0
        outcome = "ok" if ok else "fail"
        if ok:
            path = wh.write_version("core.player_week_stats", incoming, run_id, by_season=False)
            wh.commit(run_id, [("core.player_week_stats", None, path, incoming.schema, False)])
            note = f"key={','.join(key)}; " + stats.note(f"season >= {season_min}")
            record_table_stats(wh, run_id, [("core.player_week_stats", stats.incoming_rows, note)])
        ledger.finish(run_id, outcome, {"player_week_stats": stats.__dict__, "key": key, "rows": n_rows})
        return results_frame(spark, [stats], outcome)
    except Exception as exc:
        ledger.finish(run_id, "fail", error=exc)
        raise


def load_player_stats(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, season_min: int = 2011,
                      min_rows: int = 10000) -> DataFrame:
    """Weekly player statistics into core under the inferred key, gated and audited."""
    return load_player_stats_run(warehouse_for(spark, warehouse_dir), RawTables(spark, tables_dir).player_weeks,
                                 season_min, min_rows)


# ---------------------------------------------------------------------------- backfill

BACKFILL_TABLES = ["core.game", "core.team_season", "core.pbp", "core.scoring_event", "core.player_week_stats"]


def core_season_counts(wh: Warehouse) -> DataFrame:
    """Rows visible per published core table and season (one job over a union).  Of tables with folders by season only the
    Parquet footers are read."""
    parts = []
    for fqn in BACKFILL_TABLES:
        df = wh.read(fqn, season_of_folder=True)
        if df is not None:
            parts.append(df.groupBy("season").agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(fqn).alias("table_fqn"), "season", "row_count"))
    if not parts:
        return wh.spark.createDataFrame([], "table_fqn string, season int, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def files_mark(df: DataFrame) -> str:
    """A short mark of the files behind ``df``: it changes with their paths, sizes or times of change."""
    files = source_file_list(df)
    found = files.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)")).alias("sum")).first()
    return f"{found.n}:{found['sum']}"


def seasons_loaded_from(wh: Warehouse, feed_mark: str) -> set[int]:
    """Seasons of core.pbp whose visible rows were loaded from the feed with this mark."""
    runs = wh.read_audit("run_start", START_EVENT_SCHEMA).filter(F.get_json_object("params_json", "$.feed") == feed_mark)
    loaded = {r.run_id for r in runs.select("run_id").collect()}  # one run per season and attempt
    visible: dict[int, str] = {}
    for c in sorted((c for c in wh.commits() if c.table_fqn == "core.pbp"), key=lambda c: c.seq):
        visible = {} if c.whole_table else visible | {c.season: c.run_id}
    return {season for season, run_id in visible.items() if run_id in loaded}


def ran_through(load, *args, **kwargs) -> bool:
    """Run a load; False if it failed and its run record says so.  Any other error is raised."""
    try:
        load(*args, **kwargs)
    except Exception as error:
        if not getattr(error, "recorded", False):
            raise
        return False
    return True


def full_backfill_run(wh: Warehouse, t: RawTables, seasons_at_once: int = 8) -> DataFrame:
    """Games and teams, every season of plays in ascending order, then player statistics.

    A failed load does not stop the later ones.  Plays are published after every
    ``seasons_at_once`` seasons; if such a group fails, its seasons are loaded one by one, so that
    one bad season does not hold back the others.  A run that was stopped goes on with the seasons
    that core does not yet hold from the same feed, and rerunning publishes the same rows."""
    plays = t.plays
    ran_through(load_games_teams_run, wh, t.schedule_snapshots, t.team_seasons)
    mark = files_mark(plays)
    done = seasons_loaded_from(wh, mark)
    seasons = sorted(r.season for r in plays.select("season").distinct().collect()
                     if r.season is not None and r.season not in done)
    if seasons:
        staged = wh.stage_counted("pbp", plays)
        for at in range(0, len(seasons), seasons_at_once):
            group = seasons[at:at + seasons_at_once]
            if not ran_through(load_plays_seasons_run, wh, plays, group, staged=staged, feed_mark=mark) and len(group) > 1:
                for season in group:
                    ran_through(load_plays_seasons_run, wh, plays, [season], staged=staged, feed_mark=mark)
    ran_through(load_player_stats_run, wh, t.player_weeks)
    return core_season_counts(wh)


def full_backfill(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run every load into one warehouse and report the rows core holds per table and season."""
    return full_backfill_run(warehouse_for(spark, warehouse_dir), RawTables(spark, tables_dir))


# ---------------------------------------------------------------------------- building blocks as jobs

def stage_parquet(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stage the raw play feed with all columns (replacing the staging table) and record
    its row count for the row-floor gate; returns the staging table."""
    wh = warehouse_for(spark, warehouse_dir)
    ledger = RunLedger(wh)
    run_id = ledger.start("stage_parquet", "plays", {})
    try:
        staged, rows = wh.stage_counted("pbp", RawTables(spark, tables_dir).plays)
        record_table_stats(wh, run_id, [("stg.pbp", rows, "staged")])
    except Exception as exc:
        ledger.finish(run_id, "fail", error=exc)
        raise
    ledger.finish(run_id, "ok", {"rows": rows})
    return staged


def read_csv_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV snapshot with inferred types; text stays as written (blanks and case),
    empty fields read as NULL and zone-less timestamps as TIMESTAMP_NTZ."""
    stamp = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
    df = (spark.read.option("header", True).option("inferSchema", True).option("quote", '"').option("escape", '"')
          .option("timestampFormat", stamp).option("timestampNTZFormat", stamp).option("dateFormat", "yyyy-MM-dd")
          .option("mode", "FAILFAST").csv(path))
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.simpleString() == "timestamp":
            c = c.cast("timestamp_ntz")
        elif f.dataType.simpleString() == "string":
            c = F.when(c == "", F.lit(None)).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def stage_csv_file(wh: Warehouse, csv_path: str, name: str = "games") -> DataFrame:
    """Read a header CSV snapshot and replace staging table ``name`` with it."""
    return wh.stage(name, read_csv_snapshot(wh.spark, csv_path))


def publish_snapshot_run(wh: Warehouse, table_fqn: str, incoming: DataFrame, run_id: str | None = None,
                         by_season: bool = False) -> DataFrame:
    """Replace a whole core table with an incoming snapshot (areas created when absent).
    ``by_season`` lays the version out by season so that later season replacements can
    override single seasons of it."""
    wh.ensure_areas()
    run_id = run_id or new_run_id()
    path = wh.write_version(table_fqn, incoming, run_id, by_season=by_season)
    wh.commit(run_id, [(table_fqn, None, path, incoming.schema, by_season)])
    return wh.read(table_fqn)


def replace_partition_run(wh: Warehouse, table_fqn: str, season: int, incoming: DataFrame,
                          run_id: str | None = None) -> DataFrame:
    """Replace exactly one season of a core table (empty input empties it); readers switch
    in one commit, so they never see a half-replaced season."""
    run_id = run_id or new_run_id()
    rows = incoming.filter(F.col("season") == season)
    path = wh.write_version(table_fqn, rows, run_id, by_season=True)
    wh.commit(run_id, [(table_fqn, season, path, rows.schema, True)])
    return wh.read(table_fqn)


def gated_publish_run(wh: Warehouse, season: int, incoming_plays: DataFrame) -> DataFrame:
    """Publish a season of plays and its scoring events together, or neither when a key
    check finds repeated keys; returns per table whether it was published and the rows
    of that season visible afterwards."""
    spark = wh.spark
    ledger = RunLedger(wh)
    run_id = ledger.start("gated_publish", "plays", {"season": season})
    try:
        rows = incoming_plays.filter(F.col("season") == season)
        events = derive_scoring_events(rows)
        p_path = wh.write_version("core.pbp", rows, run_id, by_season=True, order=PLAY_KEY)
        e_path = wh.write_version("core.scoring_event", events, run_id, by_season=True, order=PLAY_KEY)
        written_plays = wh.read_version(p_path, rows.schema, True)
        written_events = wh.read_version(e_path, events.schema, True)
        checks = (duplicate_key_stats(written_plays, list(PLAY_KEY)).withColumn("t", F.lit("p"))
                  .unionByName(duplicate_key_stats(written_events, list(SCORING_KEY)).withColumn("t", F.lit("e"))))
        found = {r.t: r.duplicate_groups for r in checks.collect()}
        dup_p, dup_e = found["p"], found["e"]
        published = dup_p == 0 and dup_e == 0
        if published:
            wh.commit(run_id, [("core.pbp", season, p_path, rows.schema, True),
                               ("core.scoring_event", season, e_path, events.schema, True)])
    except Exception as exc:
        ledger.finish(run_id, "fail", error=exc)
        raise
    ledger.finish(run_id, "ok" if published else "fail",
                  {"duplicate_play_keys": dup_p, "duplicate_event_keys": dup_e})
    parts = []
    for fqn in ("core.pbp", "core.scoring_event"):
        df = wh.read(fqn, only_seasons=[season])
        visible = df if df is not None else rows.limit(0)
        parts.append(visible.agg(F.count(F.lit(1)).alias("visible_rows"))
                     .select(F.lit(fqn).alias("table_fqn"), F.lit(season).cast("int").alias("season"),
                             F.lit(published).alias("published"), "visible_rows"))
    return parts[0].unionByName(parts[1])
