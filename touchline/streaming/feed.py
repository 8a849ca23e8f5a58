"""Structured Streaming over the play feed.

``upsert_feed`` reads the feed as a stream with a declared schema and merges every
micro-batch into a current-plays table keyed by (game_id, play_id).  The table lives in a
warehouse folder, split into buckets by the week that the game id names, so that a batch
with the games of one week touches one bucket.  A micro-batch keeps the
latest version of each key it carries, reads only the buckets it touches (partition
pruning), merges them with its rows, writes the merged buckets as a new version and
commits them in one commit-log entry.  Readers take the newest committed version of each
bucket, so they never see a half-merged batch, and the work of a batch is bounded by the
buckets it touches, not by the history of the stream.  Replaying a batch after a failure
recomputes the same merged rows (latest-per-key is idempotent), so a restart from the
checkpoint yields the same table as one uninterrupted run; a version written but not
committed is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.latest import latest_versions
from touchline.plans.common import PLAY_KEY
from touchline.plans.plays import late_arrivals_df
from touchline.session import new_run_dir
from touchline.sources.warehouse import Warehouse

# Declared schema of the play feed.
PLAYS_SCHEMA = (
    "game_id string, play_id bigint, season int, season_type string, week int, home_team string, "
    "away_team string, posteam string, defteam string, drive int, qtr int, down int, ydstogo int, "
    "yardline_100 int, game_seconds_remaining int, quarter_seconds_remaining int, time_of_day timestamp_ntz, "
    "play_type string, `desc` string, yards_gained int, epa double, touchdown int, safety int, "
    "field_goal_result string, extra_point_result string, two_point_conv_result string, td_team string, "
    "total_home_score int, total_away_score int, passer_player_id string, rusher_player_id string, "
    "receiver_player_id string, received_at timestamp_ntz"
)

CURRENT_TABLE = "current_plays"
BUCKET_COL = "game_bucket"
WEEK_OF_GAME = "^[0-9]{4}_[0-9]+|^.*"  # season and week at the start of a game id; other ids as a whole


def feed_stream(spark: SparkSession, feed_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of Parquet files (optionally only names matching
    ``file_glob``), with the declared schema; files are taken oldest first."""
    reader = spark.readStream.schema(PLAYS_SCHEMA).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def merge_batch(wh: Warehouse, batch: DataFrame, buckets: int) -> None:
    """Merge one micro-batch into the bucketed current-plays table of ``wh``."""
    week = F.regexp_extract("game_id", WEEK_OF_GAME, 0)
    rows = batch.withColumn(BUCKET_COL, F.pmod(F.xxhash64(week), F.lit(buckets)).cast("int"))
    touched = [r[0] for r in rows.select(BUCKET_COL).distinct().collect()]
    if not touched:
        return
    existing = wh.read(CURRENT_TABLE, only_seasons=touched)
    merged_input = rows if existing is None else rows.unionByName(existing, allowMissingColumns=True)
    merged = latest_versions(merged_input, PLAY_KEY, "received_at", cluster_by=("game_id",))
    version = f"{uuid.uuid4().hex}"
    path = wh.write_version(CURRENT_TABLE, merged, version, by_season=True, part_col=BUCKET_COL)
    wh.commit(version, [(CURRENT_TABLE, b, path, merged.schema, True) for b in sorted(touched)])


def upsert_feed(spark: SparkSession, feed_dir: str, target: str, checkpoint: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, available_now: bool = True, buckets: int = 16):
    """Start (and with ``available_now`` run to the end of) the upsert stream into the
    current-plays table under ``target``.

    ``buckets`` is part of the table's layout and must stay the same for a table: more
    buckets make a batch that touches few games rewrite less (raise it for a large feed),
    fewer buckets mean fewer, larger files."""
    wh = Warehouse(spark, target)
    wh.ensure_areas()
    writer = (feed_stream(spark, feed_dir, file_glob, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, batch_id: merge_batch(wh, batch, buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current-plays table: the newest committed version of every bucket."""
    df = Warehouse(spark, target).read(CURRENT_TABLE)
    if df is None:
        return spark.createDataFrame([], PLAYS_SCHEMA)
    return df.drop(BUCKET_COL)


def plays_feed_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the play feed into the current-plays table and return that table."""
    work = work_dir or new_run_dir(spark, "plays_feed_upsert")
    upsert_feed(spark, tables_dir, f"{work}/current", f"{work}/checkpoint", file_glob="plays.parquet")
    return read_current(spark, f"{work}/current")


def scoreboard(current: DataFrame) -> DataFrame:
    """Latest known score per game from the current version of every play."""
    scored = current.filter(F.col("total_home_score").isNotNull() & F.col("total_away_score").isNotNull())
    last = (scored.groupBy("game_id")
            .agg(F.max(F.struct(F.col("play_id"), (-F.col("total_home_score")).alias("nh"),
                                (-F.col("total_away_score")).alias("na"), F.col("home_team"), F.col("away_team"),
                                F.col("total_home_score").alias("h"), F.col("total_away_score").alias("a")))
                 .alias("p")))
    newest = current.groupBy("game_id").agg(F.max("received_at").alias("updated_at"))
    newest_rows = (current.join(newest, (current["game_id"] == newest["game_id"])
                                & (current["received_at"] == newest["updated_at"]), "left_semi")
                   .groupBy("game_id").agg(F.min(F.struct("home_team", "away_team")).alias("any_row")))
    games = newest.join(newest_rows, "game_id", "left")
    return (games.join(last, "game_id", "left")
            .select("game_id", F.coalesce(F.col("p.home_team"), F.col("any_row.home_team")).alias("home_team"),
                    F.coalesce(F.col("p.away_team"), F.col("any_row.away_team")).alias("away_team"),
                    F.col("p.play_id").alias("last_play_id"), F.col("p.h").alias("home_score"),
                    F.col("p.a").alias("away_score"), "updated_at"))


def live_scoreboard(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed into the current-plays table, then the latest score of every game."""
    return scoreboard(plays_feed_upsert(spark, tables_dir, work_dir))


def late_arrivals_stream(spark: SparkSession, feed_dir: str, target: str, checkpoint: str,
                         threshold_seconds: int = 3600, file_glob: str | None = None):
    """Streaming count of late feed rows per game; every micro-batch rewrites the result
    table from the aggregation state (complete mode), so late rows are counted, never
    dropped."""
    agg = late_arrivals_df(feed_stream(spark, feed_dir, file_glob), threshold_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("late_rows") > 0).write.parquet(f"{target}/batch-{batch_id:010d}-{uuid.uuid4().hex[:8]}")

    q = (agg.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    # complete mode: the newest batch folder holds the whole result
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()) if fs.exists(root) else []
    schema = "game_id string, late_rows bigint, max_delay_seconds bigint, total_rows bigint"
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/{names[-1]}")
