"""The feed upsert stream: restarts, late rows and the scoreboard."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from touchline.plans.common import current_plays
from touchline.sources.tables import RawTables
from touchline.streaming import feed


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_survives_restart_and_late_rows(spark, sf_small):
    plays = RawTables(spark, sf_small).plays
    work = tempfile.mkdtemp(prefix="touchline-stream-")
    src = os.path.join(work, "feed")
    # Split the feed into arrival-ordered files; the newest versions land first so that
    # older versions arrive late and must not win.
    ordered = plays.withColumn("part", F.when(F.col("received_at") >= F.expr("timestamp_ntz'2018-01-01 00:00:00'"), 0)
                               .otherwise(1))
    target, chk = os.path.join(work, "current"), os.path.join(work, "chk")
    os.makedirs(src)
    for part in (0, 1):
        staging = os.path.join(work, f"out{part}")
        ordered.filter(F.col("part") == part).drop("part").coalesce(1).write.parquet(staging)
        name = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
        os.rename(os.path.join(staging, name), os.path.join(src, f"arrival-{part}.parquet"))
        feed.upsert_feed(spark, src, target, chk)                  # a stop and restart after each arrival
    feed.upsert_feed(spark, src, target, chk)                      # restart with nothing new
    got = feed.read_current(spark, target)
    assert rows_of(got) == rows_of(current_plays(plays).select(*got.columns))
    # A second stream over the same files into the same table changes nothing.
    feed.upsert_feed(spark, src, target, chk + "-other")
    assert rows_of(feed.read_current(spark, target)) == rows_of(got)


def test_scoreboard_matches_batch(spark, sf_small):
    plays = RawTables(spark, sf_small).plays
    board = feed.live_scoreboard(spark, sf_small).collect()
    cur = current_plays(plays)
    assert len(board) == cur.select("game_id").distinct().count()
    last = {r.game_id: r for r in board}
    for r in (cur.filter(F.col("total_home_score").isNotNull() & F.col("total_away_score").isNotNull())
              .groupBy("game_id").agg(F.max("play_id").alias("p")).collect()):
        assert last[r.game_id].last_play_id == r.p


def test_late_arrivals_stream_equals_batch(spark, sf_small):
    from touchline.plans.plays import late_play_arrivals
    work = tempfile.mkdtemp(prefix="touchline-late-")
    got = feed.late_arrivals_stream(spark, sf_small, f"{work}/out", f"{work}/chk", file_glob="plays.parquet")
    assert rows_of(got) == rows_of(late_play_arrivals(spark, sf_small))
    again = feed.late_arrivals_stream(spark, sf_small, f"{work}/out", f"{work}/chk", file_glob="plays.parquet")
    assert rows_of(again) == rows_of(got)
