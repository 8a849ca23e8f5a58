"""Schedule history against an incremental merge written in Python, and the distinct
game estimate against exact counts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from touchline.functions.columns import moment
from touchline.plans import core_loads, games, plays

COLS = ["season", "game_type", "week", "gameday", "gametime", "away_team", "away_score", "home_team", "home_score",
        "location", "stadium"]


def python_history(rows):
    """Apply captures in order as merges into a history list (type-2 rows)."""
    caps = sorted({r["captured_at"] for r in rows})
    by_cap = {c: {} for c in caps}
    for r in rows:
        by_cap[r["captured_at"]].setdefault(r["game_id"], set()).add(tuple(r[c] for c in COLS))
    open_versions = {}
    history = []
    for c in caps:
        value = by_cap[c]
        for gid in list(open_versions):
            if value.get(gid) != open_versions[gid]["value"]:
                open_versions[gid]["valid_to"] = c
                history.append(open_versions.pop(gid))
        for gid, v in value.items():
            if gid not in open_versions:
                open_versions[gid] = {"game_id": gid, "valid_from": c, "valid_to": None, "value": v}
    history.extend(open_versions.values())
    out = set()
    for h in history:
        for row in h["value"]:
            out.add((h["game_id"], h["valid_from"], h["valid_to"], h["valid_to"] is None, *row))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("history", [games.schedule_history, games.merged_schedule_history])
def test_schedule_history(spark, data_root, scale, history):
    tables = os.path.join(data_root, scale)
    rows = pq.read_table(os.path.join(tables, "schedule_snapshots.parquet")).to_pylist()
    got = {tuple(r) for r in history(spark, tables).collect()}
    assert got == python_history(rows)


def test_approximate_distinct_games(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    est = {(r.season, r.season_type, r.week): r.games for r in plays.season_week_overview_approx(spark, tables).collect()}
    exact = {(r.season, r.season_type, r.week): r.n for r in spark.read.parquet(os.path.join(tables, "plays.parquet"))
             .groupBy("season", "season_type", "week").agg(F.countDistinct("game_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_incremental_merges_equal_batch_history(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    snaps = spark.read.parquet(os.path.join(tables, "schedule_snapshots.parquet"))
    caps = [r.captured_at for r in snaps.select("captured_at").distinct().orderBy("captured_at").collect()]
    for i, c in enumerate(caps + caps[-1:]):          # the newest capture is applied twice
        games.merge_capture(str(tmp_path), i, snaps.filter(F.col("captured_at") == moment(c)), c)
    batch = games.schedule_history(spark, tables)
    history = games.read_history(spark, str(tmp_path), len(caps) + 1)
    assert sorted(map(tuple, history.select(*batch.columns).collect()), key=repr) == \
        sorted(map(tuple, batch.collect()), key=repr)
    opened = [spark.read.parquet(f"{tmp_path}/opened/{i}").count() for i in range(len(caps) + 1)]
    assert opened[-1] == 0 and 0 < opened[1] < opened[0]  # a capture writes only what changes


@pytest.fixture
def other_time_zone(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_results_do_not_depend_on_the_machines_time_zone(spark, data_root, other_time_zone):
    tables = os.path.join(data_root, "sf0.01")
    rows = pq.read_table(os.path.join(tables, "schedule_snapshots.parquet")).to_pylist()
    assert {tuple(r) for r in games.merged_schedule_history(spark, tables).collect()} == python_history(rows)
    loaded = core_loads.replay_schedule_loads(spark, tables).collect()
    assert all(r.incoming_rows > 0 for r in loaded)
    assert [r.captured_at for r in loaded if r.table_fqn == "core.game"] == sorted({r["captured_at"] for r in rows})
    assert spark.range(1).select(moment(dt.datetime(2024, 3, 10, 2, 30)).cast("string")).first()[0] == "2024-03-10 02:30:00"
