"""Removal of replaced versions, and how few row groups the page of one game reads."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from touchline.plans import search
from touchline.plans.common import PLAY_KEY, current_games, current_plays, team_names
from touchline.plans.loads import replace_partition_run, warehouse_for
from touchline.plans.retention import expire_versions
from touchline.sources.tables import RawTables
from touchline.sources.warehouse import Warehouse


def publish(wh, season, n, at, run_id):
    rows = wh.spark.range(n).select(F.lit(season).alias("season"), F.col("id").alias("play_id"))
    path = wh.write_version("core.pbp", rows, run_id, by_season=True)
    wh.commit(run_id, [("core.pbp", season, path, rows.schema, True)], at)


def test_old_versions_go_and_readers_finish(spark):
    wh = warehouse_for(spark, None)
    day = dt.datetime(2024, 1, 1)
    publish(wh, 2023, 1, day, "a")
    publish(wh, 2023, 2, day + dt.timedelta(days=1), "b")
    publish(wh, 2022, 3, day + dt.timedelta(days=2), "c")
    reader = wh.read("core.pbp")  # opened before the next publication
    publish(wh, 2023, 4, day + dt.timedelta(days=60), "d")
    got = {(r.season, r.published_at.date(), r.removed): r.row_count for r in expire_versions(wh, "core.pbp").collect()}
    assert got == {(2022, dt.date(2024, 1, 3), False): 3, (2023, dt.date(2024, 1, 1), True): None,
                   (2023, dt.date(2024, 1, 2), False): 2, (2023, dt.date(2024, 3, 1), False): 4}
    assert not glob.glob(f"{wh.root.removeprefix('file:')}/core/core.pbp/run=a/**/*.parquet", recursive=True)
    assert reader.count() == 5 and wh.read("core.pbp").count() == 7
    files = sorted(glob.glob(f"{wh.root.removeprefix('file:')}/core/**/*.parquet", recursive=True))
    expire_versions(wh, "core.pbp")
    assert sorted(glob.glob(f"{wh.root.removeprefix('file:')}/core/**/*.parquet", recursive=True)) == files


def test_versions_of_other_runs_stay(spark):
    wh = warehouse_for(spark, None)
    publish(wh, 2023, 1, dt.datetime(2024, 1, 1), "a")
    publish(wh, 2023, 2, dt.datetime(2024, 1, 2), "b")
    rows = expire_versions(Warehouse(spark, wh.root), "core.pbp", dt.datetime(2025, 1, 1)).collect()
    assert [(r.removed, r.row_count) for r in rows] == [(False, 1), (False, 2)]


def test_one_game_is_read_from_few_row_groups(spark, data_root, monkeypatch):
    monkeypatch.setattr("touchline.sources.warehouse.ROW_GROUP_BYTES", 20_000)
    plays, wh = RawTables(spark, f"{data_root}/sf0.1").plays, warehouse_for(spark, None)
    season = plays.agg(F.max("season")).first()[0]
    rows = plays.filter(F.col("season") == season)
    path = wh.write_version("core.pbp", rows, "ordered", by_season=True, order=PLAY_KEY)
    groups = []
    for file in glob.glob(f"{path.removeprefix('file:')}/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index("game_id")
        groups += [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
    games = [r.game_id for r in rows.select("game_id").distinct().collect()]
    assert len(groups) >= 30 and len(games) >= 10
    reads = [sum(g.min <= game <= g.max for g in groups) for game in games]
    assert max(reads) <= 3


def test_searches_equal_a_scan_of_all_texts(spark, sf_small):
    t, wh = RawTables(spark, sf_small), warehouse_for(spark, None)
    tables = {"core.game": current_games(t.schedule_snapshots), "core.team_season": t.team_seasons, "core.player": t.players,
              "core.pbp": current_plays(t.plays, [*PLAY_KEY, "season", "desc"])}
    search.publish_with_index(wh, tables)
    assert len({c.seq for c in wh.commits()}) == 1  # the tables and their index became visible together
    ids = wh.read("search.text").groupBy(F.input_file_name()).agg((F.max("text_id") - F.min("text_id") + 1 - F.count("*")).alias("gaps"))
    assert {r.gaps for r in ids.collect()} == {0}  # numbered as they were written, without a shuffle by id
    searches = ["a", "é", "%", "_", "  Dome ", "o'", "pass to", "s pa", "TOUCHDOWN", "2024_01", "zzzz", "", " ", "jo jo jo", "aaaa", "."]
    texts = search.search_texts(tables["core.game"], team_names(t.team_seasons), t.players, tables["core.pbp"]).collect()
    expected = {(s, r.kind, r.entry_id, r.play_id) for s in searches if s.strip() for r in texts if s.strip().lower() in r.text}
    got = [tuple(r) for r in search.search(wh, searches).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
