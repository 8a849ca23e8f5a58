"""Digests and sketches published with each season of plays: repeated loads read changed games alone, and games per
week are estimated without the plays."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from touchline.operators.changes import change_counts
from touchline.operators.key_ranges import range_digests
from touchline.plans import loads
from touchline.plans.common import PLAY_KEY, current_plays
from touchline.plans.published import estimated_games
from touchline.sources.tables import RawTables


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    """A warehouse with the two newest seasons of plays, loaded one after the other."""
    plays, wh = RawTables(spark, f"{data_root}/sf0.01").plays, loads.warehouse_for(spark, None)
    newest = plays.agg(F.max("season")).first()[0]
    plays = plays.filter(F.col("season") >= newest - 1)
    for season in (newest - 1, newest):
        loads.load_plays_seasons_run(wh, plays, [season], min_rows=1)
    return wh, plays, newest


def test_next_version_reads_changed_games_alone(spark, loaded):
    wh, plays, newest = loaded
    game = plays.filter(F.col("season") == newest).agg(F.max("game_id")).first()[0]
    # Made-up correction: every play of one game gains a yard.
    incoming = current_plays(plays).withColumn(
        "yards_gained", F.when(F.col("game_id") == game, F.coalesce("yards_gained", F.lit(0)) + 1).otherwise(F.col("yards_gained")))
    compared = [c for c in incoming.columns if c != "received_at"]
    seasons = [newest - 1, newest]
    got = loads.play_changes(wh, incoming, range_digests(incoming, PLAY_KEY, compared, ["season"]), seasons)
    full = change_counts(incoming, wh.read("core.pbp"), PLAY_KEY, compared, by=["season"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
    assert sum(r.updated for r in got.collect()) == incoming.filter(F.col("game_id") == game).count()
    plan = io.StringIO()
    with redirect_stdout(plan):
        got.explain("formatted")
    assert f"GreaterThanOrEqual(game_id,{game})" in plan.getvalue()


def test_games_are_estimated_from_sketches(spark, loaded):
    wh, plays, newest = loaded
    assert wh.seasons_with("core.pbp", loads.WEEK_SKETCHES) == {newest - 1, newest}
    for by in (["season", "season_type", "week"], ["season"]):
        estimates = estimated_games(wh, by)
        assert not [f for f in estimates.inputFiles() if "/core.pbp/" in f]
        exact = {tuple(r)[:-1]: r.n for r in plays.groupBy(*by).agg(F.countDistinct("game_id").alias("n")).collect()}
        found = {tuple(r)[:-1]: r.games for r in estimates.collect()}
        assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_rows_per_season_are_counted_from_footers(spark, loaded):
    wh, plays, newest = loaded
    counts = loads.core_season_counts(wh)
    exact = {(f, r.season): r["count"] for f in ("core.pbp", "core.scoring_event") for r in wh.read(f).groupBy("season").count().collect()}
    assert {(r.table_fqn, r.season): r.row_count for r in counts.collect()} == exact
    plan = io.StringIO()
    with redirect_stdout(plan):
        counts.explain("formatted")
    assert {line.strip() for line in plan.getvalue().splitlines() if line.startswith("ReadSchema")} == {"ReadSchema: struct<>"}


def test_summaries_of_replaced_rows_are_not_used(spark, loaded):
    wh, plays, newest = loaded
    one_game = current_plays(plays).filter(F.col("game_id") == plays.filter(F.col("season") == newest).agg(F.min("game_id")).first()[0])
    loads.replace_partition_run(wh, "core.pbp", newest, one_game)
    assert wh.seasons_with("core.pbp", loads.PLAY_DIGESTS) == {newest - 1}
    assert {r.season: round(r.games) for r in estimated_games(wh, ["season"]).collect()}[newest] == 1
    again = {r.table_fqn: r for r in loads.load_plays_season_run(wh, plays, newest, min_rows=1).collect()}["core.pbp"]
    assert again.existing_rows == one_game.count() and again.inserted == again.incoming_rows - again.existing_rows
