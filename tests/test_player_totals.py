"""Player totals stored per season: careers merged from them equal those added up from the weekly rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline.plans.loads import publish_snapshot_run, warehouse_for
from touchline.plans.player_totals import TOTALS, load_player_seasons, published_players
from touchline.plans.players import aggregate_players
from touchline.sources.tables import RawTables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_one_season_loaded_again(spark, data_root):
    weeks, wh = RawTables(spark, f"{data_root}/odd").player_weeks, warehouse_for(spark, None)
    seasons = sorted(r.season for r in weeks.select("season").distinct().collect())
    load_player_seasons(wh, weeks, seasons)
    assert rows_of(published_players(wh)) == rows_of(aggregate_players(weeks))
    before = {c.season: c.path for c in wh.commits() if c.table_fqn == TOTALS}
    # Made-up correction: everyone gains a passing yard in the newest season.
    corrected = weeks.withColumn("passing_yards", F.when(F.col("season") == seasons[-1], F.coalesce("passing_yards", F.lit(0)) + 1)
                                 .otherwise(F.col("passing_yards")))
    load_player_seasons(wh, corrected, seasons[-1:])
    after = {c.season: c.path for c in wh.commits() if c.table_fqn == TOTALS}
    assert [s for s in seasons if after[s] != before[s]] == seasons[-1:]
    players = published_players(wh)
    assert rows_of(players) == rows_of(aggregate_players(corrected))
    assert not [f for f in players.inputFiles() if "/core." in f]


def test_without_stored_totals_the_weekly_rows_answer(spark, data_root):
    weeks, wh = RawTables(spark, f"{data_root}/odd").player_weeks, warehouse_for(spark, None)
    publish_snapshot_run(wh, "core.player_week_stats", weeks, by_season=True)
    newest = weeks.agg(F.max("season")).first()[0]
    load_player_seasons(wh, weeks, [newest])
    assert rows_of(published_players(wh)) == rows_of(aggregate_players(weeks))
