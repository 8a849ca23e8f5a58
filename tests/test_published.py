"""Clean loads, answers from published tables, drive search and win probability."""

from __future__ import annotations

import math
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline.plans import audit, core_loads, games, players, plays, probability, published, retrieval
from touchline.plans.loads import RunLedger, warehouse_for
from touchline.sources.tables import RawTables


@pytest.fixture
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_clean_load_twice_changes_nothing(spark, odd):
    folder = tempfile.mkdtemp(prefix="touchline-clean-")
    wh = warehouse_for(spark, folder)
    teams = RawTables(spark, odd).team_seasons

    def load():
        counts = rows_of(core_loads.load_clean_table(wh, "core.team_season", teams, core_loads.TEAM_KEY))
        return counts, rows_of(wh.read("core.team_season")), rows_of(wh.read_audit(core_loads.QUARANTINE))

    first = load()
    assert first[2] and load() == first
    assert [r.outcome for r in RunLedger(wh).ledger().collect()] == ["partial", "partial"]
    notes = [r.note for r in wh.read_audit("ingest_table_stat").orderBy("captured_at", F.col("previous_row_count").asc_nulls_first()).collect()]
    assert notes[-1].endswith("ins=0 upd=0 del=0")


def test_failed_clean_load_keeps_the_old_table(spark, odd):
    wh = warehouse_for(spark, tempfile.mkdtemp(prefix="touchline-clean-"))
    teams = RawTables(spark, odd).team_seasons
    core_loads.load_clean_table(wh, "core.team_season", teams, core_loads.TEAM_KEY)
    held = rows_of(wh.read("core.team_season"))
    broken = teams.withColumn("season", F.raise_error(F.lit("unreadable file")).cast("int"))
    with pytest.raises(Exception, match="unreadable file"):
        core_loads.load_clean_table(wh, "core.team_season", broken, core_loads.TEAM_KEY)
    assert rows_of(wh.read("core.team_season")) == held
    assert sorted(r.outcome for r in RunLedger(wh).ledger().collect()) == ["fail", "partial"]


def test_queries_answer_from_published_tables(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="touchline-published-")
    published.warehouse_lists(spark, sf_tiny, folder)
    raw = RawTables(spark, sf_tiny)
    full, partial = (warehouse_for(spark, f"{folder}/{name}") for name in ("full", "partial"))
    tables = published.published_tables(full)
    columns = ["game_id", "home_team", "away_team", "home_score", "away_score"]
    assert rows_of(games.list_games(spark, tables).select(columns)) == rows_of(games.list_games(spark, sf_tiny).select(columns))
    assert rows_of(players.list_players(spark, tables)) == rows_of(players.list_players(spark, sf_tiny))
    assert [r.component for r in audit.latest_runs(spark, tables).collect()] == ["publish_tables"]

    derived = published.published_tables(partial)
    everything = 10**6
    assert {r.game_id for r in games.list_games(spark, derived, limit=everything).collect()} == \
        {r.game_id for r in raw.plays.select("game_id").distinct().collect()}
    assert {r.player_id for r in players.list_players(spark, derived, limit=everything).collect()} == \
        {r.player_id for r in raw.rosters.select("player_id").distinct().collect()}
    present = {r.dataset: r.present for r in audit.coverage_overview(
        spark, published.published_tables(partial, fallbacks=False)).collect()}
    assert present == {"Games": False, "Play-by-play": True, "Teams": False, "Player week stats": False,
                       "Team week stats": False, "Rosters": True}


def test_drive_search_equals_brute_force(spark, odd):
    documents = [(r.game_id, r.drive, [w.lower() for w in re.findall(r"[^\W_]+", r.doc_text)])
                 for r in plays.drive_documents(spark, odd).collect()]
    found_in = Counter(w for *_, words in documents for w in set(words))
    mean = sum(len(words) for *_, words in documents) / len(documents)
    expected = []
    for number, question in enumerate(retrieval.QUESTIONS, 1):
        scored = []
        for game, drive, words in documents:
            counts = Counter(words)
            score = round(sum(
                math.log(1 + (len(documents) - found_in[t] + 0.5) / (found_in[t] + 0.5)) * counts[t] * 2.2
                / (counts[t] + 1.2 * (0.25 + 0.75 * len(words) / mean)) for t in set(re.findall(r"[^\W_]+", question.lower()))), 6)
            if score > 0:
                scored.append((-score, game, drive is None, drive))
        expected += [(number, rank, game, drive, -score) for rank, (score, game, _, drive) in enumerate(sorted(scored)[:10], 1)]
    assert rows_of(retrieval.drive_search(spark, odd)) == sorted(expected, key=repr)


def test_win_probability_is_useful_and_ignores_the_games_own_end(spark, sf_small):
    feed = RawTables(spark, sf_small).plays
    curves = {(r.game_id, r.play_id): r.home_win_probability for r in probability.win_curves(feed).collect()}
    scored = (feed.filter("total_home_score is not null and total_away_score is not null")
              .groupBy("game_id").agg(F.max(F.struct("play_id", "total_home_score", "total_away_score")).alias("last")).collect())
    results = {r.game_id: r.last.total_home_score > r.last.total_away_score for r in scored
               if r.last.total_home_score != r.last.total_away_score}
    errors = [(p - results[game]) ** 2 for (game, _), p in curves.items() if game in results]
    assert sum(errors) / len(errors) <= 0.2 and all(0 <= p <= 1 for p in curves.values())

    game, = feed.agg(F.max("game_id")).first()
    half = feed.filter(F.col("game_id") == game).approxQuantile("play_id", [0.5], 0)[0]
    stopped = feed.filter((F.col("game_id") != game) | (F.col("play_id") <= half))
    again = {r.play_id: r.home_win_probability for r in probability.win_curves(stopped).filter(F.col("game_id") == game).collect()}
    assert again and all(abs(p - curves[(game, play)]) < 1e-12 for play, p in again.items())
