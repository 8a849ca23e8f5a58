"""Text search over games, players and plays, through an index that is published with the tables it covers.

An entry is found if one of its texts contains the search, letter for letter but for case.  The index has
two steps: which pieces of up to three letters occur in which words, and which words occur in which
texts.  A search names its longest word; the words that hold all of its pieces lead to the texts, and only those
are compared with the whole search.  As pieces of one and two letters are indexed too, short
searches take the same way."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.common import PLAY_KEY, current_games, current_plays, team_names
from touchline.plans.games import enrich, game_search_text
from touchline.plans.loads import RunLedger, record_table_stats, warehouse_for
from touchline.sources.tables import RawTables
from touchline.sources.warehouse import Warehouse

SEARCHES = ("dome", "wade", "blocked", "ø.")
PIECE_LETTERS = 3


def search_texts(games: DataFrame, names: DataFrame, players: DataFrame, plays: DataFrame) -> DataFrame:
    """What can be found: `kind`, `entry_id`, `play_id` (of plays) and `text` in lower case, each text of an entry once."""
    def texts(rows: DataFrame, kind: str, entry: str, *columns: Column, play_id: Column = F.lit(None).cast("bigint")) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(entry).alias("entry_id"), play_id.alias("play_id"),
                           F.explode(F.array(*columns)).alias("text"))

    found = (texts(enrich(games, names), "game", "game_id", game_search_text())
             .union(texts(players, "player", "player_id", F.col("player_id"), F.col("player_name")))
             .union(texts(plays, "play", "game_id", F.col("desc"), play_id=F.col("play_id"))))
    return found.filter(F.col("text").isNotNull()).withColumn("text", F.lower("text")).distinct()


def pieces(word: Column) -> Column:
    """The distinct pieces of one to three letters of a word."""
    def of_length(n: int) -> Column:
        starts = F.when(F.char_length(word) >= n, F.sequence(F.lit(1), F.char_length(word) - (n - 1)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.substr(word, i, F.lit(n)))

    return F.array_distinct(F.concat(*[of_length(n) for n in range(1, PIECE_LETTERS + 1)]))


def with_text_ids(texts: DataFrame) -> DataFrame:
    """Texts numbered in the order in which they are written, so that the table is ordered by `text_id` without a
    shuffle and neighbouring ids compress well.  The ids hold for the written table alone, not for another run."""
    return texts.withColumn("text_id", F.monotonically_increasing_id())


def build_index(numbered: DataFrame) -> dict[str, DataFrame]:
    """The index tables over written texts by name, each ordered by what it is searched by, so that a search reads few row groups."""
    words = numbered.select("text_id", F.explode(F.array_distinct(F.split("text", " "))).alias("word")).filter("word != ''")
    in_words = words.select("word").distinct().select(F.explode(pieces(F.col("word"))).alias("piece"), "word")
    return {"search.word": words.repartitionByRange("word", "text_id").sortWithinPartitions("word", "text_id"),
            "search.piece": in_words.repartitionByRange("piece", "word").sortWithinPartitions("piece")}


def publish_with_index(wh: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Publish core.game, core.team_season, core.player and core.pbp and their search index in one commit, so
    that an index never covers other rows than those that readers see."""
    ledger = RunLedger(wh)
    run_id = ledger.start("publish_with_index", ",".join(tables), {})
    try:
        written = {}

        def write(new: dict[str, DataFrame]) -> None:
            for fqn, rows in new.items():
                written[fqn] = wh.read_version(wh.write_version(fqn, rows, run_id, by_season=False), rows.schema, by_season=False)

        write(tables)
        write({"search.text": with_text_ids(search_texts(
            written["core.game"], team_names(written["core.team_season"]), written["core.player"], written["core.pbp"]))})
        write(build_index(written["search.text"]))
        wh.commit(run_id, [(fqn, None, wh.version_path(fqn, run_id), rows.schema, False) for fqn, rows in written.items()])
        record_table_stats(wh, run_id, [(fqn, rows, "whole table") for fqn, rows in written.items()])
    except Exception as error:
        ledger.finish(run_id, "fail", error=error)
        raise
    ledger.finish(run_id, "ok", {"tables": len(written)})


def search(wh: Warehouse, searches: Sequence[str]) -> DataFrame:
    """Every entry that contains a search: `search`, `kind`, `entry_id`, `play_id`.  Blank searches find nothing.

    The words and the texts found are staged before they are looked up.  Their size is then known, and
    where it is small the index is read in place and not shuffled."""
    needle = F.lower(F.trim("search"))
    asked = wh.spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").withColumn("needle", needle)
    longest = F.element_at(F.array_sort(F.transform(F.split("needle", " "), lambda w: F.struct(F.char_length(w).alias("n"), w.alias("word")))), -1)
    asked = asked.withColumn("part", longest["word"]).filter("part != ''")
    # Of a longer word the three-letter pieces suffice, of a shorter one the word itself is a piece.
    needed = F.filter(pieces(F.col("part")), lambda p: F.char_length(p) == F.least(F.char_length("part"), F.lit(PIECE_LETTERS)))
    wanted = asked.withColumn("needed", needed).select("search", "needle", "part", F.size("needed").alias("n"), F.explode("needed").alias("piece"))
    words = (wh.read("search.piece").join(F.broadcast(wanted), "piece").groupBy("search", "needle", "part", "n", "word")
             .agg(F.count(F.lit(1)).alias("there")).filter((F.col("there") == F.col("n")) & F.contains("word", "part")))
    words = wh.stage("found_words", words.select("search", "needle", "word"))
    likely = wh.stage("found_texts", words.join(wh.read("search.word"), "word").select("search", "needle", "text_id").distinct())
    return (likely.join(wh.read("search.text"), "text_id").filter(F.contains("text", "needle"))
            .select("search", "kind", "entry_id", "play_id").distinct())


def league_search(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the newest games, the players and the current plays with a search index, and answer searches from it."""
    t, wh = RawTables(spark, tables_dir), warehouse_for(spark, warehouse_dir)
    publish_with_index(wh, {"core.game": current_games(t.schedule_snapshots), "core.team_season": t.team_seasons,
                            "core.player": t.players, "core.pbp": current_plays(t.plays, [*PLAY_KEY, "season", "desc"])})
    return search(wh, searches)
