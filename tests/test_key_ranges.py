"""Change counts through range digests: equal to the full comparison, and blind to rows of unchanged ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from touchline.operators.changes import change_counts
from touchline.operators.key_ranges import change_counts_by_range, new_rows_by_range, range_digests

SCHEMA = "season int, game string, play int, text string"
KEY, COMPARED = ["game", "play"], ["text", "season"]


def by_range(incoming, existing, by=(), stored=None):
    ranges = [range_digests(side, KEY, COMPARED, by) for side in (incoming, stored or existing)]
    return sorted(map(tuple, change_counts_by_range(incoming, existing, KEY, COMPARED, *ranges, by).collect()), key=repr)


def in_full(incoming, existing, by=()):
    return sorted(map(tuple, change_counts(incoming, existing, KEY, COMPARED, by).collect()), key=repr)


@pytest.mark.parametrize("by", [(), ("season",)])
@pytest.mark.parametrize("seed", [1, 2])
def test_counts_equal_the_full_comparison(spark, by, seed):
    rng = random.Random(seed)
    old = [(rng.choice([2020, 2021]), rng.choice(["a", "b", "c", "d", None]), rng.choice([*range(12), None]), rng.choice(["x", "", None]))
           for _ in range(60)]
    new = [row if rng.random() < 0.9 else (*row[:3], "changed") for row in old if row[1] != "b" or rng.random() < 0.5]
    new += [(2022, "z", 1, "x"), (2022, "z", 1, "x")]
    rng.shuffle(new)
    incoming, existing = spark.createDataFrame(new, SCHEMA), spark.createDataFrame(old, SCHEMA)
    assert by_range(incoming, existing, by) == in_full(incoming, existing, by)


def test_empty_sides(spark):
    some, none = spark.createDataFrame([(2020, "a", 1, "x")], SCHEMA), spark.createDataFrame([], SCHEMA)
    for incoming, existing in ((some, none), (none, some), (none, none), (some, some)):
        assert by_range(incoming, existing) == in_full(incoming, existing)


def test_digests_tell_the_counts_where_nothing_exists(spark):
    rows = [(2020, "a", 1, "x"), (2020, "a", 1, "y"), (2020, None, None, None), (2021, "a", 1, "x")]
    incoming = spark.createDataFrame(rows, SCHEMA)
    for by in ((), ("season",)):
        got = new_rows_by_range(range_digests(incoming, KEY, COMPARED, by), by)
        assert sorted(map(tuple, got.collect())) == in_full(incoming, None, by)


def test_unchanged_ranges_are_not_compared(spark):
    rows = spark.range(2000).select(F.lit(2020).alias("season"), F.format_string("g%03d", F.expr("id div 10")).alias("game"),
                                    (F.col("id") % 10).cast("int").alias("play"), F.lit("x").alias("text"))
    changed = F.col("game").isin("g007", "g120")
    incoming = rows.withColumn("text", F.when(changed & (F.col("play") == 3), "y").otherwise(F.col("text")))
    # The rows of all other games are spoilt after their digests were taken: whoever read them would count updates.
    spoilt = rows.withColumn("text", F.when(changed, F.col("text")).otherwise("spoilt"))
    assert by_range(incoming, spoilt, ("season",), stored=rows) == [(2020, 2000, 2000, 0, 2, 0, 0)]


def test_other_columns_are_compared_in_full(spark):
    old = spark.createDataFrame([(2020, "a", 1, "x"), (2020, "b", 1, "x")], SCHEMA)
    new = old.withColumn("extra", F.when(F.col("game") == "a", 1))
    ranges = range_digests(new, KEY, [*COMPARED, "extra"]), range_digests(old, KEY, COMPARED)
    got = change_counts_by_range(new, old.withColumn("extra", F.lit(None).cast("int")), KEY, [*COMPARED, "extra"], *ranges).first()
    assert tuple(got) == (2, 2, 0, 1, 0, 0)
