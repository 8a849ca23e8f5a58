"""Change counts and fingerprints on rows built here, checked against pairwise counting."""

from __future__ import annotations

from collections import Counter

from touchline.operators.changes import change_counts, fingerprint

SCHEMA = "id int, a int, b string"


def brute(incoming, existing):
    ti = Counter(r[0] for r in incoming)
    te = Counter(r[0] for r in existing)
    inserted = sum(n for k, n in ti.items() if k not in te)
    deleted = sum(n for k, n in te.items() if k not in ti)
    updated = sum(1 for i in incoming for e in existing if i[0] == e[0] and i != e)
    return (len(incoming), len(existing), inserted, updated, deleted)


def run(spark, incoming, existing):
    inc = spark.createDataFrame(incoming, SCHEMA)
    ex = spark.createDataFrame(existing, SCHEMA) if existing is not None else None
    r = change_counts(inc, ex, ["id"], ["id", "a", "b"]).collect()[0]
    return tuple(r)[:5]


def test_insert_update_delete(spark):
    inc = [(1, 10, "x"), (2, 20, "y"), (4, 40, "w")]
    ex = [(1, 10, "x"), (2, 21, "y"), (3, 30, "z")]
    assert run(spark, inc, ex) == (3, 3, 1, 1, 1) == brute(inc, ex)


def test_null_keys_match_and_null_differs_from_empty(spark):
    inc = [(None, 1, ""), (5, None, "a|b"), (6, 1, None)]
    ex = [(None, 1, None), (5, None, "a|b"), (6, 1, "")]
    assert run(spark, inc, ex) == brute(inc, ex) == (3, 3, 0, 2, 0)


def test_duplicate_keys_multiply_pairs(spark):
    inc = [(1, 1, "a"), (1, 2, "a"), (1, 2, "a")]
    ex = [(1, 1, "a"), (1, 3, "a")]
    assert run(spark, inc, ex) == brute(inc, ex)


def test_first_load_and_empty_sides(spark):
    inc = [(1, 1, "a"), (2, 2, "b")]
    assert run(spark, inc, None) == (2, 0, 2, 0, 0)
    assert run(spark, inc, []) == (2, 0, 2, 0, 0)
    assert run(spark, [], inc) == (0, 2, 0, 0, 2)


def test_with_unique_keys_balance_holds(spark):
    inc = [(i, i % 3, str(i)) for i in range(0, 40)]
    ex = [(i, i % 4, str(i)) for i in range(20, 70)]
    n_in, n_ex, ins, upd, dele = run(spark, inc, ex)
    assert n_in - n_ex == ins - dele
    assert (n_in, n_ex, ins, upd, dele) == brute(inc, ex)


def test_fingerprint_tells_null_from_empty(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (1, None, "x")], "a int, b string, c string")
    fps = [r.f for r in df.select(fingerprint(["a", "b", "c"]).alias("f")).collect()]
    assert fps[0] == fps[2] != fps[1]
    import hashlib
    assert fps[1] == hashlib.md5("1§§x".encode()).hexdigest()
    assert fps[0] == hashlib.md5("1§<NULL>§x".encode()).hexdigest()


def test_grouped_counts(spark):
    inc = spark.createDataFrame([(2020, 1, "a"), (2020, 2, "b"), (2021, 1, "c")], "season int, k int, v string")
    ex = spark.createDataFrame([(2020, 1, "a"), (2021, 1, "x"), (2021, 2, "y")], "season int, k int, v string")
    got = {r.season: tuple(r)[1:] for r in change_counts(inc, ex, ["k"], ["v"], by=["season"]).collect()}
    assert got == {2020: (2, 1, 1, 0, 0, 0), 2021: (1, 2, 0, 1, 1, 0)}


def test_new_upstream_column_is_compared_by_name(spark):
    ex = spark.createDataFrame([(1, 10, "x"), (2, 20, "y")], SCHEMA)
    inc = spark.createDataFrame([(1, "x", 10, None), (2, "y", 20, 5)], "id int, b string, a int, extra int")
    r = change_counts(inc, ex, ["id"], ["id", "a", "b", "extra"]).collect()[0]
    assert tuple(r) == (2, 2, 0, 1, 0, 0)
