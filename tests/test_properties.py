"""Property tests: change counts and latest versions on random small tables with NULLs,
repeats and duplicate keys, against straightforward Python."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.operators.changes import change_counts
from touchline.operators.latest import latest_versions

ROW = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 2)),
                st.sampled_from([None, "", "a", "b|c"]))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(ROW, max_size=8), st.lists(ROW, max_size=8))
def test_change_counts_match_pairwise_counting(spark, incoming, existing):
    inc = spark.createDataFrame(incoming, "k int, a int, b string")
    ex = spark.createDataFrame(existing, "k int, a int, b string")
    got = tuple(change_counts(inc, ex, ["k"], ["k", "a", "b"]).collect()[0])
    ti, te = Counter(r[0] for r in incoming), Counter(r[0] for r in existing)
    expected = (len(incoming), len(existing), sum(n for k, n in ti.items() if k not in te),
                sum(1 for i in incoming for e in existing if i[0] == e[0] and i != e),
                sum(n for k, n in te.items() if k not in ti), sum(1 for n in ti.values() if n > 1))
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 3), st.sampled_from(["x", "y"])),
                max_size=10))
def test_latest_versions_keep_all_rows_at_the_top_version(spark, rows):
    df = spark.createDataFrame(rows, "k int, v int, p string")
    got = sorted(map(tuple, latest_versions(df, ["k"], "v").collect()), key=repr)
    top = {}
    for k, v, _ in rows:
        top[k] = max(top.get(k, v), v)
    expected = sorted({r for r in rows if r[1] == top[r[0]]}, key=repr)
    assert got == expected
