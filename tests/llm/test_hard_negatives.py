"""Hard negatives against a brute-force search, on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm.hard_negatives import hard_negatives, packed_scores

VECTORS = "vec_id long, embedding array<double>, label int, row int, score string"


def brute_force(rows, every):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, anchor in enumerate(rows):
        if anchor[0] % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor[1], r[1])), r[0], r[2]) for i, r in enumerate(rows) if i != a)
        for p, positive, _ in [s for s in scored if s[2] == anchor[2]][:5]:
            fit = [s for s in scored if s[2] != anchor[2] and -50 * p <= -100 * s[0] <= -95 * p][:3]
            out += [(anchor[0], positive, rank, n[1], -p, -n[0]) for rank, n in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [0.2, 3e4])
def test_hard_negatives_match_brute_force(spark, scale):
    rng = random.Random(4)
    centre = [rng.gauss(0, 1) for _ in range(12)]
    rows = [(i, [scale * (c + rng.choice([-1, 0, 0.5, 1])) for c in centre], rng.choice([0, 0, 0, 1, 2]), 1, "x") for i in range(600)]
    rows += [(600 + i, rows[0][1], i % 2, 1, "x") for i in range(40)]  # ties
    rows += [(700, None, 1, 1, "x"), (710, [1.0, None], 1, 1, "x"), (720, [math.nan] * 12, 1, 1, "x"), (730, [math.inf] * 12, 1, 1, "x"),
             (740, rows[0][1], None, 1, "x"), (None, rows[0][1], 1, 1, "x"), (750, [0.0] * 12, 1, 1, "x"), (760, rows[3][1][:5], 1, 1, "x"),
             (770, [], 1, 1, "x"), (780, rows[1][1], 9, 1, "x")]
    got = hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_repeated_rows_and_no_rows(spark):
    rows = [(10, [1.0], 1, 1, "x"), (10, [1.0], 1, 1, "x"), (11, [0.9], 2, 1, "x")]
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert [tuple(r) for r in got.collect()] == [(10, 10, 1, 11, 256 * 256, 230 * 256)] * 2
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [1, 300, 1 << 20, 1 << 40])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(1)
    a, c = rng.integers(-size, size + 1, (7, 64)), rng.integers(-size, size + 1, (11, 64))
    assert (packed_scores(a, c) == a.astype(object) @ c.astype(object).T).all()
