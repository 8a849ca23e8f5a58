"""Decontamination: retrieval against full BM25 scores, and which items count as contained. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter
from math import log

import pytest

from touchline.llm.decontaminate import B, K1, RANGES, ItemIndex, contaminated

DOCS = "doc_id long, text string, item_id string, n int"


@pytest.mark.parametrize("n_items", [1, 5, 700])
def test_retrieval_equals_full_scoring(n_items):
    rng = random.Random(n_items)
    vocabulary = [f"w{i}" for i in range(60)]
    common = [1 / (i + 1) for i in range(60)]
    items = [Counter(rng.choices(vocabulary, common, k=rng.randint(1, 25))) for _ in range(n_items)]
    found_in = Counter(t for item in items for t in item)
    mean = sum(item.total() for item in items) / n_items
    index = ItemIndex(items, found_in, n_items, mean)

    def scores(words):
        for number, item in enumerate(items):
            weight = {t: n * (K1 + 1) / (n + K1 * (1 - B + B * item.total() / mean)) * log(1 + (n_items - found_in[t] + 0.5) / (found_in[t] + 0.5))
                      for t, n in item.items()}
            yield number, sum(w for t, w in weight.items() if t in words) / sum(weight.values())

    for threshold in (0.3, 0.7, 1.0 - 1e-9):
        for _ in range(60):
            words = set(rng.sample(vocabulary, rng.randint(0, 40)))
            terms = [index.terms[w] for w in words if w in index.terms]
            expected = {i: s for i, s in scores(words) if s >= threshold}
            assert dict(index.search(terms, threshold)) == pytest.approx(expected)
            by_range = [hit for i in range(RANGES) for hit in index.search(terms, threshold, *index.ranges[i:i + 2])]
            assert dict(by_range) == pytest.approx(expected)


def found(spark, texts, items, **options):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS).repartition(2)
    return Counter((r["doc_id"], r["item_id"]) for r in contaminated(
        docs, spark.createDataFrame(items, "item_id long, text string, doc_id int"), **options).collect())


def test_items_of_every_length(spark):
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))

    long, middle, short, lone = f"{prose(3000)}. {prose(6)}", f"{prose(20)}? {prose(3)}", "Capital of France? Paris", "Xyzzy"
    items = [(1, long, 0), (2, middle, 0), (3, short, 0), (4, lone, 0), (5, None, 0), (6, "", 0), (7, "?!", 0), (8, middle, 0), (8, middle, 0)]
    texts = [(1, f"{prose(5000)} {long} {prose(10)}"), (2, f"{prose(100)} {middle.upper()}"), (3, "The capital of France: Paris!"),
             (4, "Paris is the capital of France"), (5, "xyzzy"), (6, None), (7, ""), (None, f"{middle} {middle}"),
             (9, middle.split("?")[0]), (10, prose(70_000)), (11, short), (11, short)]
    expected = Counter([(1, 1), (2, 2), (2, 8), (3, 3), (5, 4), (None, 2), (None, 8), (11, 3), (11, 3)])
    assert found(spark, texts, items) == expected
    assert found(spark, texts, items, words_at_once=1000) == expected  # several indexes


def test_no_items_and_no_documents(spark):
    assert not found(spark, [], [(1, "a question of five words? yes", 0)])
    assert not found(spark, [(1, "text")], [])
