"""The stages of the corpus pipeline and their chain, on small made-up rows with repeated and missing ids."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _text string, leaks int, row string, `is` string, gone int"
ITEM = "The river Alm rises in the hills of Tarn and flows north for ninety miles. It ends in lake Orm."


def docs_of(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or {}).get(i, "a"), len(t or ""), "x", 1, "y", "z", 2) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def kept(frame):
    return Counter((r["doc_id"], r["text"]) for r in frame.collect())


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    near = long.replace("w77 ", "other ")
    texts = [(4, long), (4, long), (4, long), (9, near), (9, long), (9, "nine has a text of its own"), (6, "alone here"), (6, "quite another text"),
             (None, long), (None, "no id but no copy"), (None, "another one without id"), (None, "another one without id"), (7, ""), (8, None)]
    got = pipeline.simhash_near_dedup(spark, docs_of(spark, texts), "")
    assert got.columns == docs_of(spark, texts).columns
    assert kept(got) == Counter([(4, long), (9, "nine has a text of its own"), (6, "alone here"), (6, "quite another text"),
                                 (None, "no id but no copy"), (None, "another one without id"), (7, "")])


def test_only_contaminated_rows_go(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, f"Read this: {ITEM} Yes."), (1, "a clean text under the same id"), (None, ITEM), (None, "clean and without id"), (None, None), (3, ""), (3, "")]
    got = pipeline.benchmark_decontamination(spark, docs_of(spark, texts), str(tmp_path))
    assert kept(got) == Counter([t for t in texts if ITEM not in (t[1] or "")])


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts are sentences, poor ones rows of signs and digits; both are made up."""
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(900)]

    def good():
        return " ".join(rng.choices(words, k=80)).capitalize() + "."

    texts = [(i, good()) for i in range(300)] + [(1000 + i, "".join(rng.choices("$#%0123456789|", k=400))) for i in range(300)]
    texts += [(2000 + i, f"{good()}\nShare this page") for i in range(12)]
    texts += [(3000, texts[5][1]), (3001, f"{good()} {ITEM}"), (None, good())]
    docs_of(spark, texts, {i: f"site {i}" for i, _ in texts}).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i, _ in texts[:600]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_poor_documents_are_rejected(spark, corpus):
    folder, texts = corpus
    got = pipeline.quality_classifier(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert kept(got) == Counter(t for t in texts if t[0] is None or not 1000 <= t[0] < 2000)


def test_shared_lines_go_and_documents_stay(spark, corpus):
    folder, texts = corpus
    got = pipeline.line_dedup(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert kept(got) == Counter((i, t.removesuffix("\nShare this page") if i != 2000 else t) for i, t in texts)


def test_run_applies_every_stage(spark, corpus):
    folder, texts = corpus
    rows = pipeline.run(spark, folder).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in texts if i not in (3000, 3001) and (i is None or not 1000 <= i < 2000))
    assert all(r["n_tokens"] > 0 and len(r["decoded_sha256"]) == 64 for r in rows)


def test_stages_take_an_empty_table(spark, corpus):
    none = spark.createDataFrame([], DOCS)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, corpus[0]).count() == 0
