"""Document quality by attention over passages (multiple-instance learning).

Labels belong to documents, but what makes a document bad may sit in a few of its passages. Every
passage is encoded on its own, gated attention weighs the passages, and the weighted sum is scored.
Encoder, attention and scorer are learned together from document labels."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PASSAGE_CHARS = 1000
BINS = 256
TRAIN_PER_CLASS = 2000
TRAIN_CHARS = 30_000
UPPER, DIGIT, BLANK = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = DIGIT[48:58] = BLANK[[9, 10, 13, 32]] = True
SIGN = np.array([b < 128 and not chr(b).isalnum() and not chr(b).isspace() for b in range(256)])


def passage_features(text: str | None) -> np.ndarray:
    """A row per passage of `PASSAGE_CHARS` characters: shares of hashed byte pairs, of capitals, digits,
    blanks and signs, of distinct words, the mean word length, and how full the passage is."""
    text = text or ""
    rows = []
    for at in range(0, max(1, len(text)), PASSAGE_CHARS):
        piece = text[at:at + PASSAGE_CHARS]
        codes = np.frombuffer(piece.encode(), np.uint8)
        words = piece.split()
        single = np.bincount(codes, minlength=256) / max(1, codes.size)
        pairs = (codes[:-1].astype(np.int32) * 31 + codes[1:]) % BINS
        rows.append(np.concatenate((
            np.sqrt(np.bincount(pairs, minlength=BINS) / max(1, pairs.size)),
            [single[UPPER].sum(), single[DIGIT].sum(), single[BLANK].sum(), single[SIGN].sum(),
             len(set(words)) / max(1, len(words)), len(piece) / max(1, len(words)) / 10, len(piece) / PASSAGE_CHARS])))
    return np.array(rows, np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """tanh encoder, gated attention and logistic scorer; trained by Adam on all bags at once."""

    def __init__(self, inputs: int, encoded: int = 24, gate: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        sizes = {"W": (inputs, encoded), "V": (encoded, gate), "U": (encoded, gate), "w": (gate,), "c": (encoded,)}
        self.p = {k: rng.normal(0, s[0] ** -0.5, s) for k, s in sizes.items()} | {"b": np.zeros(encoded), "c0": np.zeros(1)}
        self.mean, self.scale = np.zeros(inputs), np.ones(inputs)

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        """`starts`: the first row of each bag. The last value is the bags' scores."""
        p, bag = self.p, np.repeat(np.arange(starts.size), np.diff([*starts, len(rows)]))
        x = np.clip((rows - self.mean) / self.scale, -5, 5)
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        e = (t * g) @ p["w"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return bag, x, h, t, g, a, z, _sigmoid(z @ p["c"] + p["c0"])

    def fit(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.01) -> None:
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-3
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
        for step in range(1, steps + 1):
            p = self.p
            bag, x, h, t, g, a, z, score = self.forward(rows, starts)
            d = (score - labels) * share
            dz = d[:, None] * p["c"]
            da = (h * dz[bag]).sum(1)
            de = a * (da - np.add.reduceat(a * da, starts)[bag])
            dt = de[:, None] * p["w"] * g * (1 - t * t)
            dg = de[:, None] * p["w"] * t * g * (1 - g)
            dx = (a[:, None] * dz[bag] + dt @ p["V"].T + dg @ p["U"].T) * (1 - h * h)
            slopes = {"W": x.T @ dx, "b": dx.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ de, "c": z.T @ d, "c0": d.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + 1e-4 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope * slope
                p[k] = p[k] - rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        bags = [passage_features(t) for t in texts]
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self.forward(np.concatenate(bags), starts)[-1] if bags else np.empty(0)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([passage_features(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())], ["label", "rows"])


def train(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS, longest: int = TRAIN_CHARS) -> AttentionModel:
    """Learn from `labels` (`doc_id`, `quality` 0 or 1; other values are ignored).

    Of each class, the `per_class` documents with the lowest hash of their doc_id are used, without
    texts of over `longest` characters, and one row for each doc_id. So the driver holds at most twice `per_class`
    documents and `longest` / `PASSAGE_CHARS` passages of each. Without both
    classes the model scores everything 0.5 or on the side of the only class."""
    chosen = [labels.where(F.col("quality") == q).select("doc_id", F.col("quality").alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)]
    texts = docs.select("doc_id", "text").where(F.coalesce(F.char_length("text"), F.lit(0)) <= longest)
    labelled = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    one = F.min_by("text", F.xxhash64("text")).alias("text")
    found = labelled.groupBy("doc_id", "label").agg(one).select("label", "text").mapInArrow(
        _feature_batches, "label int, rows binary").collect()
    inputs = passage_features("").shape[1]
    model = AttentionModel(inputs)
    if not found:
        model.p["c"][:] = 0
        return model
    bags = [np.frombuffer(r["rows"], np.float32).reshape(-1, inputs) for r in sorted(found, key=lambda r: (r["label"], bytes(r["rows"])))]
    marks = np.array(sorted(r["label"] for r in found))
    model.fit(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]), marks)
    return model


ROWS_AT_ONCE = 256


def _score_batches(batches: Iterator[pa.RecordBatch], model: AttentionModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.scores(batch.column(1).slice(at, ROWS_AT_ONCE).to_pylist()) for at in range(0, batch.num_rows, ROWS_AT_ONCE)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores or [np.empty(0)]))], ["doc_id", "score"])


def _good_batches(batches: Iterator[pa.RecordBatch], model: AttentionModel, text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part.filter(pa.array(model.scores(part.column(text).to_pylist()) >= 0.5))


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """One row per input row: `doc_id` and `score` from 0 to 1, higher for better texts.

    All passages of a text count. Null texts are scored as empty ones; null doc_ids and repeated rows
    pass through."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_score_batches, model=model), f"doc_id {kind}, score double")


def good_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """The given rows, with all their columns, whose score is 0.5 or more. Null texts are scored as empty ones;
    repeated rows and rows without doc_id are judged like others."""
    return docs.mapInArrow(partial(_good_batches, model=model, text=docs.columns.index("text")), docs.schema)


def held_out() -> Column:
    """Whether a document is kept out of training: by the checksum of its doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all documents, learned from two thirds of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
