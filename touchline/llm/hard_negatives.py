"""Hard negatives: for an anchor and a row of its label, rows of other labels that are nearly as similar.

Scores are exact integer inner products, found by Kronecker packing. The components of several
candidates, biased so that none is negative, lie in separate fields of one wide integer. One product
per anchor component then serves all of them, and the sum holds each candidate's score in its field.
The wide integers are 53 bits long, as those are what the matrix product of doubles computes exactly."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.staging import staged

WIDE_BITS = 53
POSITIVES, NEGATIVES = 5, 3
LEAST_SHARE, MOST_SHARE = 50, 95  # percent of the positive's score
CELLS, CELL_ROWS, ANCHOR_ROWS = 16, 1 << 17, 1 << 16
SCORES_AT_ONCE = 1 << 22
LOWEST, LONGEST = -float("inf"), (1 << 63) - 1


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exact for numbers of any size."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)))
    bias_a, bias_c = -int(anchors.min()), -int(candidates.min())
    highest = anchors.shape[1] * (int(anchors.max()) + bias_a) * (int(candidates.max()) + bias_c)
    bits = max(1, highest.bit_length())
    if bits > WIDE_BITS - 7:  # so that a hundred times a score is exact as well
        return anchors.astype(object) @ candidates.astype(object).T
    a, c = (anchors + bias_a).astype(float), (candidates + bias_c).astype(float)
    fields = WIDE_BITS // bits
    c = np.concatenate((c, np.zeros((-len(c) % fields, c.shape[1]))))
    wide = sum(c[i::fields] * 2.0 ** (bits * i) for i in range(fields))
    sums = (a @ wide.T).astype(np.int64)
    scores = np.empty((len(a), len(c)))
    for i in range(fields):
        scores[:, i::fields] = sums >> bits * i & (1 << bits) - 1
    scores = scores[:, :len(candidates)]
    scores -= bias_a * c[:len(candidates)].sum(1) - bias_a * bias_c * a.shape[1]
    scores -= (bias_c * a.sum(1))[:, None]
    return scores


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = np.asarray(pc.list_value_length(vectors))
    flat = np.asarray(pc.list_flatten(vectors))
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _best(scores: np.ndarray, among: np.ndarray, n: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The `n` highest scores of each row where `among` holds, the first of equal ones first: rows, columns, scores."""
    left, rows, found = np.where(among, scores, LOWEST), np.arange(len(scores)), []
    for _ in range(min(n, scores.shape[1])):
        columns = left.argmax(1)
        best = left[rows, columns]
        there = best != LOWEST
        found.append((rows[there], columns[there], best[there]))
        left[rows, columns] = LOWEST
    return found


def _scored(anchors: pa.Table, rows: pa.Table, negatives: bool) -> pa.Table:
    """Of one cell of rows, the best positives of each anchor, or the best negatives for each of its positives."""
    rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    out = {name: [np.empty(0, np.int64)] for name in ("anchor", "positive", "other", "other_id", "score")}
    width = max((int(pc.max(pc.list_value_length(t["vector"])).as_py() or 0) for t in (anchors, rows) if len(t)), default=0)
    if len(rows) and len(anchors):
        vectors, ids, numbers, labels = _matrix(rows["vector"], width), *(np.asarray(rows[c]) for c in ("vec_id", "row", "label"))
        of, mine = np.asarray(anchors["row"]), np.asarray(anchors["label"])
        asked = _matrix(anchors["vector"], width)
        step = max(1, SCORES_AT_ONCE // len(rows))
        for at in range(0, len(anchors), step):
            scores = packed_scores(asked[at:at + step], vectors)
            same = mine[at:at + step, None] == labels
            if negatives:
                goals = anchors["positives"][at:at + step].to_pylist()
                searches = []
                for i in range(max(map(len, goals), default=0)):
                    goal = np.array([g[i]["score"] if i < len(g) else -1 for g in goals], object if scores.dtype == object else float)[:, None]
                    fits = ~same & (100 * scores >= LEAST_SHARE * goal) & (100 * scores <= MOST_SHARE * goal)
                    searches.append((np.array([g[i]["row"] if i < len(g) else -1 for g in goals], np.int64), fits, NEGATIVES))
            else:
                searches = [(np.full(len(scores), -1), same & (of[at:at + step, None] != numbers), POSITIVES)]
            for positive, fits, n in searches:
                for which, columns, best in _best(scores, fits, n):
                    for name, values in zip(out, (of[at:at + step][which], positive[which], numbers[columns], ids[columns], best)):
                        out[name].append(np.clip(values, -LONGEST - 1, LONGEST).astype(np.int64) if values.dtype == object else values.astype(np.int64))
    return pa.table({name: np.concatenate(parts) for name, parts in out.items()})


def _search(anchors: DataFrame, rows: DataFrame, n_rows: int, negatives: bool) -> DataFrame:
    """Every anchor against every row, in blocks: anchors are copied to each cell of rows, and rows only to each
    of the few blocks of anchors. The best of every cell are then compared."""
    cells, blocks = CELLS + n_rows // CELL_ROWS, 1 + n_rows // (50 * ANCHOR_ROWS)
    left = anchors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    right = rows.withColumn("cell", F.pmod(F.xxhash64("row"), F.lit(cells)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    right = right.toDF(*right.columns)  # both sides stem from one table
    found = left.groupBy("cell", "block").cogroup(right.groupBy("cell", "block")).applyInArrow(
        partial(_scored, negatives=negatives), "anchor long, positive long, other long, other_id long, score long")
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other_id", "other")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= (NEGATIVES if negatives else POSITIVES))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """One row per anchor, positive and negative: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`,
    `negative_score`.

    `vectors` has `vec_id`, `label` and `embedding`; components are scored as floor(256 * x). An anchor's
    positives are the five most similar other rows of its label. For each, up to three rows of other labels
    follow that score from 50 to 95 percent as much, the most similar first; ties go by vec_id. Rows without
    vec_id, label or vector, or with a component that is null or not finite, take no part. Where lengths
    differ, missing components count as zero. Rows that repeat a vec_id are rows of their own. Scores beyond
    64 bits are cut to the nearest number of that size."""
    number = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))  # NaN is above infinity
    rows = staged(vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"), number.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    n_rows, anchors = rows.count(), rows.where("is_anchor").select("row", "vec_id", "label", "vector")
    rows = rows.drop("is_anchor")
    positives = staged(_search(anchors, rows, n_rows, negatives=False))
    goals = positives.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("other").alias("row"), "score"))).alias("positives"))
    asked = anchors.join(goals, F.col("row") == F.col("anchor")).drop("anchor")
    negatives = _search(asked, rows, n_rows, negatives=True)
    named = positives.join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor", "anchor_id", F.col("other").alias("positive"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(named, ["anchor", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector. Labels of every seventh are moved on by one, as label noise."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 50 == 0)
