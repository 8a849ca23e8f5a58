"""Merkle manifest of a dataset: one digest for all rows, and for every row a proof that it is in.

The trees are computed by time-forward processing. Nodes are visited in the order of their labels
(level, place); a priority queue ordered by label hands a node the digests of its children. A second
sweep runs through the same nodes in reverse and hands every node the part of the proof that lies
above it. A sweep covers a chunk of `CHUNK` neighbouring nodes in one task; between chunks the
messages are rows of a table, brought together by their labels, so no task holds a whole tree."""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.staging import staged

RUN = 8  # nodes under one parent
CHUNK_LEVELS = 4
CHUNK = RUN ** CHUNK_LEVELS
POSITION_BITS = 33  # of monotonically_increasing_id, below the partition's number
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_above(nodes: int) -> int:
    """Levels of parents that one sweep adds over a tree level of so many nodes."""
    levels = 0
    while nodes > 1 and levels < CHUNK_LEVELS:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels


def forward_sweep(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest that is left after `levels`, and the children's digests of every parent, in label order."""
    queue = [(0, at, d) for at, d in enumerate(digests)]  # in order, hence a heap
    runs: dict[tuple[int, int], list[str]] = {}
    while queue[0][0] < levels:
        level, parent = queue[0][0], queue[0][1] // RUN
        run = []
        while queue and queue[0][0] == level and queue[0][1] // RUN == parent:
            run.append(heappop(queue)[2])
        runs[level + 1, parent] = run
        heappush(queue, (level + 1, parent, digest("".join(run))))
    return queue[0][2], runs


def reverse_sweep(runs: dict[tuple[int, int], list[str]], levels: int, above: str, n: int) -> list[str]:
    """The proofs of the `n` lowest nodes; `above` is that of the highest one."""
    waiting = {(levels, 0): above}
    for (level, at), run in reversed(runs.items()):
        rest = waiting.pop((level, at))
        for i in range(len(run)):
            waiting[level - 1, at * RUN + i] = f"{''.join(run[:i])}.{''.join(run[i + 1:])};{rest}"
    return [waiting[0, at] for at in range(n)]


def folded(leaf: str, proof: str) -> str:
    """The root that a leaf's digest leads to. A proof has a step for each level, `left siblings.right siblings;`."""
    for step in proof.split(";")[:-1]:
        left, right = step.split(".")
        leaf = digest(left + leaf + right)
    return leaf


def _parent(chunk: pa.Table) -> pa.Table:
    chunk = chunk.sort_by("at")
    n = chunk["n"][0].as_py()
    top, _ = forward_sweep(chunk["digest"].to_pylist(), levels_above(n))
    return pa.table({"tree": chunk["tree"][:1], "at": chunk["chunk"][:1], "n": pa.array([-(-n // CHUNK)], pa.int64()), "digest": [top]})


def _proofs(chunk: pa.Table, above: pa.Table) -> pa.Table:
    chunk = chunk.sort_by("at")
    levels = levels_above(chunk["n"][0].as_py())
    _, runs = forward_sweep(chunk["digest"].to_pylist(), levels)
    proofs = reverse_sweep(runs, levels, above["proof"][0].as_py(), len(chunk))
    done = chunk.append_column("proof", pa.array(proofs, pa.string()))
    for name in ("subroot", "root"):
        done = done.append_column(name, pa.array([above[name][0].as_py()] * len(chunk), pa.string()))
    if "claim" in chunk.column_names:
        claims = zip(chunk["claim"].to_pylist(), chunk["digest"].to_pylist(), proofs)
        done = done.append_column("folded_root", pa.array([folded(c or d, p) for c, d, p in claims], pa.string()))
    return done


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """The given rows with `at`, their place in their tree, and `n`, the number of rows there.

    Rows are sorted once over all partitions. Counts per partition and tree, of which there are hardly
    more than partitions and trees, then say where each partition begins; so one tree may hold all rows."""
    keys = [tree, *order, "tie"]  # the last one lets many equal rows spread over partitions
    ordered = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = staged(ordered.drop("tie").withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", POSITION_BITS)
    starts = ordered.groupBy(F.col(tree).alias("of"), part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("of").orderBy("part")
    starts = starts.select("of", "part", (F.sum("rows").over(earlier) - F.col("rows") - F.col("first")).alias("shift"),
                           F.sum("rows").over(Window.partitionBy("of")).alias("n"))
    return ordered.join(starts, (F.col(tree) == F.col("of")) & (part == F.col("part"))).withColumn(
        "at", F.col("place") + F.col("shift")).drop("of", "part", "place", "shift")


def _chunked(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("chunk", F.floor(F.col("at") / CHUNK))


def ascend(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (`tree`, `at`, `n`, `digest`) of every `CHUNK_LEVELS`-th level, up to one node a tree."""
    levels, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while len(levels) == 1 or most > 1:
        levels.append(staged(_chunked(levels[-1].select("tree", "at", "n", "digest")).groupBy("tree", "chunk").applyInArrow(
            _parent, "tree string, at long, n long, digest string")))
        most = -(-most // CHUNK)
    return levels


def descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes with `proof`, `subroot` and `root`; `above` has these for the one node left of each tree.

    Where nodes have a digest `claim`, `folded_root` is the root it leads to, or the true digest if it is null."""
    for nodes in reversed(levels[:-1]):
        chunks = _chunked(nodes)
        kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in chunks.schema]
        more = ["proof string", "subroot string", "root string", *["folded_root string"] * ("claim" in chunks.columns)]
        messages = above.select("tree", F.col("at").alias("chunk"), "proof", "subroot", "root")
        above = chunks.groupBy("tree", "chunk").cogroup(messages.groupBy("tree", "chunk")).applyInArrow(_proofs, ", ".join(kinds + more))
    return above


def manifest(rows: DataFrame, tree: Column, order: list[str]) -> DataFrame:
    """The given rows with their `proof`, the `subroot` of their tree and the common `root`.

    `rows` has the digest of each row (`digest`) and any other columns except `tree`, `at`, `n` and `chunk`. Rows with
    the same `tree` text form one tree, in the order given by `order`, nulls first; rows equal there come by
    digest. Trees are ordered by their text, null first, and their subroots form one more tree. An empty table has
    no root and gives no rows."""
    named = F.coalesce(F.concat(F.lit("="), tree), F.lit(""))  # no nulls, in the same order
    leaves = staged(placed(rows.withColumn("tree", named), "tree", [*order, "digest"]))
    trees = ascend(leaves)
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    roots = ascend(staged(placed(tops, "tree", ["name"])))
    start = roots[-1].select("tree", "at", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = descend(roots, start).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "proof",
                                         F.col("digest").alias("subroot"), "root")
    return descend(trees, staged(above)).drop("tree", "at", "n", "chunk")


def row_digest(*fields: Column) -> Column:
    """Digest of a row: `-` for a null, else the value's length in bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def checked_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of `docs`, a tree for each `lang`, and a test of it: every third document, by the checksum of its
    doc_id, is taken to have lost its capital letters, and must then lead to another root.

    One row per document: `doc_id`, `leaf`, `subroot`, `root`, `proof_sha256`, `folded_root`, `verified`.
    Nulls in any column count as such; repeated rows are leaves of their own."""
    def leaf(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lost = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = docs.select("doc_id", "lang", leaf(F.col("text")).alias("digest"),
                       F.when(lost, leaf(F.translate("text", CAPITALS, SMALL))).alias("claim"))
    return manifest(rows, F.col("lang"), ["doc_id"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.replace(F.replace("proof", F.lit(";"), F.lit("")), F.lit("."), F.lit("")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs for all documents, tried out on documents that lost their capital letters."""
    return checked_manifest(spark.read.parquet(f"{tables_dir}/documents.parquet"))
