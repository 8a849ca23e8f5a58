"""Shards of near-equal size by histogram sort.

Rows are ordered by a hash of their key. The boundaries between shards are found by counting:
each pass adds up the exact bytes below many candidate boundaries, and the next pass probes more
finely between the two candidates around each target, until every boundary is close enough.
Only then do rows move, once."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.staging import staged

KEY_BITS, CELL_BITS = 64, 10


def splitters(sizes: DataFrame, n_shards: int, tolerance: float, probe_bits: int) -> list[int]:
    """Keys at which shards 1, 2, ... begin, for rows with a long `key` and their `size`.

    A pass returns at most `n_shards` times 2^`probe_bits` counts to the caller."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / n_shards for i in range(1, n_shards)}
    allowed = tolerance * total / n_shards
    found: dict[int, int] = {}
    spans: dict[int, int] = {}  # start of a span that holds a target -> bytes below it
    bits = 0
    while targets and bits < KEY_BITS:
        rest = KEY_BITS - bits
        bits = min(KEY_BITS, bits + probe_bits)
        inside = sizes.where(F.shiftright("key", rest).isin([s >> rest for s in spans])) if spans else sizes
        counts = inside.groupBy(F.shiftright("key", KEY_BITS - bits).alias("probe")).agg(F.sum("size").alias("size")).collect()
        below = dict(spans) or {-(1 << (KEY_BITS - 1)): 0}
        starts = sorted(below)
        edges: list[tuple[int, int]] = []  # boundary and exact bytes below it
        span, run = None, 0
        for probe, size in sorted((r["probe"] << (KEY_BITS - bits), r["size"]) for r in counts):
            here = starts[bisect_right(starts, probe) - 1]
            if here != span:
                span, run = here, below[here]
            edges.append((probe, run))
            run += size
            edges.append((probe + (1 << (KEY_BITS - bits)), run))
        spans = {}
        for i, target in list(targets.items()):
            boundary, bytes_below = min(edges, key=lambda e: (abs(e[1] - target), e[0]), default=(0, 0))
            if abs(bytes_below - target) <= allowed or bits == KEY_BITS:
                found[i] = boundary
                del targets[i]
            else:
                start, run = max((e for e in edges[::2] if e[1] <= target), key=lambda e: e[0])
                spans[start] = run
    return [min(found[i], (1 << (KEY_BITS - 1)) - 1) for i in sorted(found)]


def balanced_shards(rows: DataFrame, key: Column, size: Column, n_shards: int = 16, tolerance: float = 0.001,
                    probe_bits: int = 14) -> DataFrame:
    """The given rows with `shard` (from 0) and `slot`, their gapless place in it (from 0).

    Rows with the same key are a group and stay in one shard. The bytes of a shard differ from an equal share
    by at most `tolerance` of it at either end, or by the group that lies there. A group larger than a share has
    a shard almost to itself; boundaries that fall within it move to its nearer end, so the shards between them
    stay empty. A null key is a key like any other, and a null size counts as zero. Repeated rows get a place
    each. Columns of the input named `shard` or `slot` are replaced.

    Places need no ordering of a whole shard or group in one task: a hash of the row deals each shard into
    2^`CELL_BITS` cells, their exact row counts give each cell's first place, and rows are numbered within cells."""
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row")
    keyed = rows.select(kept, F.xxhash64(key).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size")).withColumn(
        "spread", F.xxhash64("row"))
    sizes = staged(keyed.select("key", "size", "spread"))
    bounds = splitters(sizes, n_shards, tolerance, probe_bits)
    shard = sum((F.when(F.col("key") >= F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
    cell = F.shiftright("spread", KEY_BITS - CELL_BITS)
    counts = sizes.groupBy(shard.alias("shard"), cell.alias("cell")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    first = counts.select("shard", "cell", before.alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("spread"))
    return keyed.select("row", "spread", shard.alias("shard"), cell.alias("cell")).join(first, ["shard", "cell"]).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("first") + within - 1).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 training shards of near-equal bytes (a text's UTF-8 bytes plus one). Equal texts share a
    shard, so that they can be told apart from the rest there."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    dealt = balanced_shards(docs, F.col("text_hash"), F.col("size"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
