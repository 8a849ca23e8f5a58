"""Near-duplicate documents by SimHash fingerprints, found through anchor points.

Two fingerprints are linked when few of their 64 bits differ. Instead of comparing all
fingerprints, each is sent to the codewords ("anchors") of a covering code that lie near it,
and only fingerprints that share an anchor are compared.

The code is the Hamming code of 31 bits, whose covering radius is one, used on both halves of
the fingerprint. If two fingerprints differ in at most `max_bits` bits, one half differs in at
most `max_bits // 2`. A point midway between the two halves is at most half of that away from
either, and an anchor is at most one bit from that point. So it is enough to send each half to
every anchor within the covering radius plus its share of the threshold."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.staging import staged

CODE_BITS = 31
COVERING_RADIUS = 1
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is set if more than half of its shingles' hashes set it.

    Words are lower-cased (A-Z only) and separated by ASCII white space. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, spans, HASHES_AT_ONCE):
        to = min(at + HASHES_AT_ONCE, spans)
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(
            starts[at:to].tolist(), ends[at + width - 1:to + width - 1].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > spans, bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def anchors(half: Column, reach: int) -> Column:
    """All codewords within `reach` bits of a 31-bit value.

    Position p of the code (from 1) has check value p; a value is a codeword if the check values of
    its set bits cancel out. Flipping any bits whose check values add up to the value's own one
    yields a codeword, so those flips are tabled by check value."""
    flips: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for n in range(reach + 1):
        for bits in combinations(range(CODE_BITS), n):
            check = 0
            for b in bits:
                check ^= b + 1
            flips[check].append(sum(1 << b for b in bits))
    check = F.lit(0)
    for j in range(5):
        mask = sum(1 << b for b in range(CODE_BITS) if (b + 1) >> j & 1)
        check = check + F.bit_count(half.bitwiseAND(F.lit(mask))) % 2 * (1 << j)
    table = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in flips])
    return F.transform(F.element_at(table, (check + 1).cast("int")), lambda flip: half.bitwiseXOR(flip))


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within `max_bits` would, one less than
    the members of each connected group."""
    links, left = [], prints
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                links += [(int(at), int(x)) for x in found.tolist()]
                reached += list(found)
                left = left[~near]
    return links


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by cell; the last cell of a batch may go on in the next."""
    cells, prints = np.empty(0, np.int64), np.empty(0, np.int64)

    def compare(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        values = prints.view(np.uint64)
        cuts = np.flatnonzero(np.diff(cells)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [cells.size]))
        twos = starts[ends - starts == 2]
        twos = twos[np.bitwise_count(values[twos] ^ values[twos + 1]) <= max_bits]
        pairs = [np.stack([values[twos], values[twos + 1]], axis=1)]
        for s, e in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
            if found := spanning_links(np.unique(values[s:e]), max_bits):
                pairs.append(np.array(found, np.uint64))
        both = np.concatenate(pairs).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["a", "b"])

    for batch in batches:
        cells = np.concatenate((cells, batch.column(0).to_numpy()))
        prints = np.concatenate((prints, batch.column(1).to_numpy()))
        if cells.size and cells[0] != cells[-1]:
            cut = int(np.searchsorted(cells, cells[-1]))
            yield compare(cells[:cut], prints[:cut])
            cells, prints = cells[cut:], prints[cut:]
    if cells.size:
        yield compare(cells, prints)


def near_links(prints: DataFrame, max_bits: int, block: int = 4096) -> DataFrame:
    """Links `a`, `b` that connect all distinct values of `print` within `max_bits` of each other.

    An anchor with more than `block` fingerprints is divided into blocks, and each pair of blocks is
    a cell of its own, so that no task holds more than two blocks of a cell at once. Every fingerprint has
    dozens of anchors, which size estimates miss; the join on anchors therefore sorts and never broadcasts."""
    reach = COVERING_RADIUS + -(-(max_bits // 2) // 2)
    mask = (1 << CODE_BITS) - 1
    low = F.col("print").bitwiseAND(F.lit(mask))
    high = F.shiftrightunsigned("print", 32).bitwiseAND(F.lit(mask))
    spread = prints.select("print", F.explode(F.concat(
        anchors(low, reach), F.transform(anchors(high, reach), lambda x: x + F.lit(1 << 32)))).alias("anchor"))
    shared = spread.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    cells = spread.join(shared.hint("merge"), "anchor").withColumn("blocks", blocks).withColumn("own", own).select(
        "anchor", "print", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cell = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))
    dealt = cells.select(cell.alias("cell"), "print").repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(partial(_link_batches, max_bits=max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per input row: `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    Documents whose fingerprints differ in at most `max_bits` bits are linked, and `component_id` is
    the smallest doc_id that a document reaches over links, itself included. A null text counts as
    empty; all texts without words share fingerprint zero and are linked. Rows without doc_id link
    others but lend no id: `component_id` is null only where no reachable row has one. Repeated rows
    stay. Copies share a fingerprint, which is compared once."""
    prints = staged(docs.select("doc_id", "text").mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), _schema(docs)))
    distinct = staged(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    labels = connected_components(near_links(distinct, max_bits), "a", "b")
    labelled = distinct.join(labels, distinct["print"] == labels["node"], "left").select(
        "print", "first", F.coalesce("label", "print").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "label").select("print", "component_id")
    named = named.hint("merge")  # both sides grow with the documents, whose ids may be wide, so neither is broadcast
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def _schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long"


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
