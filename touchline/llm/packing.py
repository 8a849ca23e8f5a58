"""Packing documents into training sequences, by a grouping genetic algorithm.

Documents are cut only where they are longer than a sequence. What is left to arrange is dealt into
blocks. Several islands evolve packings of the same block: a crossover injects whole well-filled
sequences of one parent into the other, takes out the sequences that hold a document twice, and
best-fits the displaced documents. Between epochs the best packing of each island moves on to the next
island. Sequences that stay loosely filled are broken up and their documents dealt anew, so that in
the end no block of its own leaves room."""

from __future__ import annotations

import os
import random
from array import array
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.bpe import WORD
from touchline.llm.staging import staged

CAPACITY = 2048
BLOCK_PIECES = 4096
ISLANDS, POPULATION, GENERATIONS, EPOCHS = 3, 6, 20, 3
LOOSE_SHARE = 0.01  # a sequence with more room than this is packed anew
WORDS_KEPT, LONGEST_KEPT = 1 << 20, 64
ROWS_AT_ONCE = 2048
END = 0  # the token after every document
BY_LIBRARY = r"[\x1c-\x1f]|<\|"  # texts that may hold special tokens or characters on which notions of white space differ
UNCOMPOSED = "\u0250"  # the letters before it are Latin ones that normalising leaves as they are
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(UNPRINTABLE)}  # how vocabularies over bytes write the bytes without a letter

Bins = list[list[int]]  # the documents of each sequence, by their number in the block


def best_fit(bins: Bins, pieces: list[int], lengths: list[int], capacity: int) -> Bins:
    """Adds `pieces`, the longest first, each to the sequence where it leaves the least room."""
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r: some sequence has room r
    for number, members in enumerate(bins):
        room = capacity - sum(lengths[i] for i in members)
        by_room[room].append(number)
        rooms |= 1 << room
    for i in sorted(pieces, key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[number].append(i)
        else:
            room, number = capacity, len(bins)
            bins.append([i])
        by_room[room - lengths[i]].append(number)
        rooms |= 1 << room - lengths[i]
    return bins


def trade(bins: Bins, displaced: list[int], lengths: list[int], capacity: int) -> list[int]:
    """Puts displaced documents in the place of slightly shorter ones. Returns what is displaced now."""
    waiting = sorted((lengths[i], i) for i in displaced)
    for members in bins:
        room = capacity - sum(lengths[i] for i in members)
        for at, i in enumerate(members):
            longer = bisect_right(waiting, (lengths[i] + room, len(lengths))) - 1
            if longer >= 0 and waiting[longer][0] > lengths[i]:
                length, members[at] = waiting.pop(longer)
                room -= length - lengths[i]
                insort(waiting, (lengths[i], i))
    return [i for _, i in waiting]


def fitness(bins: Bins, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better, then fuller ones beside emptier ones."""
    return -len(bins), sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(one: Bins, other: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    fill = sorted(other, key=lambda b: (sum(lengths[i] for i in b), rng.random()), reverse=True)
    injected = [list(b) for b in fill[:rng.randint(1, max(1, len(fill) // 2))]]
    there = {i for b in injected for i in b}
    kept = [list(b) for b in one if there.isdisjoint(b)]
    displaced = [i for b in one if not there.isdisjoint(b) for i in b if i not in there]
    bins = injected + kept
    return best_fit(bins, trade(bins, displaced, lengths, capacity), lengths, capacity)


def mutation(bins: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """Breaks up the emptiest sequence and some others."""
    order = sorted(range(len(bins)), key=lambda b: sum(lengths[i] for i in bins[b]))
    broken = {order[0], *rng.sample(order, min(len(order), 1 + len(order) // 20))}
    displaced = [i for b in broken for i in bins[b]]
    left = [list(b) for n, b in enumerate(bins) if n not in broken]
    rng.shuffle(left)
    return best_fit(left, trade(left, displaced, lengths, capacity), lengths, capacity)


def evolve(population: list[Bins], lengths: list[int], capacity: int, generations: int, rng: random.Random) -> list[Bins]:
    """The population after some generations, the best packing first. Ends early if no packing can be better."""
    fewest = -(-sum(lengths) // capacity)
    if not population:
        population = [best_fit([], list(range(len(lengths))), lengths, capacity)]
    while len(population) < POPULATION and len(population[0]) > fewest:
        population.append(mutation(population[0], lengths, capacity, rng))
    ranked = sorted(((fitness(b, lengths, capacity), b) for b in population), key=lambda x: x[0], reverse=True)
    for _ in range(generations):
        if len(ranked[0][1]) <= fewest:
            break
        one, other = (min(rng.sample(range(len(ranked)), 2)) for _ in range(2))
        child = crossover(ranked[one][1], ranked[other][1], lengths, capacity, rng)
        if one == other or rng.random() < 0.3:
            child = mutation(child, lengths, capacity, rng)
        ranked = sorted([*ranked, (fitness(child, lengths, capacity), child)], key=lambda x: x[0], reverse=True)[:POPULATION]
    return [b for _, b in ranked]


def _numbers(bins: Bins, n: int) -> list[int]:
    out = [0] * n
    for number, members in enumerate(bins):
        for i in members:
            out[i] = number
    return out


def _bins(numbers: list[int]) -> Bins:
    bins: Bins = [[] for _ in range(max(numbers) + 1)]
    for i, number in enumerate(numbers):
        bins[number].append(i)
    return bins


def _epoch(batches: Iterator[pa.RecordBatch], capacity: int, generations: int, epoch: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = row["lengths"]
            rng = random.Random(f"{row['block']} {row['island']} {epoch}")
            evolved = evolve([_bins(p) for p in row["population"]], lengths, capacity, generations, rng)
            fewest = -(-sum(lengths) // capacity)
            yield pa.RecordBatch.from_pylist([row | {
                "population": [_numbers(b, len(lengths)) for b in evolved], "sequences": len(evolved[0]), "done": len(evolved[0]) <= fewest}],
                batch.schema)


def _spread(frame: DataFrame) -> DataFrame:
    """Rows in as many tasks as a shuffle has, as few rows may take long."""
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block", "island")


def _evolved(blocks: DataFrame, capacity: int) -> DataFrame:
    """The best packing found for each block (`block`, `lengths`): the number of each document's sequence."""
    def after(state: DataFrame, generations: int, epoch: int) -> DataFrame:
        return staged(_spread(state).mapInArrow(partial(_epoch, capacity=capacity, generations=generations, epoch=epoch), state.schema))

    # A first island lays out each block by best fit; all islands work on those blocks that may need fewer sequences.
    first = after(blocks.select("block", "lengths", F.lit(1).alias("island"), F.array().cast("array<array<int>>").alias("population"),
                                F.lit(0).alias("sequences"), F.lit(False).alias("done")), 0, 0)
    finished, state = [first], first.where("not done").withColumn("island", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))))
    for epoch in range(1, EPOCHS + 1):
        if state.isEmpty():
            break
        state = after(state, GENERATIONS, epoch)
        finished.append(state)
        left = state.join(state.where("done").select("block").distinct(), "block", "left_anti")
        elites = left.select("block", (F.col("island") % ISLANDS + 1).alias("island"), F.get("population", F.lit(0)).alias("elite"))
        state = left.join(elites, ["block", "island"]).withColumn(
            "population", F.concat(F.array("elite"), F.slice("population", 1, POPULATION - 1))).select(*state.columns)
    every = reduce(DataFrame.unionByName, [f.select("block", "sequences", "island", F.get("population", F.lit(0)).alias("packing")) for f in finished])
    return every.groupBy("block").agg(F.min_by("packing", F.struct("sequences", "island")).alias("packing"))


def _places(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            fill: dict[int, int] = defaultdict(int)
            offsets = []
            for number, length in zip(row["packing"], row["lengths"]):
                offsets.append(fill[number])
                fill[number] += length
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(row["ids"], pa.int64()), "length": pa.array(row["lengths"], pa.int32()),
                "sequence_id": pa.array([(row["block"] << 20) + n for n in row["packing"]], pa.int64()), "offset": pa.array(offsets, pa.int64()),
                "room": pa.array([capacity - fill[n] for n in row["packing"]], pa.int32())})


def packed(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Where each piece lies: `id`, `sequence_id` and `offset`, gapless from 0 in every sequence.

    `pieces` has a unique long `id` and an int `length` from 0 to `capacity`. A block holds about `block_pieces`
    of them, by a hash of the id, so it fits a task at any size of the table. Blocks are packed in passes; a
    pass leaves only pieces of loosely filled sequences to the next, and the passes end when that no longer
    halves their number."""
    full = pieces.where(F.col("length") >= capacity).select("id", (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, left, first_block = [full], pieces.where(F.col("length") < capacity).select("id", "length"), 0
    n = left.count()
    while n:
        n_blocks = 1 + n // block_pieces
        block = (first_block + F.pmod(F.xxhash64("id", F.lit(first_block)), F.lit(n_blocks))).alias("block")
        members = F.sort_array(F.collect_list(F.struct("length", "id")), asc=False).alias("members")
        blocks = staged(left.groupBy(block).agg(members).select("block", F.col("members.length").alias("lengths"), F.col("members.id").alias("ids")))
        places = staged(blocks.join(_evolved(blocks.select("block", "lengths"), capacity), "block").mapInArrow(
            partial(_places, capacity=capacity), "id long, length int, sequence_id long, offset long, room int"))
        loose = F.col("room") > capacity * LOOSE_SHARE
        again = places.where(loose).count()
        last = n_blocks == 1 or again > n / 2
        done.append((places if last else places.where(~loose)).select("id", "sequence_id", "offset"))
        left, n, first_block = places.where(loose).select("id", "length"), 0 if last else again, first_block + n_blocks
    return reduce(DataFrame.union, done)


class _Parts(dict):
    """Token ids of the parts of words met so far; `word.` and `Word` share one."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merged = tokenizer.model.tokenize

    def __missing__(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = array("I", [t.id for t in self.merged(letters)]).tobytes()
        if len(self) < WORDS_KEPT and len(part) <= LONGEST_KEPT:
            self[part] = ids
        return ids


class _Words(dict):
    """Token ids of the words met so far, as bytes of 32-bit numbers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.parts = tokenizer, _Parts(tokenizer)

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word:
            return b""
        if word.isprintable() and max(word) < UNCOMPOSED:  # all that the library would do with such a word
            small = word.lower()
            ids = self.parts[small] if small.isalpha() else b"".join(map(self.parts.__getitem__, WORD.findall(small)))
        else:
            ids = self.encode(word)
        if len(self) < WORDS_KEPT and len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids


def _document_ids(texts: pa.Array, words: _Words) -> Iterator[np.ndarray]:
    """The token ids of each text, from those of its distinct words."""
    whole = pc.match_substring_regex(texts, BY_LIBRARY)
    split = pc.utf8_split_whitespace(pc.if_else(whole, "", texts))
    found = split.flatten().dictionary_encode()
    ids = [words[w] for w in found.dictionary.to_pylist()]
    pool = np.frombuffer(b"".join(ids), "<u4")
    sizes = np.array([len(x) // 4 for x in ids] or [0], np.int64)
    starts = np.cumsum(sizes) - sizes
    which = np.asarray(found.indices)
    ends = np.cumsum(sizes[which])
    stream = pool[np.repeat(starts[which] - ends + sizes[which], sizes[which]) + np.arange(ends[-1] if len(ends) else 0)]
    bounds = np.concatenate(([0], ends))[np.asarray(split.offsets) - split.offsets[0].as_py()]
    for i, by_library in enumerate(whole.to_pylist()):
        yield np.frombuffer(words.encode(texts[i].as_py()), "<u4") if by_library else stream[bounds[i]:bounds[i + 1]]


def _piece_batches(batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, capacity: int) -> Iterator[pa.RecordBatch]:
    words, end = _Words(tokenizer), np.array([END], "<u4")
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            of, numbers, ids = [], [], []
            for i, tokens in enumerate(_document_ids(pc.fill_null(part.column(1), ""), words)):
                tokens = np.append(tokens, end)
                for number, start in enumerate(range(0, len(tokens), capacity)):
                    of.append(i)
                    numbers.append(number)
                    ids.append(tokens[start:start + capacity].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(of, pa.int64())), pa.array(numbers, pa.int32()), pa.array(ids, pa.binary())], ["doc_id", "piece", "ids"])


def token_pieces(docs: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY) -> DataFrame:
    """The documents as token ids (little-endian unsigned 32-bit numbers), each ended by token 0: `doc_id`, `piece`, `ids`.

    Only a document of more than `capacity` tokens has several pieces. A null text counts as empty and is one token
    long; null doc_ids and repeated rows pass through. `tokenizer` has to lower-case and to split at white space."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_piece_batches, tokenizer=tokenizer, capacity=capacity), f"doc_id {kind}, piece int, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens. The vocabulary file defaults to
    word_bpe_49k.json in $TOKENIZER_DIR."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), Tokenizer.from_file(path))
    pieces = staged(pieces.select(
        F.monotonically_increasing_id().alias("id"), "doc_id", "piece", (F.col("piece") * F.lit(CAPACITY).cast("long")).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")))
    places = packed(pieces.select("id", F.col("length").cast("int").alias("length")))
    return pieces.join(places, "id").drop("id")
