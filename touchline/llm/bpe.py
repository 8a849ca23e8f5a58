"""BPE encoding and decoding with a lexicon automaton.

The most frequent words of the corpus, with their token ids, are compiled into a minimal acyclic
transducer: an automaton in which words share both beginnings and endings, and whose transitions
add up to a word's number, under which its ids are stored. Workers map its file into memory and
look words up there; all other words are merged by the rules of the vocabulary, with equal results.

Vocabularies are JSON files of the `tokenizers` library that lower-case, drop white space and mark
word ends."""

from __future__ import annotations

import json
import mmap
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.staging import staged
from touchline.session import new_run_dir

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to the pattern above
ROWS_AT_ONCE = 512
PIECES_KEPT, PIECE_LETTERS = 1 << 18, 64  # together they bound the memory of a worker
SHORT_WORD = 24
LEXICON_LETTERS = 64
BYTES = [bytes((b,)) for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and special tokens of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}

    def merge(self, word: str) -> list[int]:
        """Ids of a word: the neighbours with the lowest rank merge first, from left to right."""
        letters = self.letters
        parts: list[str | None] = [letters[b] for b in word.encode()]
        if not parts:
            return []
        parts[-1] += self.suffix
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        none, rank = len(self.ranks), self.ranks.get
        pairs = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank((parts[i - 1], parts[i]), none)
            if i < len(pairs):
                pairs[i] = rank((parts[i], parts[i + 1]), none)
        return [self.ids[p] for p in parts]

    def _merge_long(self, parts: list[str | None]) -> list[int]:
        """The same with a heap, for words without a useful bound on their length."""
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [(self.ranks[pair], i, *pair) for i in range(n - 1) if (pair := (parts[i], parts[i + 1])) in self.ranks]
        heapify(waiting)
        while waiting:
            _, i, left, right = heappop(waiting)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (pair := (parts[a], parts[b])) in self.ranks:
                    heappush(waiting, (self.ranks[pair], a, *pair))
        return [self.ids[p] for p in parts if p is not None]


def compile_lexicon(words: Iterable[str], vocabulary: Vocabulary) -> bytes:
    """The transducer of the given words as one block of 32-bit numbers, to be read by `Lexicon`."""
    entries = sorted({w.encode() for w in words if w})
    root: list = [False, {}]  # whether a word ends here, transitions
    known: dict[tuple, list] = {}
    path: list[tuple[list, int]] = []
    last = b""

    def close(keep: int) -> None:
        while len(path) > keep:
            parent, byte = path.pop()
            child = parent[1][byte]
            parent[1][byte] = known.setdefault((child[0], *((b, id(t)) for b, t in child[1].items())), child)

    for word in entries:
        shared = len(os.path.commonprefix((last, word)))
        close(shared)
        state = path[-1][0][1][path[-1][1]] if path else root
        for byte in word[shared:]:
            state[1][byte] = new = [False, {}]
            path.append((state, byte))
            state = new
        state[0] = True
        last = word
    close(0)

    order, numbers, counts = [root], {id(root): 0}, {}
    for state in order:
        for child in state[1].values():
            if id(child) not in numbers:
                numbers[id(child)] = len(order)
                order.append(child)

    def words_from(state: list) -> int:
        if id(state) not in counts:
            counts[id(state)] = state[0] + sum(words_from(t) for t in state[1].values())
        return counts[id(state)]

    first, labels, targets, skips, final = [0], [], [], [], []
    for state in order:
        skip = int(state[0])
        for byte in sorted(state[1]):
            labels.append(byte)
            targets.append(numbers[id(state[1][byte])])
            skips.append(skip)
            skip += words_from(state[1][byte])
        first.append(len(labels))
        final.append(int(state[0]))
    ids = [vocabulary.merge(w.decode()) for w in entries]
    starts = np.cumsum([0, *map(len, ids)])
    blocks = [first, final, targets, skips, starts, [i for word in ids for i in word]]
    label_bytes = bytes(labels) + bytes(-len(labels) % 4)
    head = np.array([*map(len, blocks), len(labels)], "<u4")
    return head.tobytes() + b"".join(np.array(b, "<u4").tobytes() for b in blocks) + label_bytes


class Lexicon:
    """A transducer read in place from a buffer, such as a memory-mapped file."""

    def __init__(self, buffer: mmap.mmap | bytes):
        self.buffer, numbers = buffer, memoryview(buffer)
        sizes = numbers[:28].cast("I").tolist()
        at, views = 28, []
        for n in sizes[:6]:
            views.append(numbers[at:at + 4 * n].cast("I"))
            at += 4 * n
        self.first, self.final, self.targets, self.skips, self.starts, self.ids = views
        self.labels = at

    def get(self, word: str) -> bytes | None:
        """The word's ids as little-endian 32-bit numbers, or None if the lexicon lacks it."""
        state = number = 0
        find, first, labels = self.buffer.find, self.first, self.labels
        for byte in word.encode():
            edge = find(BYTES[byte], labels + first[state], labels + first[state + 1])
            if edge < 0:
                return None
            edge -= labels
            number += self.skips[edge]
            state = self.targets[edge]
        return self.ids[self.starts[number]:self.starts[number + 1]].tobytes() if self.final[state] else None


def normalize(text: str) -> str:
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, lexicon_name: str) -> Iterator[pa.RecordBatch]:
    with open(SparkFiles.get(lexicon_name), "rb") as file:
        lexicon = Lexicon(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    class Pieces(dict):
        """Ids of text pieces met so far."""

        def __missing__(self, piece: str) -> bytes:
            ids = b"".join(lexicon.get(word) or np.array(vocabulary.merge(word), "<u4").tobytes() for word in WORD.findall(piece))
            if len(self) < PIECES_KEPT and len(piece) <= PIECE_LETTERS:  # frequent pieces come early; clearing would only lose them
                self[piece] = ids
            return ids

    pieces = Pieces()
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def encode_plain(text: str) -> bytes:
        text = normalize(text)
        split = WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()
        return b"".join(map(pieces.__getitem__, split))

    def encode(text: str) -> bytes:
        if special is None or not any(t in text for t in vocabulary.special):
            return encode_plain(text)
        return b"".join(vocabulary.special[x].to_bytes(4, "little") if x in vocabulary.special else encode_plain(x)
                        for x in special.split(text))

    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            ids = [encode(t.as_py() or "") for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], names: dict[int, str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            texts = [" ".join(map(names.__getitem__, np.frombuffer(x.as_py(), "<u4").tolist())) for x in part.column(1)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])


def frequent_words(docs: DataFrame, n: int) -> list[str]:
    """The most frequent words of up to `LEXICON_LETTERS` letters in all texts, at most `n`.

    A histogram of the counts tells from which count on there are no more than `n` words, so that
    only those leave the executors."""
    words = docs.select(F.explode(F.split(F.lower("text"), " ")).alias("word")).groupBy("word").count()
    counted = staged(words.where(F.col("count") > 1).where(F.col("word").rlike(rf"^\p{{L}}{{1,{LEXICON_LETTERS}}}$")))
    level = F.floor(F.log2("count") * 16)
    least, kept = None, 0
    for r in counted.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        kept += r["words"]
        if kept > n:
            break
        least = r["level"]
    return [] if least is None else [r["word"] for r in counted.where(level >= least).select("word").collect()]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = 131072) -> DataFrame:
    """One row per input row: `doc_id` and `ids`, the token ids as little-endian unsigned 32-bit numbers.

    Special tokens written out in a text become their ids, as in the `tokenizers` library; none is
    added. Null texts count as empty and have no tokens; null doc_ids and repeated rows pass through.
    `lexicon_words` bounds the automaton, and so what the driver collects; it has no part in the result."""
    spark = docs.sparkSession
    lexicon = compile_lexicon((normalize(w) for w in frequent_words(docs, lexicon_words)), vocabulary)
    folder = new_run_dir(spark, "lexicon")
    name = f"{folder.rsplit('/', 1)[1]}.lexicon"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(lexicon)
    out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, vocabulary=vocabulary, lexicon_name=name), f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds `decoded`, the tokens of `ids` with spaces between, to the columns `doc_id` and `ids`."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode_batches, names=vocabulary.names), f"doc_id {kind}, ids binary, decoded string")


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token digests of all documents. The vocabulary file defaults to word_bpe_49k.json in $TOKENIZER_DIR."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), Vocabulary(path))
