"""Benchmark decontamination: documents that contain test items.

Every passage of every document is a query against an inverted index of the test items, scored by
BM25. Block-max WAND retrieves all items above the threshold without scoring most of the others.
Items found this way are then compared word by word: both the question and the answer must be there."""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.staging import staged

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
SHINGLE_WORDS = 5
SIMILARITY = 0.8
SCORE = 0.7
ROUNDING = 1e-4
BLOCK_POSTINGS, RANGES = 8, 32
NO_ITEM = 1 << 32
SHORTEST_SPAN = 64
INDEX_WORDS = 8_000_000
WORDS_AT_ONCE = 1 << 14


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's last sentence is its answer; an item of one sentence is halved."""
    parts = [w for w in (words_of(s) for s in re.split(r"(?<=[.!?])\s+|\n+", text)) if w]
    if len(parts) > 1:
        return [w for p in parts[:-1] for w in p], parts[-1]
    words = parts[0] if parts else []
    return words[:len(words) // 2], words[len(words) // 2:]


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}


class ItemIndex:
    """Inverted index of test items for block-max WAND.

    A posting is an item and a term's share of the BM25 score that the item would get as a query of itself, so
    that one threshold serves short and long items. The postings of a term are ordered by item, in blocks of
    `BLOCK_POSTINGS` with the largest share of each."""

    def __init__(self, items: list[Counter[str]], found_in: dict[str, int], n_items: int, mean_words: float):
        """`found_in` counts the items with a term over all items, not only the given ones."""
        self.terms: dict[str, int] = {}
        postings: list[list[tuple[int, float]]] = []
        for item, counts in enumerate(items):
            norm = K1 * (1 - B + B * counts.total() / mean_words)
            shares = {t: n * (K1 + 1) / (n + norm) * log(1 + (n_items - found_in[t] + 0.5) / (found_in[t] + 0.5)) for t, n in counts.items()}
            total = sum(shares.values())
            for term, share in shares.items():
                at = self.terms.setdefault(term, len(postings))
                if at == len(postings):
                    postings.append([])
                postings[at].append((item, share / total))
        self.items, self.shares = (array(kind, [p[i] for term in postings for p in term]) for i, kind in enumerate("Id"))
        self.starts = array("Q", accumulate(map(len, postings), initial=0))
        blocks = [[term[i:i + BLOCK_POSTINGS] for i in range(0, len(term), BLOCK_POSTINGS)] for term in postings]
        self.block_starts = array("Q", accumulate(map(len, blocks), initial=0))
        self.block_ends = array("I", [block[-1][0] for term in blocks for block in term])
        self.block_tops = array("d", [max(share for _, share in block) for term in blocks for block in term])
        self.tops = array("d", [max(share for _, share in term) for term in postings])
        # The same maxima for a few wide ranges of items, in a table, to pass over most passages and ranges at once.
        self.ranges = [-(-i * len(items) // RANGES) for i in range(RANGES + 1)]
        self.range_tops = np.zeros((len(postings) + 1, RANGES), np.float32)  # the last row is for unknown words
        for at, term in enumerate(postings):
            for item, share in term:
                where = at, item * RANGES // len(items)
                self.range_tops[where] = max(self.range_tops[where], share)

    def promising(self, passages: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
        """Rows of term numbers and ranges of items where an item may reach `threshold`. Repeated terms are set to unknown."""
        passages.sort(axis=1)
        passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = len(self.terms)
        rows, ranges = np.nonzero(self.range_tops[passages].sum(axis=1) >= threshold - ROUNDING)
        return zip(rows.tolist(), ranges.tolist())

    def search(self, terms: list[int], threshold: float, first: int = 0, end: int = NO_ITEM) -> list[tuple[int, float]]:
        """All items from `first` to before `end` whose score for the given distinct terms reaches `threshold`, with that score.

        One cursor moves through the postings of each term. The cursors are kept in the order of their items; the
        first whose maxima add up to the threshold stands at the next item that can reach it. If the maxima of the
        blocks there cannot, the cursors move behind those blocks without a look at their postings."""
        items, shares, block_ends, block_tops = self.items, self.shares, self.block_ends, self.block_tops
        cursors = []
        for t in terms:
            at, stop = self.starts[t], self.starts[t + 1]
            if first:
                at = bisect_left(items, first, at, stop)
            if at < stop and items[at] < end:
                block = self.block_starts[t] + (at - self.starts[t]) // BLOCK_POSTINGS
                cursors.append([items[at], at, stop, self.tops[t], block, self.block_starts[t + 1]])
        found, least = [], threshold - ROUNDING
        while True:
            cursors.sort()
            bound, last = 0.0, -1
            for last, cursor in enumerate(cursors):
                bound += cursor[3]
                if bound >= least:
                    break
            if bound < least:
                return found
            item = cursors[last][0]
            while last + 1 < len(cursors) and cursors[last + 1][0] == item:
                last += 1
            bound, behind = 0.0, cursors[last + 1][0] if last + 1 < len(cursors) else NO_ITEM
            for cursor in cursors[:last + 1]:
                while cursor[4] < cursor[5] and block_ends[cursor[4]] < item:
                    cursor[4] += 1
                if cursor[4] < cursor[5]:
                    bound += block_tops[cursor[4]]
                    behind = min(behind, block_ends[cursor[4]] + 1)
            if bound < least:
                goal = behind
            elif cursors[0][0] == item:
                score = sum(shares[cursor[1]] for cursor in cursors[:last + 1])
                if score >= threshold:
                    found.append((item, score))
                goal = item + 1
            else:
                goal = item
            for cursor in cursors[:last + 1]:
                if cursor[0] < goal:
                    cursor[1] = bisect_left(items, goal, cursor[1], cursor[2])
                    cursor[0] = items[cursor[1]] if cursor[1] < cursor[2] else NO_ITEM
            cursors = [cursor for cursor in cursors if cursor[0] < end]


class Items:
    """Test items of similar length with their index. Passages are twice as long as the longest of them and overlap
    by half, so that each item lies whole in one of them."""

    def __init__(self, items: list[tuple[int, str]], span: int, found_in: dict[str, int], n_items: int, mean_words: float):
        self.ids, self.parts, self.span = [i for i, _ in items], [question_and_answer(text) for _, text in items], span
        self.index = ItemIndex([Counter(question + answer) for question, answer in self.parts], found_in, n_items, mean_words)

    def matches(self, words: list[str]) -> dict[int, tuple[float, float, float, float]]:
        """By item, its score and its shares of shingles, question and answer in the best passage."""
        unknown, number, span = len(self.index.terms), self.index.terms.get, self.span
        n = max(1, -(-len(words) // span) - 1)
        ids = np.full((n + 1) * span, unknown, np.int32)
        ids[:len(words)] = [number(w, unknown) for w in words]
        passages = np.lib.stride_tricks.sliding_window_view(ids, 2 * span)[::span]
        best: dict[int, tuple[float, float, float, float]] = {}
        step = max(1, WORDS_AT_ONCE // span)
        for first in range(0, n, step):
            some = passages[first:first + step].copy()
            for at, part in self.index.promising(some, SCORE):
                found = self.index.search([t for t in some[at].tolist() if t != unknown], SCORE, *self.index.ranges[part:part + 2])
                passage = words[(first + at) * span:(first + at + 2) * span] if found else []
                for item, score in found:
                    question, answer = self.parts[item]
                    own, there = shingles(question + answer), Counter(passage)
                    shared = len(own & shingles(passage)) / len(own)
                    overlap = [sum((Counter(p) & there).values()) / len(p) for p in (question, answer)]
                    if shared >= SIMILARITY and min(overlap) >= SIMILARITY:
                        best[item] = max(best.get(item, (0.0,)), (score, shared, *overlap))
        return {self.ids[item]: match for item, match in best.items()}


class ShortItems:
    """Items of fewer words than a shingle: they are found only word for word."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids: dict[tuple[str, ...], list[int]] = defaultdict(list)
        for item, text in items:
            self.ids[tuple(words_of(text))].append(item)
        self.starts = {words[0] for words in self.ids}
        self.lengths = sorted({len(words) for words in self.ids})

    def matches(self, words: list[str]) -> dict[int, tuple[float, float, float, float]]:
        if self.starts.isdisjoint(words):
            return {}
        there = {tuple(words[i:i + n]) for i, word in enumerate(words) if word in self.starts for n in self.lengths}
        return {item: (1.0, 1.0, 1.0, 1.0) for found in there & self.ids.keys() for item in self.ids[found]}


def grouped(items: list[tuple[int, str]], found_in: dict[str, int], n_items: int, mean_words: float) -> list[Items | ShortItems]:
    """Items by length: an item has over half as many words as its group allows, so one long item costs the others nothing."""
    spans: dict[int, list[tuple[int, str]]] = defaultdict(list)
    for item in items:
        n = len(words_of(item[1]))
        if n:
            spans[0 if n < SHINGLE_WORDS else max(SHORTEST_SPAN, 1 << (n - 1).bit_length())].append(item)
    return [Items(some, span, found_in, n_items, mean_words) if span else ShortItems(some) for span, some in sorted(spans.items())]


def _match_batches(batches: Iterator[pa.RecordBatch], groups: list[Items | ShortItems]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, text in enumerate(batch.column(1)):
            words = words_of(text.as_py())
            rows += [(i, item, *match) for group in groups if words for item, match in group.matches(words).items()]
        columns = list(zip(*rows)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()), *(pa.array(c, pa.float64()) for c in columns[2:])],
            ["doc_id", "item_id", "score", "shingle_overlap", "question_overlap", "answer_overlap"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column(0):
            words = words_of(text.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(list({*words, ""})), pa.array([len(words) * (not w) for w in {*words, ""}], pa.int64())], ["term", "n"])


def contaminated(docs: DataFrame, items: DataFrame, words_at_once: int = INDEX_WORDS) -> DataFrame:
    """One row per document and test item it contains: `doc_id`, `item_id`, the best passage's BM25 `score`
    as a share of the item's own score, and the shares of the item's 5-word shingles, question words and
    answer words found in that passage.

    `items` has `item_id` and `text`. All items are searched for and every passage of every document is a query.
    Items of one to four words have no shingle and are found where they stand word for word. One scan of
    the documents serves all items of up to `words_at_once` words together, which bounds the index that the
    driver builds and each worker holds (some 20 bytes a word); more items take more scans. Null and empty
    texts match nothing. A null doc_id is kept, repeated rows give repeated matches, and an item that is
    listed twice is found once."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    counts = items.select("text").mapInArrow(_count_words, "term string, n long").groupBy("term").agg(
        F.count("*").alias("items"), F.sum("n").alias("words"))
    total = counts.where("term = ''").first()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, score double, shingle_overlap double, question_overlap double, answer_overlap double"
    if total is None or not total["words"]:
        return docs.sparkSession.createDataFrame([], schema)
    n_blocks = -(-total["words"] // words_at_once)
    found = []
    for block in range(n_blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        terms = mine.select("text").mapInArrow(_count_words, "term string, n long").select("term").distinct()
        groups = grouped([(r["item_id"], r["text"]) for r in mine.collect()], {r["term"]: r["items"] for r in counts.join(terms, "term").collect()},
                         total["items"], total["words"] / total["items"])
        matches = docs.select("doc_id", "text").mapInArrow(partial(_match_batches, groups=groups), schema)
        found.append(matches if n_blocks == 1 else staged(matches))
    return reduce(DataFrame.union, found)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that contain benchmark items, one row per document and item."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
