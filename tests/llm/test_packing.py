"""Packing into sequences: exact token ids, whole and gapless sequences, and close to the fewest possible."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import packing

DOCS = "doc_id long, text string, id int, length string, block int"


@pytest.fixture(scope="module")
def tokenizer():
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    made.no_truncation()
    made.no_padding()
    return made


def test_pieces_hold_the_ids_of_the_library(spark, tokenizer):
    words = ["Straße", "naïve,", "l'été", "İstanbul", "ΟΔΟΣ", "é", "́x", "日本語の文", "😀!", "don't", "x\x1cy", " ", "\xa0", "\xad", "\x7f",
             "<|endoftext|>", "<|EndOfText|>", "12,5€", "Ŋ", "a" * 90, "﻿", "Ǆ", "½", "__x__"]
    rng = random.Random(2)
    texts = [None, "", " \n", "one", *(rng.choice(["", " "]) + rng.choice([" ", "\n ", ""]).join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(400)), "word " * 5000]
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts)] + [(None, "no id", 1, "x", 2)]
    got = defaultdict(dict)
    for r in packing.token_pieces(spark.createDataFrame(rows, DOCS).repartition(3), tokenizer, 100).collect():
        got[r["doc_id"]][r["piece"]] = array("I", bytes(r["ids"])).tolist()
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [got[i][n] for n in sorted(got[i])] == [ids[a:a + 100] for a in range(0, len(ids), 100)], text


@pytest.mark.parametrize("low, high, waste", [(1, 100, 0.03), (15, 55, 0.04), (51, 99, None), (100, 100, 0), (0, 3, 0.002)])
def test_sequences_are_whole_and_few(spark, low, high, waste):
    rng = random.Random(low)
    lengths = [rng.randint(low, high) for _ in range(3000)]
    got = packing.packed(spark.createDataFrame(list(enumerate(lengths)), "id long, length int"), capacity=100, block_pieces=500).collect()
    assert sorted(r["id"] for r in got) == list(range(3000))
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], lengths[r["id"]]))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 100
    fewest = sum(x > 50 for x in lengths) if waste is None else -(-sum(lengths) // 100)
    assert fewest <= len(sequences) <= fewest * (1 + (waste or 0))


def test_crossover_and_mutation_keep_every_document_once():
    rng = random.Random(3)
    lengths = [rng.randint(20, 60) for _ in range(300)]
    one = packing.best_fit([], list(range(300)), lengths, 100)
    other = packing.mutation(one, lengths, 100, rng)
    for _ in range(50):
        one, other = packing.crossover(one, other, lengths, 100, rng), packing.mutation(other, lengths, 100, rng)
        for bins in (one, other):
            assert sorted(i for b in bins for i in b) == list(range(300))
            assert all(sum(lengths[i] for i in b) <= 100 for b in bins)


def test_evolution_improves_on_best_fit():
    rng = random.Random(5)
    lengths = [x for _ in range(40) for x in packing_of_hundred(rng)]  # sequences of three that best fit does not find again
    start = packing.best_fit([], list(range(len(lengths))), lengths, 100)
    evolved = packing.evolve([], lengths, 100, 400, rng)[0]
    assert 40 <= len(evolved) < len(start)


def packing_of_hundred(rng):
    a = rng.randint(26, 49)
    b = rng.randint(26, 74 - a) if a < 48 else 26
    return a, b, 100 - a - b


def test_packed_documents_of_an_empty_table(spark):
    assert packing.packed(spark.createDataFrame([], "id long, length int")).count() == 0
