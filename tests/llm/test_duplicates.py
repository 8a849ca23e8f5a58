"""Exact and near duplicates, boilerplate lines and shards against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.exact_dedup import exact_duplicates
from touchline.llm.line_dedup import without_boilerplate
from touchline.llm.sharding import balanced_shards
from touchline.llm.simhash import fingerprint, near_duplicates, near_links

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or {}).get(i, "a"), len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_exact_duplicates_match_grouping_by_text(spark):
    rng = random.Random(5)
    stem = "é" * 70 + "x" * 1500
    pool = [None, "", " ", "a", "A", stem, stem + "1", stem + "2", stem[:-1] + "y", "y" + stem[1:]]
    texts = [(i, rng.choice(pool)) for i in range(200)]
    got = {r["doc_id"]: r for r in exact_duplicates(docs_of(spark, texts), first_bytes=2, growth=8).collect()}
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    assert len(got) == 200
    for text, members in groups.items():
        for i in members:
            r = got[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(members), len(members), i == max(members))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_and_missing_ids_in_exact_duplicates(spark):
    rows = exact_duplicates(docs_of(spark, [(1, "x"), (1, "x"), (None, "x"), (1, "y"), (None, None)])).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows) == Counter(
        [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (1, 1, 1, True), (None, None, 1, True)])


def plain_fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    if not words:
        return 0
    n = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t", "One", "a b c", "a b c d", "É é A a\x0bb  c d e f" * 9, "x y " * 500])
def test_fingerprint(text):
    assert fingerprint(text, 4) == plain_fingerprint(text)


def test_near_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(7)
    prints = {0}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
                at ^= 1 << bit
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    for block in (4096, 5):  # one cell for each anchor, and anchors in several blocks
        labels = {r["node"]: r["label"] for r in connected_components(near_links(frame, 4, block), "a", "b").collect()}
        todo, expected = set(signed), {}
        while todo:
            group, edge = set(), [todo.pop()]
            while edge:
                at = edge.pop()
                group.add(at)
                near = {x for x in todo if ((at ^ x) & (1 << 64) - 1).bit_count() <= 4}
                todo -= near
                edge += near
            expected |= dict.fromkeys(group, min(group)) if len(group) > 1 else {}
        assert labels == expected


def test_fingerprints_at_their_anchors_are_not_broadcast(spark):
    links = near_links(spark.range(50).withColumnRenamed("id", "print"), 4)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_documents_get_their_groups_by_sorting(spark):
    found = near_duplicates(docs_of(spark, [(1, "one text"), (2, "one text"), (3, "another")]))
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0]


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    texts = [(9, long), (4, long.replace("w77 ", "other ")), (7, None), (5, " "), (6, "alone here"), (None, long), (6, "alone here")]
    got = Counter((r["doc_id"], r["component_id"]) for r in near_duplicates(docs_of(spark, texts)).collect())
    assert got == Counter([(9, 4), (4, 4), (None, 4), (7, 5), (5, 5), (6, 6), (6, 6)])


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates(none).count() == exact_duplicates(none).count() == without_boilerplate(none).count() == 0
    assert balanced_shards(none, F.col("doc_id"), F.col("n_chars")).count() == 0


def test_boilerplate_lines_stay_once_and_rare_lines_stay(spark):
    notice, own = "All rights are reserved.", "This line is mine {}."
    texts = [(i, f"{own.format(i)}\n {notice.upper()}\nOk.") for i in range(12)] + [(90, f"seen on\nfew sites only\n{notice}"), (91, "few sites only"), (92, None), (93, "")]
    sites = {i: f"s{i}" for i, _ in texts}
    clashing = docs_of(spark, texts, sites).withColumn("extra", F.lit(1)).withColumn("line", F.lit(2))
    got = {r["doc_id"]: r for r in without_boilerplate(clashing, min_sites=10).collect()}
    assert got[0]["text"] == texts[0][1] and got[0]["n_chars"] == len(texts[0][1])
    assert all(got[i]["text"] == own.format(i) and got[i]["n_chars"] == len(got[i]["text"]) for i in range(1, 12))
    assert got[90]["text"] == "seen on\nfew sites only" and got[91]["text"] == "few sites only"
    assert got[92]["text"] is None and got[93]["text"] == "" and got[5]["extra"] == 1 and got[5]["line"] == 2
    same_site = without_boilerplate(docs_of(spark, texts), min_sites=2)
    assert {r["text"] for r in same_site.collect()} == {t for _, t in texts}


def test_short_lines_are_boilerplate_and_blank_lines_stay(spark):
    texts = [(i, f"Page {i}\n\nShare\n \t\n\u00a0\nread more\nend {i}") for i in range(4)]
    got = without_boilerplate(docs_of(spark, texts, {i: f"s{i}" for i in range(4)}), min_sites=4)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {
        i: t if i == 0 else f"Page {i}\n\n \t\n\u00a0\nend {i}" for i, t in texts}


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(3)
    rows = spark.createDataFrame([(i, rng.choice([1, 5, 9, 40, None]), "old") for i in range(6000)], "doc_id long, size long, slot string")
    got = balanced_shards(rows, F.col("doc_id"), F.col("size"), n_shards=7, tolerance=0.01, probe_bits=4).toPandas()
    assert sorted(got.doc_id) == list(range(6000)) and list(got.columns) == ["doc_id", "size", "shard", "slot"]
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 0.02 * sizes.mean() + 80
    for _, slots in got.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_groups_stay_together_and_shards_even(spark):
    rng = random.Random(6)
    texts = ["x" * rng.randint(0, 60) + str(i) for i in range(900)]
    rows = [(i, rng.choice(texts)) for i in range(5000)] + [(5000 + i, "in many copies") for i in range(150)] + [(None, None)] * 9
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = balanced_shards(frame, F.col("text"), F.octet_length("text"), n_shards=8).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(rows)
    shards = defaultdict(set)
    for r in got:
        shards[r["text"]].add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())
    groups, sizes, slots = Counter(), Counter(), defaultdict(list)
    for r in got:
        groups[r["text"]] += len(r["text"] or "")
        sizes[r["shard"]] += len(r["text"] or "")
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(groups.values())


def test_a_group_larger_than_a_shard(spark):
    rows = [(i, "hot" if i < 2000 else f"t{i}") for i in range(4000)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), F.col("text"), F.lit(1), n_shards=8).collect()
    assert len({r["shard"] for r in got if r["text"] == "hot"}) == 1
    counts = Counter(r["shard"] for r in got)
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in counts.items())


def test_an_empty_site_counts_and_outer_white_space_does_not(spark):
    texts = [(1, "own 1\nsame line"), (2, "own 2\nsame line\r"), (3, "own 3\n\u00a0Same line\t")]
    got = without_boilerplate(docs_of(spark, texts, {1: "", 2: "b", 3: None}), min_sites=2)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: texts[0][1], 2: "own 2", 3: "own 3"}
