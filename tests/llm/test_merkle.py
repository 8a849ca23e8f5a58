"""The Merkle manifest against a plain recursive tree on small made-up rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from touchline.llm import merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, at int, digest string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])])


def plain_tree(nodes):
    """The root and, for each node, its siblings level by level as (left, right)."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            first = at // 8 * 8
            paths[i].append((nodes[first:at], nodes[at + 1:first + 8]))
            where[i] = at // 8
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        mine = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[lang] = mine, *plain_tree([leaf_of(r) for r in mine])
    root, upper = plain_tree([trees[lang][1] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        mine, subroot, paths = trees[lang]
        for r, path in zip(mine, paths):
            path = path + above
            changed = r[1] is not None and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0
            node = leaf_of((r[0], "".join(c.lower() if c < "\x80" else c for c in r[1]), *r[2:])) if changed else leaf_of(r)
            for left, right in path:
                node = h(*left, node, *right)
            out.append((r[0], leaf_of(r), subroot, root, h(*(d for left, right in path for d in left + right)), node, node == root))
    return out


def order(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("chunk_levels", [1, 4])
def test_manifest_matches_plain_tree(spark, monkeypatch, chunk_levels):
    monkeypatch.setattr(merkle, "CHUNK_LEVELS", chunk_levels)
    monkeypatch.setattr(merkle, "CHUNK", 8 ** chunk_levels)
    langs = ["en"] * 6 + ["", None, "é"]
    rows = [(i * 3, f"Text {i} É", langs[i % 9], "s", i, "x", 1, "y") for i in range(700)]
    rows += [(None, None, None, None, None, None, None, None), (5000, "ABC", "lone", "", 0, "x", 1, "y"), (5001, "", "en", None, 7, "x", 1, "y")]
    rows += [(6000, "Twice", "twice", "s", 1, "x", 1, "y")] * 20
    got = merkle.checked_manifest(spark.createDataFrame(rows, DOCS).repartition(5))
    assert order(map(tuple, got.collect())) == order(expected(rows))


def test_one_leaf_and_no_leaf(spark):
    one = [(3, "Only", "en", "s", 4, None, None, None)]
    assert [tuple(r) for r in merkle.checked_manifest(spark.createDataFrame(one, DOCS)).collect()] == expected(one)
    assert merkle.checked_manifest(spark.createDataFrame([], DOCS)).count() == 0
