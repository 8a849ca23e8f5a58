"""Digests of files that are read as streams, against digests of their whole content."""

from __future__ import annotations

import gzip
import hashlib
import os

from touchline.plans.loads import record_source_files, warehouse_for
from touchline.sources.digests import file_digests, whole_files

# Made-up contents around the places where a reader of lines loses bytes.
CONTENTS = {"ends in a line": b"x\ny\n", "ends within": b"x\ny", "line feed": b"\n", "two": b"\n\n", "marked": b"\xef\xbb\xbfhi\n",
            "marked only": b"\xef\xbb\xbf", "marked, no end": b"\xef\xbb\xbfhi", "returns": b"\r\n\r\nq\r", "packed.gz": gzip.compress(b"abc\n"),
            "long": os.urandom(3_000_000) + b"\n" * 30_000}


def test_digests_of_any_content(spark, tmp_path):
    for name, content in CONTENTS.items():
        (tmp_path / name).write_bytes(content)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    got = {os.path.basename(r.path): (r.sha256, r.length) for r in file_digests(spark, [str(tmp_path)]).collect()}
    assert got == {name: (hashlib.sha256(c).hexdigest(), len(c)) for name, c in CONTENTS.items()}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split


def test_a_file_is_read_by_one_task_in_pieces(spark, tmp_path):
    with open(tmp_path / "big", "wb") as file:
        file.write(b"0123456789abcdef\n" * 2_000_000)
    with whole_files(spark):
        lines = spark.read.option("lineSep", "\n").text(str(tmp_path))
        assert lines.rdd.getNumPartitions() == 1
    whole = hashlib.sha256((tmp_path / "big").read_bytes()).hexdigest()
    assert [r.sha256 for r in file_digests(spark, [str(tmp_path)]).collect()] == [whole]


def test_provenance_without_digests_reads_no_content(spark, sf_small):
    wh = warehouse_for(spark, None)
    plays = spark.read.parquet(f"{sf_small}/plays.parquet")
    record_source_files(wh, ["a", "b"], "feed", "pbp", plays, digests=False)
    rows = wh.read_audit("ingest_source_file").collect()
    assert sorted(r.run_id for r in rows) == ["a", "b"]
    assert {(r.sha256, r.size_bytes) for r in rows} == {(None, os.path.getsize(f"{sf_small}/plays.parquet"))}
