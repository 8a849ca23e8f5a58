"""SHA-256 digests of files of any size, computed where the files are read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import new_run_dir

BYTE_ORDER_MARK = b"\xef\xbb\xbf"  # the line reader leaves it out at the start of a file
COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst)$"  # the line reader would unpack these
UNLIMITED = str(1 << 60)


@contextmanager
def whole_files(spark: SparkSession) -> Iterator[None]:
    """While this holds, a file is never split, and each has a task of its own."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, UNLIMITED)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class StreamDigest:
    """Digest of a file from its lines. In the end, the file's size tells whether it ends in a line feed and
    whether it began with a byte order mark."""

    def __init__(self, path: str, size: int):
        self.path, self.size, self.read, self.begun = path, size, 0, False
        self.plain, self.marked = sha256(), sha256(BYTE_ORDER_MARK)

    def feed(self, lines: list[bytes]) -> None:
        text = b"\n".join([b"", *lines] if self.begun else lines)
        self.begun = True
        self.read += len(text)
        self.plain.update(text)
        self.marked.update(text)

    def row(self) -> pa.RecordBatch:
        marks, feeds = divmod(self.size - self.read, len(BYTE_ORDER_MARK))
        found = self.marked if marks else self.plain
        found.update(b"\n" * feeds)
        known = marks in (0, 1) and feeds in (0, 1)
        return pa.RecordBatch.from_arrays([pa.array([self.path]), pa.array([found.hexdigest() if known else None], pa.string())], ["path", "sha256"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines come file by file, each file's in order."""
    current = None
    for batch in batches:
        paths = batch.column(0)
        cuts = [0, *(i for i in range(1, len(paths)) if paths[i] != paths[i - 1])] if paths[0] != paths[-1] else [0]
        for start, end in zip(cuts, [*cuts[1:], len(paths)]):
            if current is None or current.path != paths[start].as_py():
                if current is not None:
                    yield current.row()
                current = StreamDigest(paths[start].as_py(), batch.column(1)[start].as_py())
            current.feed(batch.column(2).slice(start, end - start).to_pylist())
    if current is not None:
        yield current.row()


def file_digests(spark: SparkSession, paths: list[str]) -> DataFrame:
    """`path`, `sha256` and `length` of files, given as paths, folders or glob patterns. Spark leaves out empty files.

    A task reads its file as a stream, line by line, and feeds the digest as it goes, so no value holds a whole
    file and size sets no limit. Only compressed files, which the line reader would unpack, are read
    as one value each (2 GB at most)."""
    address = F.col("_metadata.file_path")
    listed = spark.read.format("binaryFile").load(paths)
    packed = listed.where(F.col("path").rlike(COMPRESSED)).select("path", F.sha2("content", 256).alias("sha256"), "length")
    plain = listed.where(~F.col("path").rlike(COMPRESSED)).select(address.alias("address"), "path", "length")
    lines = spark.read.option("lineSep", "\n").text(paths).where(~address.rlike(COMPRESSED)).select(
        address.alias("path"), F.col("_metadata.file_size").alias("size"), F.col("value").cast("binary").alias("line"))
    folder = new_run_dir(spark, "file_digests")
    with whole_files(spark):  # files are dealt to tasks when the job runs
        lines.mapInArrow(_digests, "path string, sha256 string").write.parquet(folder)
    found = spark.read.parquet(folder).toDF("of", "found")
    digest = F.when(F.col("of").isNull(), F.sha2(F.lit(BYTE_ORDER_MARK), 256)).otherwise(F.col("found"))  # no line at all
    return plain.join(found, F.col("address") == F.col("of"), "left").select("path", digest.alias("sha256"), "length").union(packed)
