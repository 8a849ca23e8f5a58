"""The warehouse on a shared filesystem: staging, run-scoped core versions, a commit log
and append-only audit tables, all plain Parquet.

Layout under ``root``::

    stg/<name>/v=<time>/                staging tables; each run adds a newer version
    core/<table>/run=<run_id>/          one version of a core table written by one run
                                        (partitioned tables carry a ``_part`` partition,
                                        the season for league tables)
    _commits/<seq>.json                 the visible version of every table and season; the newest counts
    audit/<name>/                       append-only audit tables

Publishing is write-audit-publish: a run writes its versions first, checks them, and
only then adds *one* commit file that names the visible version of every table and season.
Readers open only the newest commit file, however many there are, so two tables switch
together and a failed run leaves the old data visible.  Parquet has no multi-table
transaction; one writer per warehouse is assumed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_COL = "_part"
ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class CommitEntry:
    """One committed table version: which run wrote it, for which table and season."""
    seq: int
    run_id: str
    table_fqn: str
    season: int | None
    whole_table: bool
    path: str
    schema_json: str
    committed_at: str


@dataclass(frozen=True)
class TableVersion:
    """A committed version with the time it was published and, if another took its place, the time of that."""
    entry: CommitEntry
    published_at: datetime
    replaced_at: datetime | None = None


def visible_entries(entries: Iterable[CommitEntry]) -> list[CommitEntry]:
    """The entries that no later one replaces: a season replaces that season, a whole table all of it."""
    tables: dict[str, dict[int | None, CommitEntry]] = {}
    for entry in sorted(entries, key=lambda e: e.seq):
        if entry.whole_table:
            tables[entry.table_fqn] = {}
        tables.setdefault(entry.table_fqn, {})[entry.season] = entry
    return [entry for seasons in tables.values() for entry in seasons.values()]


class Warehouse:
    """Staging, versioned core tables and audit tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commit_cache: list | None = None
        self.written: set[str] = set()  # version folders of this handle, the only ones it may remove
        self.file_digests: dict[str, tuple[list[str], DataFrame]] = {}  # by dataset: input files and their digests

    # ------------------------------------------------------------------ paths
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        return p.getFileSystem(conf), jvm

    def exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    def ensure_areas(self) -> None:
        """Create the staging, core, commit and audit areas when absent."""
        fs, jvm = self._fs()
        for area in ("stg", "core", "_commits", "audit"):
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(self.path(area)))

    # ------------------------------------------------------------------ staging
    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Replace staging table ``name`` with ``df`` and return it read back, which cuts
        the lineage of the raw read for everything downstream.

        Each staging write goes to a new version folder named by time; the newest folder
        is the staging table, so replacing never deletes files and a reader never sees a
        half-written table."""
        return self.stage_counted(name, df)[0]

    def stage_counted(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Stage ``df`` and return it with its row count, observed during the write itself
        (no second pass over the input)."""
        from pyspark.sql import Observation

        target = self.path("stg", name, f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        seen = Observation(f"stage_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target), int(seen.get["rows"])

    def read_stage(self, name: str) -> DataFrame | None:
        """The newest staging version of ``name`` (None if never staged)."""
        fs, jvm = self._fs()
        base = jvm.org.apache.hadoop.fs.Path(self.path("stg", name))
        if not fs.exists(base):
            return None
        versions = sorted(st.getPath().getName() for st in fs.listStatus(base)
                          if st.isDirectory() and st.getPath().getName().startswith("v="))
        return self.spark.read.parquet(self.path("stg", name, versions[-1])) if versions else None

    # ------------------------------------------------------------------ versions and commits
    def version_path(self, table_fqn: str, run_id: str) -> str:
        return self.path("core", table_fqn, f"run={run_id}")

    def write_version(self, table_fqn: str, df: DataFrame, run_id: str, by_season: bool,
                      part_col: str = "season", order: Sequence[str] = (), in_ranges: bool = False) -> str:
        """Write one run's version of a core table (not yet visible).  A partitioned
        version is laid out by ``part_col`` (the season for league tables), so that later
        commits can replace single partitions of it.

        With ``order`` the rows of a partition are sorted by these columns, over its files as well as in them,
        in row groups of `ROW_GROUP_BYTES` with a bloom filter on the first column: a reader that asks for one
        value of it opens few row groups.  ``in_ranges`` says that each partition of ``df`` already holds a range of them."""
        target = self.version_path(table_fqn, run_id)
        self.written.add(target)
        w = df.withColumn(PART_COL, F.col(part_col).cast("int")) if by_season else df
        if order:
            layout = [PART_COL, *order] if by_season else list(order)
            w = (w if in_ranges else w.repartitionByRange(*layout)).sortWithinPartitions(*layout)
        elif by_season:
            # rebalancing gathers a partition's rows into few files, and splits a large one over several tasks
            w = w.hint("rebalance", PART_COL)
        writer = w.write
        if order:
            writer = writer.option("parquet.block.size", ROW_GROUP_BYTES).option(f"parquet.bloom.filter.enabled#{order[0]}", "true")
        if by_season:
            writer = writer.partitionBy(PART_COL)
        writer.parquet(target)
        return target

    def write_versions(self, table_fqn: str, df: DataFrame, run_id: str, version_col: str) -> dict[str, str]:
        """Write several season-partitioned versions in one job, told apart by the text in ``version_col``.  Returns their paths.

        Rows are written from where they lie, as versions repeat most of them: cluster them by season or by
        something within it, or every task adds a file to every version."""
        target = self.version_path(table_fqn, run_id)
        df.withColumn(PART_COL, F.col("season").cast("int")).write.partitionBy(
            version_col, PART_COL).parquet(target)
        fs, jvm = self._fs()
        folders = [st.getPath() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(target)) if st.isDirectory()]
        paths = {f.getName().split("=", 1)[1]: f"{target}/{f.getName()}" for f in folders}
        self.written.update(paths.values())
        return paths

    def read_version(self, path: str, schema: T.StructType, by_season: bool) -> DataFrame:
        """One written (not necessarily committed) version, read with its declared schema so
        that an empty version reads as an empty table."""
        full = T.StructType(list(schema.fields))
        if by_season:
            full = full.add(PART_COL, T.IntegerType())
        df = self.spark.read.schema(full).parquet(path)
        return df.drop(PART_COL) if by_season else df

    def commit(self, run_id: str, entries: Iterable[tuple], at: datetime | None = None) -> None:
        """``at`` is the time of publication in UTC, by default now."""
        self._commit_entries(run_id, list(entries), at)

    def _commit_entries(self, run_id: str, entries: list[tuple], at: datetime | None = None) -> None:
        """Make versions visible together: one commit file for all (table, season) entries.

        An entry is (table_fqn, season or None for the whole table, version path, schema,
        partitioned by season[, run id of that entry]).  A season entry replaces exactly
        that season.  The commit file is a few lines of JSON written under a temporary
        name and renamed into the log, so it appears whole or not at all."""
        seq = time.time_ns()
        now = f"{at:%Y-%m-%d %H:%M:%S}" if at else time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
        added = []
        for entry in entries:
            table_fqn, season, path, schema, by_season = entry[:5]
            entry_run = entry[5] if len(entry) > 5 else run_id
            added.append(CommitEntry(seq, entry_run, table_fqn, season, season is None, path,
                                     json.dumps({"schema": schema.json(), "by_season": by_season}), now))
        current = visible_entries(self.commits(refresh=True) + added)
        lines = [json.dumps(asdict(entry)) for entry in current]
        fs, jvm = self._fs()
        name = f"{seq:020d}-{uuid.uuid4().hex[:8]}.json"
        tmp = jvm.org.apache.hadoop.fs.Path(self.path("_commits", f".{name}.tmp"))
        out = fs.create(tmp, False)
        out.write(bytearray("\n".join(lines) + "\n", "utf-8"))
        out.close()
        if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(self.path("_commits", name))):
            raise OSError(f"could not publish commit {name}")
        self._commit_cache = current

    def commits(self, refresh: bool = False) -> list:
        """The visible version of every table and season, read once per handle and again when
        ``refresh`` is asked for."""
        if self._commit_cache is None or refresh:
            fs, jvm = self._fs()
            base = jvm.org.apache.hadoop.fs.Path(self.path("_commits"))
            entries = []
            if fs.exists(base):
                names = [st.getPath().getName() for st in fs.listStatus(base)]
                newest = max((n for n in names if n.endswith(".json") and not n.startswith(".")), default=None)
                if newest:
                    stream = fs.open(jvm.org.apache.hadoop.fs.Path(base, newest))
                    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                    line = reader.readLine()
                    while line is not None:
                        if line.strip():
                            entries.append(CommitEntry(**json.loads(line)))
                        line = reader.readLine()
                    reader.close()
            self._commit_cache = entries
        return self._commit_cache

    def seasons_with(self, table_fqn: str, summary_fqn: str) -> set[int]:
        """Seasons whose visible rows of a table were published in one commit with those of its summary table.  For
        other seasons the summary is missing or describes older rows."""
        seq = {fqn: {e.season: e.seq for e in self.commits() if e.table_fqn == fqn} for fqn in (table_fqn, summary_fqn)}
        return {season for season, at in seq[table_fqn].items() if season is not None and seq[summary_fqn].get(season) == at}

    def versions(self, table_fqn: str) -> list[TableVersion]:
        """Every version of a table that was ever committed, season by season in the order of publication.  The log has one
        entry for each, so it is small beside the tables."""
        log = self.spark.read.schema("seq bigint, run_id string, table_fqn string, season int, whole_table boolean, path string, "
                                     "schema_json string, committed_at string").json(self.path("_commits"))
        entries = sorted((CommitEntry(**row.asDict()) for row in log.filter(F.col("table_fqn") == table_fqn).distinct().collect()),
                         key=lambda e: (e.season is not None, e.season or 0, e.seq))
        whole = sorted((e for e in entries if e.whole_table), key=lambda e: e.seq)
        out = []
        for entry, following in zip(entries, [*entries[1:], None]):
            later = [e for e in whole if e.seq > entry.seq][:1]
            if following is not None and following.season == entry.season and not entry.whole_table:
                later.append(following)
            replaced = min(later, key=lambda e: e.seq, default=None)
            out.append(TableVersion(entry, datetime.fromisoformat(entry.committed_at),
                                    replaced and datetime.fromisoformat(replaced.committed_at)))
        return out

    def version_folder(self, entry: CommitEntry) -> str:
        """Where the data files of a committed version lie."""
        return entry.path if entry.season is None else f"{entry.path}/{PART_COL}={entry.season}"

    def remove_version(self, entry: CommitEntry) -> bool:
        """Remove the data files of a replaced version.  Visible versions stay, and so do those that other runs wrote."""
        folder = self.version_folder(entry)
        visible = {self.version_folder(e) for e in self.commits(refresh=True)}
        if entry.path not in self.written or any(v == folder or v.startswith(f"{folder}/") for v in visible):
            return False
        fs, jvm = self._fs()
        fs.delete(jvm.org.apache.hadoop.fs.Path(folder), True)
        return True

    def read_entry(self, entry: CommitEntry) -> DataFrame:
        """The rows of one committed version, visible or not."""
        schema = T.StructType.fromJson(json.loads(json.loads(entry.schema_json)["schema"]))
        return self.spark.read.schema(schema).parquet(self.version_folder(entry))

    def read(self, table_fqn: str, only_seasons: list[int] | None = None,
             season_of_folder: bool = False) -> DataFrame | None:
        """The visible rows of a core table: its newest whole-table version with every
        season overridden by a newer season commit swapped for that commit's rows.

        ``only_seasons`` restricts the read to those seasons through the season partition
        folders (partition pruning), so a season load never lists or scans other seasons.

        With ``season_of_folder`` the season is taken from the folder and not from the files, where a version has folders
        by season: rows are then counted per season from Parquet footers, without reading a column."""
        entries = sorted((c for c in self.commits() if c.table_fqn == table_fqn), key=lambda c: c.seq)
        if not entries:
            return None
        base = None
        seasons: dict[int, object] = {}
        for c in entries:
            if c.whole_table:
                base, seasons = c, {}
            else:
                seasons[c.season] = c
        if only_seasons is not None:
            wanted = set(only_seasons)
            seasons = {k: v for k, v in seasons.items() if k in wanted}
        parts = []

        def without_part(df):
            return (df.withColumn("season", F.col(PART_COL)) if season_of_folder else df).drop(PART_COL)

        def load(c):
            meta = json.loads(c.schema_json)
            schema = T.StructType.fromJson(json.loads(meta["schema"]))
            if meta["by_season"]:
                schema = schema.add(PART_COL, T.IntegerType())
            return self.spark.read.schema(schema).parquet(c.path), meta["by_season"]

        if base is not None:
            df, by_season = load(base)
            if seasons and by_season:
                df = df.filter(F.col(PART_COL).isNull() | ~F.col(PART_COL).isin(list(seasons)))
            if only_seasons is not None:
                df = df.filter((F.col(PART_COL) if by_season else F.col("season")).isin(list(only_seasons)))
            parts.append(without_part(df) if by_season else df)
        by_path: dict[str, list] = {}
        for season, c in seasons.items():
            by_path.setdefault(c.path, []).append((season, c))
        for entries_of_version in by_path.values():
            # one scan per written version, pruned to the partitions it is current for
            c = entries_of_version[0][1]
            df, by_season = load(c)
            wanted_parts = [season for season, _ in entries_of_version]
            parts.append(without_part(df.filter(F.col(PART_COL).isin(wanted_parts))) if by_season else df)
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    # ------------------------------------------------------------------ audit
    def append_audit(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path("audit", name))

    def read_audit(self, name: str, schema: str | T.StructType | None = None) -> DataFrame | None:
        target = self.path("audit", name)
        if not self.exists(target):
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(target)


def new_run_id() -> str:
    return str(uuid.uuid4())
