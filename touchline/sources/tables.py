"""Reading the input tables of the league queries.

Every raw table is one Parquet dataset named after the table inside a folder that the
caller passes in.  In place of the folder a caller can pass the tables themselves, such as
those a load has published (``touchline.plans.published``).  Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan of whatever the calling job selects.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# The raw inputs a football-league warehouse receives, in catalog order.
WAREHOUSE_TABLES = (
    "plays",
    "schedule_snapshots",
    "team_seasons",
    "player_weeks",
    "players",
    "rosters",
    "ingest_runs",
    "source_files",
    "table_stats",
    "project_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one raw table."""
    return spark.read.parquet(table_path(tables_dir, name))


class RawTables:
    """Attribute access to the tables of one folder or mapping: ``RawTables(spark, d).plays``."""

    def __init__(self, spark: SparkSession, tables_dir: str | Mapping[str, DataFrame]):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def has(self, name: str) -> bool:
        return name in (WAREHOUSE_TABLES if isinstance(self.tables_dir, str) else self.tables_dir)

    def table(self, name: str) -> DataFrame:
        if isinstance(self.tables_dir, str):
            return read_table(self.spark, self.tables_dir, name)
        return self.tables_dir[name]
