"""Schema contracts: late-bound logical datasets over whatever physical tables exist.

A *catalog* here is a mapping from a qualified table name (``core.game``) to a lazily
read DataFrame.  Resolution only inspects schemas; row counts are taken in one Spark job
that unions one ``count`` aggregate per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Logical datasets and their candidate tables, first existing candidate wins.
DATASET_CANDIDATES = [
    ("Games", ["core.game", "core.games"]),
    ("Play-by-play", ["core.pbp", "core.play_by_play"]),
    ("Teams", ["core.team", "core.teams", "core.team_season"]),
    ("Player week stats", ["core.player_week_stats"]),
    ("Team week stats", ["core.team_week_stats"]),
    ("Rosters", ["core.rosters", "core.rosters_weekly", "core.roster"]),
    ("Players", ["core.players", "core.player"]),
]

# Logical play fields: (name, Spark type, ordered physical aliases).
PLAY_FIELDS = [
    ("game_id", "string", ["game_id"]),
    ("season", "int", ["season_year", "season"]),
    ("week", "int", ["week"]),
    ("play_id", "bigint", ["play_id", "play_index"]),
    ("quarter", "int", ["qtr", "quarter"]),
    ("posteam", "string", ["posteam", "offense_team"]),
    ("down", "int", ["down"]),
    ("ydstogo", "int", ["ydstogo"]),
    ("yardline_100", "int", ["yardline_100"]),
    ("description", "string", ["desc", "play_description", "play_desc", "description"]),
    ("epa", "double", ["epa"]),
    ("home_team", "string", ["home_team", "home_team_abbr"]),
    ("away_team", "string", ["away_team", "away_team_abbr"]),
]

# Required fields per diagnosed dataset: (label, candidates, [(field, aliases)]).
_PLAYER_NAME = ["player_name", "full_name", "display_name", "name"]
DIAGNOSED_DATASETS = [
    ("Games", ["core.game", "core.games"],
     [("game_id", ["game_id"]), ("season", ["season_year", "season"]), ("week", ["week"]),
      ("home_team", ["home_team", "home_team_abbr"]), ("away_team", ["away_team", "away_team_abbr"])]),
    ("Teams", ["core.team", "core.teams", "core.team_season"],
     [("team_code", ["team_abbr", "team", "team_code", "abbr"]),
      ("team_name", ["team_name", "name", "team_full_name"])]),
    ("Player Dimension", ["core.players", "core.player"],
     [("player_id", ["player_id"]), ("player_name", _PLAYER_NAME)]),
    ("Player Week Stats", ["core.player_week_stats"],
     [("player_id", ["player_id"]), ("player_name", _PLAYER_NAME),
      ("team_code", ["recent_team", "team", "team_abbr"]), ("season", ["season"]), ("week", ["week"])]),
    ("Team Week Stats", ["core.team_week_stats"],
     [("team_code", ["team", "team_abbr", "team_code"]), ("season", ["season"]), ("week", ["week"])]),
    ("Rosters", ["core.rosters", "core.rosters_weekly", "core.roster"],
     [("player_id", ["player_id"]), ("team_code", ["team", "recent_team", "team_abbr"])]),
    ("Play-by-Play", ["core.pbp", "core.play_by_play"],
     [("game_id", ["game_id"]), ("season", ["season_year", "season"]), ("week", ["week"]),
      ("description", ["desc", "play_description", "play_desc", "description"])]),
]

# Team key candidates, first present wins.
TEAM_KEY_CANDIDATES = ["team", "team_abbr", "abbr", "team_id", "gsis_abbr"]


def first_present(columns: Sequence[str], aliases: Sequence[str]) -> str | None:
    """First alias that is a column (case-sensitive)."""
    present = set(columns)
    return next((a for a in aliases if a in present), None)


def resolve(catalog: Mapping[str, DataFrame], candidates: Sequence[str]) -> str | None:
    return next((c for c in candidates if c in catalog), None)


def resolve_datasets(spark: SparkSession, catalog: Mapping[str, DataFrame],
                     datasets=DATASET_CANDIDATES) -> DataFrame:
    """One row per logical dataset: the first existing candidate and its columns."""
    rows = []
    for label, cands in datasets:
        name = resolve(catalog, cands)
        rows.append((label, name, list(catalog[name].columns) if name else []))
    schema = "dataset string, resolved_table string, columns array<string>"
    return spark.createDataFrame(rows, schema)


def conform(df: DataFrame, fields=PLAY_FIELDS) -> DataFrame:
    """One select: each logical field from its first present alias, else a typed NULL.
    Values that do not convert to the field's type become NULL (``try_cast``)."""
    cols = []
    for name, typ, aliases in fields:
        src = first_present(df.columns, aliases)
        cols.append((F.col(f"`{src}`").try_cast(typ) if src else F.lit(None).cast(typ)).alias(name))
    return df.select(*cols)


def align_to(df: DataFrame, schema) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, by name and in its order: columns it
    lacks become typed NULLs and columns ``schema`` lacks are dropped.  Lets an incoming
    snapshot with a new upstream column be compared with, or read beside, an older one."""
    present = set(df.columns)
    return df.select(*[(F.col(f"`{f.name}`") if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
                       for f in schema.fields])


def infer_player_key(columns: Sequence[str]) -> tuple[list[str] | None, list[str]]:
    """Unique key of weekly player rows from a column list: season, then season_type or
    game_type, then week or game_id, then player_id; season and player_id are required."""
    cols = set(columns)
    missing = sorted(c for c in ("season", "player_id") if c not in cols)
    if missing:
        return None, missing
    key = ["season"]
    for options in (("season_type", "game_type"), ("week", "game_id")):
        pick = next((c for c in options if c in cols), None)
        if pick:
            key.append(pick)
    key.append("player_id")
    return key, []


def infer_team_key(columns: Sequence[str]) -> str | None:
    return first_present(columns, TEAM_KEY_CANDIDATES)


def infer_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        key, missing = infer_player_key(df.columns)
        rows.append((name, key, missing, infer_team_key(df.columns)))
    return spark.createDataFrame(rows, "table_name string, player_key array<string>, missing array<string>, "
                                       "team_key string")


class MissingColumnsError(ValueError):
    """A staged input lacks a key column its load needs."""


def check_required(df: DataFrame, names: Sequence[str], table: str = "input") -> None:
    """Raise before any write when a required column is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")


def required_columns_report(spark: SparkSession, requirements: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    rows = [(table, col, col in df.columns) for table, df, cols in requirements for col in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def count_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every table, as one job over a union of aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_diagnostics(spark: SparkSession, catalog: Mapping[str, DataFrame], datasets=DIAGNOSED_DATASETS) -> DataFrame:
    meta = []
    resolved = {}
    for label, cands, fields in datasets:
        name = resolve(catalog, cands)
        if name is None:
            meta.append((label, None, None, [f for f, _ in fields], []))
            continue
        cols = catalog[name].columns
        missing = [f for f, aliases in fields if first_present(cols, aliases) is None]
        meta.append((label, name, len(cols), missing, list(cols[:16])))
        resolved[name] = catalog[name]
    meta_df = spark.createDataFrame(meta, "dataset string, resolved_table string, column_count int, "
                                          "missing_required array<string>, first_columns array<string>")
    counts = count_rows(spark, resolved).withColumnRenamed("table_name", "resolved_table")
    return (meta_df.join(counts, "resolved_table", "left")
            .select("dataset", "resolved_table", "row_count", "column_count", "missing_required", "first_columns"))


def season_slice(df: DataFrame, season_min: int | None = None, season: int | None = None) -> DataFrame:
    """Rows of the seasons a load covers (``season >= season_min`` or ``season == season``);
    a table without a season column passes unfiltered.  The predicate reaches the scan."""
    if "season" not in df.columns:
        return df
    if season is not None:
        return df.filter(F.col("season") == int(season))
    if season_min is not None:
        return df.filter(F.col("season") >= int(season_min))
    return df


def column_inventory(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    rows = [(name, i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, "
                                       "nullable boolean")

