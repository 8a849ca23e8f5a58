"""Building blocks shared by the league plans: the current game list, current plays,
team names and the two sides of every game."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.latest import latest_versions, newest_capture

PLAY_KEY = ("game_id", "play_id")


def current_games(schedule_snapshots: DataFrame) -> DataFrame:
    """Distinct rows of the newest capture of the games file."""
    return newest_capture(schedule_snapshots, "captured_at")


def current_plays(plays: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per (game_id, play_id) the distinct feed rows with the latest ``received_at``:
    corrections replace older versions and exact repeats count once.  The result is
    clustered by game, which every per-game window and aggregate downstream reuses.
    ``columns`` limits what is shuffled to the columns that the caller needs."""
    return latest_versions(plays, PLAY_KEY, "received_at", cluster_by=("game_id",), columns=columns)


def team_names(team_seasons: DataFrame) -> DataFrame:
    """(code, name): a code's ``team_name`` as stored in its newest season (ties: the
    smallest name).  One row per team code, so the result is a small dimension that
    adaptive execution broadcasts when its measured size allows."""
    pick = F.min(F.struct((-F.col("season")).alias("neg_season"), F.col("team_name").alias("team_name")))
    return (team_seasons.filter(F.col("team_abbr").isNotNull())
            .groupBy("team_abbr").agg(pick.alias("pick"))
            .select(F.col("team_abbr").alias("code"), F.col("pick.team_name").alias("name")))


def with_team_name(df: DataFrame, names: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Left-join a team name for ``code_col``; unknown codes keep the code as name."""
    n = names.select(F.col("code").alias(f"__c_{name_col}"), F.col("name").alias(f"__n_{name_col}"))
    return (df.join(n, df[code_col] == n[f"__c_{name_col}"], "left")
            .withColumn(name_col, F.coalesce(F.col(f"__n_{name_col}"), F.col(code_col)))
            .drop(f"__c_{name_col}", f"__n_{name_col}"))


def newest_first(keys: Sequence[str], columns: Sequence[str]) -> Column:
    """Aggregate: a group's rows as an array of structs of ``columns``, greatest ``keys`` first, ties by
    the columns in ascending order."""
    order = [(-F.col(k)).alias(f"key{i}") for i, k in enumerate(keys)]
    rows = F.array_sort(F.collect_list(F.struct(*order, F.struct(*columns).alias("row"))))
    return F.transform(rows, lambda x: x["row"])


def game_sides(games: DataFrame) -> DataFrame:
    """Two rows per game row: the home side and the away side, each with its own points
    for and against and the opponent.  ``inline`` keeps it a narrow projection (no join)."""
    home = F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team"),
                    F.col("away_team").alias("opponent"),
                    F.col("home_score").alias("points_for"), F.col("away_score").alias("points_against"))
    away = F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team"),
                    F.col("home_team").alias("opponent"),
                    F.col("away_score").alias("points_for"), F.col("home_score").alias("points_against"))
    keep = [c for c in games.columns if c not in ("home_team", "away_team", "home_score", "away_score")]
    return games.select(*keep, F.inline(F.array(home, away)))
