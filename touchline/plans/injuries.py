"""Injury reports: the newest status of each player and game week under the league's own player id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_KEY = ("season", "week", "team", "external_id")


def resolved_injuries(reports: DataFrame, id_map: DataFrame, player_weeks: DataFrame, source: str = "wire") -> DataFrame:
    """One row per season, week, team and the wire's player id, from its newest reports.

    ``resolution`` tells whether the id map names exactly one player for that id on the day of the report
    ('resolved'), none ('unknown') or several ('ambiguous').  ``played`` tells whether a resolved player has
    statistics for that week.  Reports combine before the shuffle, so an id reported very often costs little."""
    newest = (reports.groupBy(*REPORT_KEY, "reported_at")
              .agg(F.min(F.lower(F.trim("status"))).alias("status"), F.min("body_part").alias("body_part"))
              .groupBy(*REPORT_KEY).agg(F.max(F.struct("reported_at", "status", "body_part")).alias("newest"))
              .select(*REPORT_KEY, "newest.*"))
    ids = id_map.filter(F.col("source") == source).select(
        F.col("external_id").alias("mapped_id"), F.col("player_id").alias("mapped_player"), "valid_from", "valid_to").distinct()
    day = F.to_date("reported_at")
    valid = (F.col("external_id") == F.col("mapped_id")) & (day >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    columns = [*REPORT_KEY, "reported_at", "status", "body_part"]
    named = newest.join(ids, valid, "left").groupBy(*columns).agg(
        F.min("mapped_player").alias("one"), F.max("mapped_player").alias("other"))
    resolution = (F.when(F.col("one").isNull(), "unknown").when(F.col("one") == F.col("other"), "resolved")
                  .otherwise("ambiguous"))
    known = named.select(*columns, resolution.alias("resolution"), F.when(F.col("one") == F.col("other"), F.col("one")).alias("player_id"))
    weeks = player_weeks.select("player_id", "season", "week", F.lit(True).alias("has_stats")).distinct()
    return known.join(weeks, ["player_id", "season", "week"], "left").select(
        *columns, "resolution", "player_id",
        F.when(F.col("player_id").isNotNull(), F.coalesce("has_stats", F.lit(False))).alias("played"))
