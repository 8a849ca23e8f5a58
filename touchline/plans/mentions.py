"""Players named in play descriptions, found by the short names of both teams' rosters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.common import PLAY_KEY, current_plays
from touchline.sources.tables import RawTables

NAME_LETTER = r"[\p{L}\p{N}'\-]"
# A short name begins with one character and a full stop; its head ends with the first character that no name part has.
HEAD = rf"(?s)(.\.{NAME_LETTER}*)"
HEADS_IN_TEXT = rf"(?s)(?<!{NAME_LETTER})(?=(.\.{NAME_LETTER}*))"


def short_name(name: Column) -> Column:
    """'A.Doe-Ray' for 'Ana Doe-Ray'; NULL without a blank in the name."""
    trimmed = F.trim(name)
    blank = F.instr(trimmed, " ")
    return F.when(blank > 0, F.concat(F.substring(trimmed, 1, 1), F.lit("."), F.substr(trimmed, blank + 1)))


def mentions(plays: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per play and short name in its text the players of both teams who bear it that week.

    Texts and rosters meet by season, team and head of the name, so no play is compared with a whole roster.
    Names with blanks or further stops are then looked for in full."""
    current = current_plays(plays, ("season", "week", "home_team", "away_team", "desc"))
    heads = F.array_distinct(F.regexp_extract_all("desc", F.lit(HEADS_IN_TEXT), F.lit(1)))
    named = (current.select(*PLAY_KEY, "season", "week", "desc", F.explode(heads).alias("head"),
                            F.array_distinct(F.array("home_team", "away_team")).alias("teams"))
             .withColumn("team", F.explode("teams")).drop("teams"))
    bearers = (rosters.select("season", "team", "player_id", "first_week", "last_week", short_name(F.col("player_name")).alias("short_name"))
               .filter(F.col("short_name").isNotNull()).distinct()
               .withColumn("head", F.regexp_extract("short_name", HEAD, 1)))
    quoted = F.concat(F.lit(r"\Q"), F.replace("short_name", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    in_full = F.regexp_like("desc", F.concat(F.lit(f"(?<!{NAME_LETTER})"), quoted, F.lit(f"(?!{NAME_LETTER})")))
    found = named.join(bearers, ["season", "team", "head"]).filter(
        F.col("week").between(F.col("first_week"), F.col("last_week")) & ((F.col("short_name") == F.col("head")) | in_full))
    return found.groupBy(*PLAY_KEY, "short_name").agg(F.array_sort(F.collect_set("player_id")).alias("player_ids"))


def play_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players named in the current plays, several for a name that is ambiguous."""
    t = RawTables(spark, tables_dir)
    return mentions(t.plays, t.rosters)
