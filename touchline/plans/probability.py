"""Win probability: how likely the home team is to win, after every play of every game.

The starting point is a fixed curve: a lead counts for more the less time is left.  It is corrected by
what happened in games of earlier weeks with a similar lead at a similar time.  A game's own week is
never learned from, so neither its result nor its later plays can leak into its curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.common import PLAY_KEY, current_plays
from touchline.sources.tables import RawTables

GAME_SECONDS = 3600
LEAD_SPREAD = 13.0  # standard deviation of final leads, in points
LOGISTIC = 1.702  # a logistic curve with this slope follows the normal distribution
LEAD_STEP, LEAD_STEPS, TIME_STEPS = 3, 8, 12
PRIOR_GAMES = 10.0  # how many past games the fixed curve is worth


def win_curves(plays: DataFrame) -> DataFrame:
    """``game_id``, ``play_id`` and ``home_win_probability`` for every current play with both scores.

    Situations are groups of leads and times.  Their tallies are one row per week and situation, however
    many games a week has."""
    home, away = F.col("total_home_score"), F.col("total_away_score")
    current = current_plays(plays, ("season", "week", "total_home_score", "total_away_score", "game_seconds_remaining"))
    scored = current.filter(home.isNotNull() & away.isNotNull()).groupBy(*PLAY_KEY).agg(
        F.max(F.struct(home.alias("home"), away.alias("away"), F.coalesce("game_seconds_remaining", F.lit(GAME_SECONDS // 2))
                       .alias("seconds"))).alias("at"), F.min(F.struct("season", "week")).alias("played"))
    of_game = Window.partitionBy("game_id")
    last = F.max(F.struct("play_id", "at")).over(of_game)
    lead = F.col("at.home") - F.col("at.away")
    left = F.least(F.greatest("at.seconds", F.lit(0)), F.lit(GAME_SECONDS))
    situation = F.struct(
        F.greatest(F.least(F.round(lead / LEAD_STEP), F.lit(LEAD_STEPS)), F.lit(-LEAD_STEPS)).cast("int").alias("lead"),
        F.floor(left * TIME_STEPS / (GAME_SECONDS + 1)).cast("int").alias("time"))
    curve = 1 / (1 + F.exp(-LOGISTIC * lead / (LEAD_SPREAD * F.sqrt((left + 30) / GAME_SECONDS))))
    states = scored.withColumn("last", last).select(
        *PLAY_KEY, F.min("played").over(of_game).alias("played"), situation.alias("situation"), curve.alias("curve"),
        F.signum(F.col("last.at.home") - F.col("last.at.away")).alias("result"))
    games = states.groupBy("played", "situation", "game_id").agg(F.max("result").alias("result"))
    weeks = games.groupBy("played", "situation").agg(
        F.count_if(F.col("result") != 0).alias("games"), F.count_if(F.col("result") > 0).alias("wins"))
    earlier = Window.partitionBy("situation").orderBy("played").rowsBetween(Window.unboundedPreceding, -1)
    past = weeks.select("played", "situation", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("games", "wins")])
    return states.join(past, ["played", "situation"]).select(
        *PLAY_KEY, ((F.col("wins") + PRIOR_GAMES * F.col("curve")) / (F.col("games") + PRIOR_GAMES)).alias("home_win_probability"))


def win_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game's win probability curve, learned from the games of earlier weeks."""
    return win_curves(RawTables(spark, tables_dir).plays)
