"""Lineage and audit operators: the run ledger, table statistics and download history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import millis_between, moment, seconds_between

START_EVENT_SCHEMA = "run_id string, component string, source string, started_at timestamp_ntz, params_json string"
FINISH_EVENT_SCHEMA = ("run_id string, ended_at timestamp_ntz, outcome string, counts_json string, retry_count int, "
                       "error_class string, error_code string, error_message string")


class UnknownRunError(KeyError):
    """A finish event names a run that never started."""


def fold_run_events(starts: DataFrame, finishes: DataFrame, check_unknown: bool = True) -> DataFrame:
    """One ledger row per started run: start fields, finish fields (NULL while unfinished,
    ``retry_count`` then 0) and the duration in whole milliseconds.

    A finish event for a run id without a start event raises :class:`UnknownRunError`;
    the check is one anti-join aggregate."""
    if check_unknown:
        orphans = finishes.join(starts.select("run_id"), "run_id", "left_anti").agg(
            F.count_distinct("run_id").alias("n"), F.min("run_id").alias("first")).first()
        if orphans["n"]:
            raise UnknownRunError(f"finish events for {orphans['n']} unknown run id(s), the first is {orphans['first']}")
    fin = (finishes.groupBy("run_id")
           .agg(F.max(F.struct("ended_at", "outcome", "counts_json", "retry_count", "error_class", "error_code",
                               "error_message")).alias("f")))
    j = starts.join(fin, "run_id", "left")
    return j.select("run_id", "component", "source", "started_at", F.col("f.ended_at").alias("ended_at"),
                    F.col("f.outcome").alias("outcome"),
                    millis_between(F.col("started_at"), F.col("f.ended_at")).cast("bigint").alias("duration_ms"),
                    "params_json", F.col("f.counts_json").alias("counts_json"),
                    F.coalesce(F.col("f.retry_count"), F.lit(0)).cast("int").alias("retry_count"),
                    F.col("f.error_class").alias("error_class"), F.col("f.error_code").alias("error_code"),
                    F.col("f.error_message").alias("error_message"))


def newest_stat_per_table(table_stats: DataFrame) -> DataFrame:
    """Per table_fqn the statistic row with the greatest captured_at (ties: greatest stat_id)."""
    cols = [c for c in table_stats.columns if c not in ("table_fqn", "captured_at", "stat_id")]
    pick = F.max(F.struct("captured_at", "stat_id", *cols))
    agg = table_stats.groupBy("table_fqn").agg(pick.alias("s"))
    return agg.select("table_fqn", F.col("s.captured_at").alias("captured_at"), F.col("s.stat_id").alias("stat_id"),
                      *[F.col(f"s.{c}").alias(c) for c in cols])


def with_previous(df: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the ``value`` of the row before, per ``key`` in the given order (NULL for the
    first row).  The order starts with a timestamp.

    Each key is ordered day by day, so a key with most of the rows is spread over its days; the first
    row of a day takes the last value of the key's previous day, of which there is one per day."""
    days = df.withColumn("__day", F.to_date(order[0]))
    ends = (days.groupBy(key, "__day").agg(F.max(F.struct(*order, value))[value].alias("__last"))
            .select(F.col(key).alias("__key"), F.col("__day").alias("__end_day"),
                    F.lag("__last").over(Window.partitionBy(key).orderBy("__day")).alias("__carried")))
    within = Window.partitionBy(key, "__day").orderBy(*order, value)
    return (days.withColumn("__place", F.row_number().over(within)).withColumn("__before", F.lag(value).over(within))
            .join(ends, F.col(key).eqNullSafe(F.col("__key")) & F.col("__day").eqNullSafe(F.col("__end_day")))
            .withColumn(name, F.when(F.col("__place") == 1, F.col("__carried")).otherwise(F.col("__before")))
            .drop("__day", "__place", "__before", "__key", "__end_day", "__carried"))


def repeat_download_summary(source_files: DataFrame) -> DataFrame:
    """Per dataset: downloads, distinct digests, repeats of the previous digest, their
    bytes and when content last changed.  Ordering within a dataset is by retrieval time,
    then file id."""
    downloads = source_files.select("dataset", "retrieved_at", "file_id", "sha256", "size_bytes")
    flagged = (with_previous(downloads, "dataset", ("retrieved_at", "file_id"), "sha256", "previous")
               .withColumn("__repeat", F.coalesce(F.col("sha256") == F.col("previous"), F.lit(False))))
    return (flagged.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("downloads"), F.countDistinct("sha256").alias("distinct_digests"),
                 F.count_if("__repeat").alias("repeats"),
                 F.coalesce(F.sum(F.when(F.col("__repeat"), F.col("size_bytes"))), F.lit(0)).cast("bigint")
                 .alias("repeated_bytes"),
                 F.max(F.when(~F.col("__repeat"), F.struct("retrieved_at", "file_id")))["retrieved_at"]
                 .alias("last_change_at")))


def reliability(runs: DataFrame) -> DataFrame:
    """Per component: success and partial rates, retries per run, and outages with their mean length.

    An outage lasts from a failed run to the next 'ok' run; other runs neither begin nor end one.  Among
    the failed and 'ok' runs alone, an outage therefore begins at a failure that follows no failure
    and ends at an 'ok' run that follows one, and the lengths add up to ends less beginnings."""
    rates = runs.groupBy("component").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.count_if(F.col("outcome") == "ok") / F.count(F.lit(1))).alias("success_rate"),
        (F.count_if(F.col("outcome") == "partial") / F.count(F.lit(1))).alias("partial_rate"),
        (F.coalesce(F.sum("retry_count"), F.lit(0)) / F.count(F.lit(1))).alias("retry_pressure"))
    decisive = runs.filter(F.col("outcome").isin("ok", "fail")).select("component", "started_at", "run_id", "outcome")
    turns = with_previous(decisive, "component", ("started_at", "run_id"), "outcome", "previous")
    after_failure = F.coalesce(F.col("previous") == "fail", F.lit(False))
    begins, ends = (F.col("outcome") == "fail") & ~after_failure, (F.col("outcome") == "ok") & after_failure
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("started_at")).cast("decimal(20,0)")
    outages = turns.groupBy("component").agg(
        F.count_if(begins).alias("outages"), F.count_if(ends).alias("ended"),
        F.sum(F.when(begins, micros)).alias("begun_at"), F.sum(F.when(ends, micros)).alias("ended_at"),
        F.max(F.when(begins, micros)).alias("last_begun_at"))
    is_open = F.coalesce(F.col("outages") > F.col("ended"), F.lit(False))
    length = F.col("ended_at") - F.col("begun_at") + F.when(is_open, F.col("last_begun_at")).otherwise(0)
    outages = outages.withColumnRenamed("component", "failing")
    return rates.join(outages, F.col("component").eqNullSafe(F.col("failing")), "left").select(
        "component", "runs", "success_rate", "partial_rate", "retry_pressure",
        F.coalesce("outages", F.lit(0)).cast("bigint").alias("outages"), is_open.alias("outage_open"),
        F.when(F.col("ended") > 0, length.cast("double") / F.col("ended") / 1e6).alias("mean_recovery_seconds"))


def freshness(runs: DataFrame, as_of=None, max_age_seconds: int = 604800) -> DataFrame:
    """Per component: the latest 'ok' run, its age at ``as_of`` and fresh/stale/never.

    ``as_of`` defaults to the greatest ``started_at``: the per-component maxima are
    reduced once more over the (few) aggregated component rows, so no join is needed."""
    ok = F.when(F.col("outcome") == "ok", F.struct("ended_at", "run_id"))
    agg = (runs.groupBy("component")
           .agg(F.max(ok).alias("ok"), F.count(F.lit(1)).alias("runs"),
                F.count_if(F.col("outcome") == "fail").alias("failed_runs"),
                F.max("started_at").alias("__last_start")))
    if as_of is None:
        agg = agg.withColumn("__as_of", F.max("__last_start").over(Window.partitionBy()))
    else:
        agg = agg.withColumn("__as_of", moment(as_of))
    age = seconds_between(F.col("ok.ended_at"), F.col("__as_of")).cast("bigint")
    status = (F.when(F.col("ok").isNull(), "never").when(age <= max_age_seconds, "fresh").otherwise("stale"))
    return agg.select("component", F.col("ok.run_id").alias("latest_ok_run_id"),
                      F.col("ok.ended_at").alias("latest_ok_at"), age.alias("age_seconds"), status.alias("status"),
                      "runs", "failed_runs")
