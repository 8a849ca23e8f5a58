"""Column-expression helpers shared by the jobs.  All stay JVM-side (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(c: Column | str) -> Column:
    """Value as text, NULL written as the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def exact_double_sum(c: Column | str, scale: int = 18) -> Column:
    """Sum of doubles carried out in DECIMAL so that the total does not depend on the
    order in which partial sums arrive from the shuffle."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(f"decimal({10 + scale},{scale})"))


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value (Spark's ``round`` on decimals is
    HALF_UP, which is away from zero); returns a double."""
    return F.round(c, digits).cast("double")


def is_blank(c: Column) -> Column:
    """NULL, or empty after trimming."""
    return c.isNull() | (F.trim(c.cast("string")) == "")


def moment(value) -> Column:
    """A date-time without zone as a literal. It is handed over as text, since Spark would take a Python
    datetime for one in the time zone of the machine."""
    return F.to_timestamp_ntz(F.lit(str(value)))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, truncated toward zero (NULL if either is NULL)."""
    return F.timestamp_diff("SECOND", start, end)


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from start to end, truncated toward zero."""
    return F.timestamp_diff("MILLISECOND", start, end)
