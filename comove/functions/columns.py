"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted snapshot day texts: 'YYYY-MM-DD 00:00:00 UTC',
# 'YYYY-MM-DDT00:00:00+00:00' and the bare 'YYYY-MM-DD'.
SNAP_DAY_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?: 00:00:00 UTC|T00:00:00\+00:00)?$"

SECONDS_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_asset(c: str | Column) -> Column:
    """Lower case with surrounding white space removed."""
    return F.lower(F.regexp_replace(col_(c), r"^\s+|\s+$", ""))


def utc_midnight(day: Column) -> Column:
    """A DATE as the UTC-midnight TIMESTAMP, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def parse_snap_day(c: str | Column) -> Column:
    """Snapshot text as a UTC midnight, or null for any other text.

    The date must be a valid calendar date; a time past midnight, an empty
    text or another layout gives null.
    """
    date_text = F.regexp_extract(col_(c), SNAP_DAY_PATTERN, 1)
    day = F.try_to_date(F.when(date_text != "", date_text), "yyyy-MM-dd")
    return utc_midnight(day)


def clean_number(c: str | Column) -> Column:
    """NaN becomes null, so comparisons never see NaN."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def add_days(ts: str | Column, days: int | Column) -> Column:
    """Shift a timestamp by whole days on the epoch, without zone rules."""
    return F.timestamp_seconds(F.unix_seconds(col_(ts)) + F.lit(days) * SECONDS_PER_DAY)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.floor((F.unix_seconds(col_(end)) - F.unix_seconds(col_(start))) / SECONDS_PER_DAY)


def clamp_unit(c: Column) -> Column:
    """Clip a correlation to [-1, 1], keeping null."""
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c))


def guarded_corr(cov: Column, std_x: Column, std_y: Column) -> Column:
    """Covariance over the product of standard deviations; null when a std is 0."""
    return clamp_unit(F.try_divide(cov, std_x * std_y))


def bias_corrected_skew(n: Column, g1: Column) -> Column:
    """Sample skewness G1 from the population value g1; null for n < 3."""
    n = n.cast("double")
    return F.when(n >= 3, F.coalesce(g1, F.lit(0.0)) * F.sqrt(n * (n - 1)) / (n - 2))


def bias_corrected_kurtosis(n: Column, g2: Column) -> Column:
    """Sample excess kurtosis G2 from the population excess g2; null for n < 4."""
    n = n.cast("double")
    value = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n >= 4, F.coalesce(value, F.lit(0.0)))


def capitalize(c: str | Column) -> Column:
    """First letter upper case, the rest lower case."""
    c = col_(c)
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))), F.lower(c.substr(F.lit(2), F.length(c))))


def correlation_band(value: str | Column) -> Column:
    """'very high' above 0.70, 'high' above 0.50, else 'weak'; both bounds strict."""
    v = col_(value)
    return (F.when(v > 0.70, "very high").when(v > 0.50, "high").otherwise("weak"))
