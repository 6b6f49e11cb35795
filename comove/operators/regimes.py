"""Market-level series, stress flags, stress and normal periods, regime statistics.

A market's rows in ``ts`` order are its market rows.  Windows are partitioned
by ``market_id``, so markets run in parallel and each market's history is one
ordered partition whose size is bounded by its day count.
"""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comove.functions.columns import add_days, days_between
from comove.operators.correlation import by_market, correlation_matrix, market_correlation

M = "market_id"
UNBOUNDED = Window.unboundedPreceding

# Relative margin on the threshold, so that a volatility equal to its own
# quantile up to rounding is never flagged.
FLAG_MARGIN = 1e-12


def market_return(returns: DataFrame) -> DataFrame:
    """Equal-weight mean of the assets' returns per market and day."""
    return returns.groupBy(M, "ts").agg(F.avg("ret").alias("ret"))


def market_index(market: DataFrame) -> DataFrame:
    """Running product of (1 + ret); the first row is 1 + its return."""
    w = Window.partitionBy(M).orderBy("ts").rowsBetween(UNBOUNDED, 0)
    return market.select(M, "ts", F.product(1 + F.col("ret")).over(w).alias("market_index"))


def downside_returns(market: DataFrame) -> DataFrame:
    """Gains set to 0, losses kept, null kept; every row stays."""
    r = F.col("ret")
    return market.select(M, "ts", F.when(r > 0, F.lit(0.0)).otherwise(r).alias("downside"))


def downside_volatility(downside: DataFrame, window: int = 14) -> DataFrame:
    """Rolling sample std of downside returns, zeros included; null until the frame is full."""
    frame = Window.partitionBy(M).orderBy("ts").rowsBetween(-(window - 1), 0)
    full = F.count(F.lit(1)).over(frame) == window
    vol = F.when(full, F.stddev_samp("downside").over(frame))
    return downside.select(M, "ts", vol.alias("downside_vol"))


def interpolated(position: float, below: float, above: float | None = None) -> float:
    """Value at a fractional position between two neighbours in sorted order."""
    share = position - int(position)
    return below if not share or below == above else (1 - share) * below + share * above


class RunningQuantile:
    """Linear-interpolated quantile of a growing set; adding a value costs its logarithm.

    ``low`` holds, negated, the values up to the quantile's position and
    ``high`` the others, so the two values to interpolate are on top.
    """

    def __init__(self, q: float):
        self.q, self.low, self.high = q, [], []

    def add(self, x: float) -> None:
        if self.low and x < -self.low[0]:
            heapq.heappush(self.low, -x)
        else:
            heapq.heappush(self.high, x)
        wanted = int(self.q * (len(self) - 1)) + 1
        while len(self.low) < wanted:
            heapq.heappush(self.low, -heapq.heappop(self.high))
        while len(self.low) > wanted:
            heapq.heappush(self.high, -heapq.heappop(self.low))

    def __len__(self) -> int:
        return len(self.low) + len(self.high)

    def value(self) -> float:
        return interpolated(self.q * (len(self) - 1), -self.low[0], *self.high[:1])


def with_threshold(vol: DataFrame, q: float = 0.85, min_periods: int = 365,
                   value: str = "downside_vol") -> DataFrame:
    """``vol`` with ``threshold``, the exact quantile of all its market's values so far, current included.

    Null while fewer than ``min_periods`` values are non-null.  Every market's
    rows stream through one task in ``ts`` order and each value is taken in
    once, so the time is near-linear in the history; only the values
    themselves stay in memory from one batch of rows to the next.
    """
    def run(batches):
        market = seen = None
        for batch in batches:
            found = []
            for key, x in zip(batch.column(M).to_pylist(), batch.column(value).to_pylist()):
                if seen is None or key != market:
                    market, seen = key, RunningQuantile(q)
                if x is not None:
                    seen.add(math.inf if math.isnan(x) else x)
                found.append(seen.value() if len(seen) >= max(min_periods, 1) else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())],
                                             [*batch.schema.names, "threshold"])

    schema = T.StructType([*vol.schema.fields, T.StructField("threshold", T.DoubleType())])
    return by_market(vol).sortWithinPartitions(M, "ts").mapInArrow(run, schema)


def expanding_quantile(vol: DataFrame, q: float = 0.85, min_periods: int = 365,
                       value: str = "downside_vol") -> DataFrame:
    """The threshold of each market row; a later day never changes an earlier one's."""
    return with_threshold(vol.select(M, "ts", value), q, min_periods, value).select(M, "ts", "threshold")


def stress_flags(returns: DataFrame, window: int = 14, q: float = 0.85,
                 min_periods: int = 365) -> DataFrame:
    """Downside volatility, its expanding quantile and the strict stress flag.

    ``is_stress`` is false whenever either value is null, so warm-up days are
    normal.
    """
    vol = downside_volatility(downside_returns(market_return(returns)), window)
    flagged = F.coalesce(F.col("downside_vol") > F.col("threshold") * (1 + FLAG_MARGIN), F.lit(False))
    return (with_threshold(vol, q, min_periods)
            .select(M, "ts", "downside_vol", "threshold", flagged.alias("is_stress")))


def stress_periods(flags: DataFrame, min_len: int = 2) -> DataFrame:
    """Maximal runs of consecutive flagged market rows spanning at least ``min_len`` days.

    Gaps and islands: a running count of flag changes numbers the runs.  Days
    missing between rows do not break a run; a run open at the last row ends
    there.
    """
    w = Window.partitionBy(M).orderBy("ts")
    changed = F.when(F.lag("is_stress").over(w) == F.col("is_stress"), 0).otherwise(1)
    runs = (flags.select(M, "ts", "is_stress")
            .withColumn("_run", F.sum(changed).over(w.rowsBetween(UNBOUNDED, 0)))
            .where(F.col("is_stress"))
            .groupBy(M, "_run").agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                                    F.count(F.lit(1)).alias("n_rows")))
    span = days_between("start_ts", "end_ts") + 1
    return runs.where(span >= min_len).select(M, "start_ts", "end_ts", "n_rows")


def normal_periods(stress: DataFrame, flags: DataFrame) -> DataFrame:
    """Calendar-day gaps between stress periods, over the days with a volatility.

    A sentinel period starting the day after the last volatility day closes
    the tail, so one ``lag`` over the periods yields every gap.
    """
    bounds = (flags.where(F.col("downside_vol").isNotNull())
              .groupBy(M).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last")))
    sentinel = bounds.select(M, add_days("_last", 1).alias("start_ts"), F.lit(None).cast("timestamp").alias("end_ts"))
    events = stress.select(M, "start_ts", "end_ts").unionByName(sentinel).join(bounds, M)
    w = Window.partitionBy(M).orderBy("start_ts")
    prev_end = F.coalesce(F.lag("end_ts").over(w), add_days("_first", -1))
    gaps = events.withColumn("_prev", prev_end)
    return (gaps.where(days_between("_prev", "start_ts") > 1)
            .select(M, add_days("_prev", 1).alias("start_ts"), add_days("start_ts", -1).alias("end_ts")))


def regime_timeline(flags: DataFrame, min_len: int = 2) -> DataFrame:
    """Stress periods and the normal periods between them, tagged by kind."""
    stress = stress_periods(flags, min_len)
    normal = normal_periods(stress, flags)
    return (stress.select(M, F.lit("stress").alias("kind"), "start_ts", "end_ts")
            .unionByName(normal.select(M, F.lit("normal").alias("kind"), "start_ts", "end_ts")))


def regime_returns(returns: DataFrame, flags: DataFrame) -> DataFrame:
    """Returns on days with a volatility, tagged by the raw daily flag."""
    tags = flags.where(F.col("downside_vol").isNotNull()).select(
        M, "ts", F.when(F.col("is_stress"), "stress").otherwise("normal").alias("regime"))
    return returns.select(M, "ts", "asset", "ret").join(tags, [M, "ts"])


def regime_correlation(tagged: DataFrame) -> DataFrame:
    """One correlation matrix per market and regime, pooling the regime's days."""
    m = correlation_matrix(tagged, by=["regime"])
    return m.select(M, "regime", "asset_a", "asset_b", "corr")


def regime_volatility(tagged: DataFrame) -> DataFrame:
    """Sample std and day count of each asset's returns per regime."""
    return tagged.groupBy(M, "regime", "asset").agg(
        F.stddev_samp("ret").alias("vol"), F.count("ret").alias("n"))


def regime_counts(flags: DataFrame, stress: DataFrame) -> DataFrame:
    """Normal and stress days by raw flag, and the number of stress periods."""
    days = (flags.where(F.col("downside_vol").isNotNull()).groupBy(M)
            .agg(F.count_if(~F.col("is_stress")).alias("normal_days"),
                 F.count_if(F.col("is_stress")).alias("stress_days")))
    periods = stress.groupBy(M).agg(F.count(F.lit(1)).alias("_p"))
    return (days.join(periods, M, "left")
            .select(M, "normal_days", "stress_days",
                    F.coalesce("_p", F.lit(0)).cast("long").alias("n_stress_periods")))


def correlation_difference(regime_corr: DataFrame) -> DataFrame:
    """Stress minus normal correlation per pair; null when either is missing."""
    stress = F.max(F.when(F.col("regime") == "stress", F.col("corr")))
    normal = F.max(F.when(F.col("regime") == "normal", F.col("corr")))
    return regime_corr.groupBy(M, "asset_a", "asset_b").agg((stress - normal).alias("diff"))


def regime_summary(regime_corr: DataFrame, flags: DataFrame) -> DataFrame:
    """Mean off-diagonal correlation per regime, 0.0 for an empty one, and the rise."""
    per = market_correlation(regime_corr, keys=[M, "regime"])
    wide = per.groupBy(M).agg(
        F.max(F.when(F.col("regime") == "normal", F.col("value"))).alias("_n"),
        F.max(F.when(F.col("regime") == "stress", F.col("value"))).alias("_s"))
    markets = flags.where(F.col("downside_vol").isNotNull()).select(M).distinct()
    out = markets.join(wide, M, "left").select(
        M, F.coalesce("_n", F.lit(0.0)).alias("normal_corr"), F.coalesce("_s", F.lit(0.0)).alias("stress_corr"))
    return out.withColumn("increase", F.col("stress_corr") - F.col("normal_corr"))


def volatility_ratio(regime_vol: DataFrame) -> DataFrame:
    """Stress over normal volatility per asset, ranked within the market.

    Rank 1 is the asset whose volatility rises most under stress (ties by
    asset name); the ratio and rank are null when either regime has no
    volatility or the normal one is zero.
    """
    def vol_of(kind):
        return F.max(F.when(F.col("regime") == kind, F.col("vol")))
    wide = regime_vol.groupBy(M, "asset").agg(vol_of("normal").alias("normal_vol"),
                                              vol_of("stress").alias("stress_vol"))
    ratio = F.when(F.col("normal_vol") > 0, F.try_divide(F.col("stress_vol"), F.col("normal_vol")))
    w = Window.partitionBy(M).orderBy(F.col("ratio").desc_nulls_last(), F.col("asset"))
    ranked = wide.withColumn("ratio", ratio)
    return ranked.select(M, "asset", "normal_vol", "stress_vol", "ratio",
                         F.when(F.col("ratio").isNotNull(), F.row_number().over(w)).cast("int").alias("rank"))


def regime_transition(series: DataFrame, stress: DataFrame, days: int = 10) -> DataFrame:
    """Mean correlation in the ``days`` calendar days before and after each stress period starts.

    A day's value is the mean off-diagonal cell of the correlation series.
    "Before" is [start - days, start), "after" is [start, start + days).
    Each period is expanded to its 2 · ``days`` calendar days and joined to
    the daily values on (market, day), an equality join, so no period is
    compared with days outside its own window.  Every period is returned;
    a side without days has a null mean and a zero count.
    """
    daily = (series.where(F.col("asset_a") != F.col("asset_b"))
             .groupBy(M, "ts").agg(F.avg("corr").alias("_c")))
    periods = stress.select(M, "start_ts", "end_ts")
    offsets = periods.select(M, "start_ts", "end_ts",
                             F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("_k"))
    window_days = offsets.withColumn("ts", add_days("start_ts", F.col("_k")))
    hit = window_days.join(daily, [M, "ts"])
    before = F.col("_k") < 0
    agg = hit.groupBy(M, "start_ts").agg(
        F.avg(F.when(before, F.col("_c"))).alias("before_corr"),
        F.avg(F.when(~before, F.col("_c"))).alias("after_corr"),
        F.count_if(before).alias("n_before"), F.count_if(~before).alias("n_after"))
    out = periods.join(agg, [M, "start_ts"], "left")
    return out.select(M, "start_ts", "end_ts", "before_corr", "after_corr",
                      (F.col("after_corr") - F.col("before_corr")).alias("change"),
                      F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"),
                      F.coalesce("n_after", F.lit(0)).cast("long").alias("n_after"))
