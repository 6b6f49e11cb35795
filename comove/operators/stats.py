"""Per-asset descriptive statistics of returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.columns import bias_corrected_kurtosis, bias_corrected_skew
from comove.operators.correlation import by_market

M = "market_id"


def summary_statistics(returns: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles, max, skew and excess kurtosis.

    Quartiles are linear-interpolated at position q(n - 1); skew and kurtosis
    carry the usual small-sample bias corrections.  A group holds one asset's
    history, so the exact ``percentile`` buffer is bounded by its day count.
    """
    n = F.count("ret")
    agg = (returns.groupBy(M, "asset")
           .agg(n.alias("n"), F.avg("ret").alias("mean"), F.stddev_samp("ret").alias("std"),
                F.min("ret").alias("min"),
                F.percentile("ret", [0.25, 0.5, 0.75]).alias("_q"),
                F.max("ret").alias("max"),
                F.skewness("ret").alias("_g1"), F.kurtosis("ret").alias("_g2")))
    return agg.select(
        M, "asset", "n", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max",
        bias_corrected_skew(F.col("n"), F.col("_g1")).alias("skew"),
        bias_corrected_kurtosis(F.col("n"), F.col("_g2")).alias("kurtosis"))


def approx_return_quartiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch, within rank error n / accuracy.

    ``percentile_approx`` aggregates partially on the map side, so the work
    per group stays bounded however long the history is.
    """
    q = F.percentile_approx("ret", [0.25, 0.5, 0.75], accuracy)
    return (returns.groupBy(M, "asset").agg(F.count("ret").alias("n"), q.alias("_q"))
            .select(M, "asset", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def rolling_volatility(returns: DataFrame, window: int = 30) -> DataFrame:
    """Sample std of the last ``window`` return rows; null until the frame is full."""
    frame = Window.partitionBy(M, "asset").orderBy("ts").rowsBetween(-(window - 1), 0)
    vol = F.when(F.count("ret").over(frame) == window, F.stddev_samp("ret").over(frame))
    return returns.select(M, "ts", "asset", vol.alias("vol"))


def asset_order(df: DataFrame) -> DataFrame:
    """Alphabetical (code point) position of each asset in its market, from 0."""
    w = Window.partitionBy(M).orderBy("asset")
    return (df.select(M, "asset").distinct()
            .select(M, "asset", (F.row_number().over(w) - 1).cast("int").alias("position")))


def rolling_beta(returns: DataFrame, window: int = 90) -> DataFrame:
    """Slope of each asset's return on its market's equal-weight return, over the last ``window`` rows.

    The market return of a day is the mean of that day's asset returns, taken
    as a window over the market day, so no join is needed; the slope is
    cov(asset, market) / var(market) over a per-asset sliding frame.  Rows
    before the frame is full are dropped; the slope is null when the market
    return is constant over the frame.
    """
    day = Window.partitionBy(M, "ts")
    frame = Window.partitionBy(M, "asset").orderBy("ts").rowsBetween(-(window - 1), 0)
    with_market = by_market(returns.select(M, "ts", "asset", "ret")).withColumn("mret", F.avg("ret").over(day))
    full = F.count("ret").over(frame) == window
    slope = F.try_divide(F.covar_samp("ret", "mret").over(frame), F.var_samp("mret").over(frame))
    out = with_market.select(M, "ts", "asset", full.alias("_full"),
                             F.when(F.var_samp("mret").over(frame) > 0, slope).alias("beta"))
    return out.where(F.col("_full")).drop("_full")
