"""Aligned price panels and simple returns, in long format.

A market's assets are its distinct assets in the input.  Every window here is
partitioned by ``market_id`` (plus asset or day), so data hash-partitioned by
market once flows through all of them without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

M = "market_id"


def _n_assets() -> F.Column:
    """Number of distinct assets of the row's market."""
    return F.size(F.collect_set("asset").over(Window.partitionBy(M)))


def align_panel(clean: DataFrame) -> DataFrame:
    """Rows of days on which every asset of the market has a clean row.

    A null price counts as present and stays null; nothing is filled.
    """
    per_day = F.count(F.lit(1)).over(Window.partitionBy(M, "ts"))
    return (clean.select(M, "ts", "asset", "price")
            .withColumn("_n", _n_assets()).withColumn("_k", per_day)
            .where(F.col("_k") == F.col("_n")).drop("_n", "_k"))


def fill_gaps(df: DataFrame, value: str = "price", keys=(M, "asset"), order: str = "ts") -> DataFrame:
    """Forward fill each series in time, then back fill a leading gap."""
    w = Window.partitionBy(*keys).orderBy(order)
    ahead = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    behind = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = F.coalesce(F.last(value, ignorenulls=True).over(ahead),
                        F.first(value, ignorenulls=True).over(behind))
    return df.withColumn(value, filled)


def fill_forward(df: DataFrame, value: str = "price", keys=(M, "asset"), order: str = "ts") -> DataFrame:
    """A null takes the latest earlier non-null value of its series; leading nulls stay."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def simple_returns(aligned: DataFrame, fill: bool = True) -> DataFrame:
    """price / previous price - 1 per (market, asset) in ts order.

    With ``fill`` a null price takes the latest earlier non-null price.  The
    return is null on the first row, when either price is null, or when the
    previous price is 0.
    """
    w = Window.partitionBy(M, "asset").orderBy("ts")
    price = F.col("price")
    if fill:
        price = F.last("price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    prev = F.lag("_p").over(w)
    ret = F.try_divide(F.col("_p"), prev) - 1
    return (aligned.withColumn("_p", price)
            .select(M, "ts", "asset", ret.alias("ret")))


def drop_incomplete(df: DataFrame, value: str = "ret", keys=(M, "ts")) -> DataFrame:
    """Keep a (market, day) only when every asset of the market has a non-null value."""
    present = F.count(value).over(Window.partitionBy(*keys))
    return (df.withColumn("_n", _n_assets()).withColumn("_k", present)
            .where(F.col("_k") == F.col("_n")).drop("_n", "_k"))


def returns_panel(clean: DataFrame, fill: bool = True) -> DataFrame:
    """Clean prices → aligned panel → simple returns → complete days only."""
    return drop_incomplete(simple_returns(align_panel(clean), fill=fill))


def zero_filled_returns(returns: DataFrame) -> DataFrame:
    """Complete each market's day × asset grid, with 0 where a return is missing.

    Only the missing cells are generated: on one row per market day, the
    market's asset set minus that day's assets is exploded into zero rows.
    Both sets are windows over the market partitioning (a market has a few
    dozen assets at most), so there is no join and no grid to filter.
    """
    r = returns.select(M, "ts", "asset", F.coalesce("ret", F.lit(0.0)).alias("ret"))
    day = Window.partitionBy(M, "ts")
    tagged = (r.withColumn("_all", F.collect_set("asset").over(Window.partitionBy(M)))
              .withColumn("_have", F.collect_set("asset").over(day))
              .withColumn("_first", F.row_number().over(day.orderBy("asset")) == 1))
    missing = (tagged.where(F.col("_first"))
               .select(M, "ts", F.explode(F.array_except("_all", "_have")).alias("asset"))
               .withColumn("ret", F.lit(0.0)))
    return r.unionByName(missing)


def history_losses(clean: DataFrame) -> DataFrame:
    """How much of its market's common history each asset costs.

    ``missing_days`` are the market's days without the asset, ``gap_days`` those
    of them between its first and last day, and ``blocked_days`` those on which
    it alone is missing.  ``aligned_days`` have all assets.  A null price counts
    as present.
    """
    market = Window.partitionBy(M)
    rows = clean.select(M, "ts", "asset").withColumns({
        "present": F.count("*").over(Window.partitionBy(M, "ts")),
        "day": F.dense_rank().over(market.orderBy("ts")),
        "others": _n_assets() - 1,
    })
    assets = rows.groupBy(M, "asset").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_days"),
        F.min("day").alias("first"), F.max("day").alias("last"), F.first("others").alias("others"),
        F.count_if(F.col("present") == F.col("others")).alias("one_missing"),
        F.count_if(F.col("present") > F.col("others")).alias("aligned_days"))
    # A day that lacks one asset has a row for each of the others.
    one_missing = (F.sum("one_missing").over(market) / F.greatest("others", F.lit(1))).cast("long")
    return assets.select(
        M, "asset", "first_ts", "last_ts", "n_days",
        (F.max("last").over(market) - F.col("n_days")).alias("missing_days"),
        (F.col("last") - F.col("first") + 1 - F.col("n_days")).alias("gap_days"),
        (one_missing - F.col("one_missing")).alias("blocked_days"), "aligned_days")
