"""Hourly prices from a feed of price ticks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.sources.snapshots import pick_latest


def hour_of(ts: str) -> F.Column:
    """Start of the UTC clock hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """One price per market, asset and hour: that of the last tick, then of the largest ``tick_id``.

    Only ticks with a finite price above 0 count.  The result has the columns of
    clean prices, with ``ts`` the start of the hour, so every panel and regime
    operator takes it.
    """
    counted = ticks.where((F.col("price") > 0) & (F.col("price") < math.inf))
    rows = counted.select("market_id", "asset", hour_of("ticked_at").alias("ts"), "price",
                          F.col("tick_id").alias("snap_id"), F.col("ticked_at").alias("ingested_at"))
    return pick_latest(rows).select("market_id", "asset", "ts", "price")
