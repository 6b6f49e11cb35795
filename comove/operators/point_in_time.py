"""The stress flag that was known on each day, from the records that had arrived by then.

Records arrive late, get corrected, and new listings shorten a market's common
history, so a flag computed today may differ from the one a user saw.  Running
the whole analysis once per day would take quadratic time.  Here each market's
record versions are replayed in their order of arrival: a version changes the
series only from its own day on, so the days before it are kept.  Most
versions concern the latest day, and a new listing, which changes the whole
history, comes at most once per asset.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.functions.columns import SECONDS_PER_DAY
from comove.operators.classify import training_partitions
from comove.operators.regimes import FLAG_MARGIN, interpolated

M = "market_id"


def _day(ts: str) -> F.Column:
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")


class MarketReplay:
    """One market's volatilities under the view of the latest replayed day.

    ``prices`` has a row per day and a column per asset; ``present`` marks the
    cells with a record, whose price may be missing.
    """

    def __init__(self, shape: tuple[int, int], window: int, q: float, min_periods: int):
        self.prices, self.present = np.full(shape, np.nan), np.zeros(shape, bool)
        self.listed = np.zeros(shape[1], bool)
        self.window, self.q, self.min_periods = window, q, min_periods
        self.panel_days, self.panel = [], []  # days with all assets, and their filled prices
        self.days, self.losses, self.vols = [], [], []  # days with a return
        self.ordered = []  # all defined volatilities

    def _keep_before(self, first: int) -> None:
        del self.panel[bisect_left(self.panel_days, first):], self.panel_days[len(self.panel):]
        kept = bisect_left(self.days, first)
        for vol in self.vols[kept:]:
            if vol is not None:
                del self.ordered[bisect_left(self.ordered, vol)]
        del self.days[kept:], self.losses[kept:], self.vols[kept:]

    def recompute(self, first: int, last: int) -> None:
        """Bring the series up to date from day ``first`` to ``last``."""
        self._keep_before(first)
        whole = self.present[first:last + 1, self.listed].all(axis=1)
        for day in (first + np.flatnonzero(whole)).tolist():
            price = self.prices[day, self.listed]
            if self.panel:
                before = self.panel[-1]
                price = np.where(np.isnan(price), before, price)
                if not (np.isnan(price) | np.isnan(before) | (before == 0)).any():
                    self._add(day, float(np.mean(price / before - 1)))
            self.panel_days.append(day)
            self.panel.append(price)

    def _add(self, day: int, market_return: float) -> None:
        self.days.append(day)
        self.losses.append(min(market_return, 0.0))
        full = len(self.losses) >= self.window
        vol = float(np.std(self.losses[-self.window:], ddof=1)) if full else None
        self.vols.append(vol)
        if vol is not None:
            insort(self.ordered, vol)

    def is_stress(self, day: int) -> bool | None:
        """Flag of the latest day; None when it has no return."""
        if not self.days or self.days[-1] != day:
            return None
        if self.vols[-1] is None or len(self.ordered) < max(self.min_periods, 1):
            return False
        position = self.q * (len(self.ordered) - 1)
        threshold = interpolated(position, *self.ordered[int(position):int(position) + 2])
        return self.vols[-1] > threshold * (1 + FLAG_MARGIN)


def _replay(window: int, q: float, min_periods: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        days, day = np.unique(rows["day"], return_inverse=True)
        assets, asset = np.unique(rows["asset"], return_inverse=True)
        arrived, view = rows["arrived"].to_numpy(), np.maximum(rows["arrived"], rows["day"]).to_numpy()
        listed_from = np.full(len(assets), np.iinfo(np.int64).max)
        np.minimum.at(listed_from, asset, arrived)
        order = np.argsort(view, kind="stable")
        day, asset, view, price = day[order], asset[order], view[order], rows["price"].to_numpy(float)[order]
        market, found = MarketReplay((len(days), len(assets)), window, q, min_periods), []
        starts = np.flatnonzero(np.diff(view, prepend=view[0] - 1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(view)]):
            today, changed = view[start], slice(start, end)
            market.prices[day[changed], asset[changed]] = price[changed]
            market.present[day[changed], asset[changed]] = True
            first, listed = int(day[changed].min()), listed_from <= today
            if (listed != market.listed).any():
                market.listed, first = listed, 0
            last = int(np.searchsorted(days, today, side="right")) - 1
            market.recompute(first, last)
            if days[last] == today and (flag := market.is_stress(last)) is not None:
                found.append((today, flag))
        out = pd.DataFrame(found, columns=["day", "known_stress"])
        out.insert(0, M, rows[M].iloc[0])
        return out
    return run


def record_versions(typed: DataFrame, latest) -> DataFrame:
    """One row per market, asset, day and day of arrival: the record that won by its end.

    ``latest`` picks the winner per market, asset and day.
    """
    rows = typed.where(F.col("ts").isNotNull() & F.col("ingested_at").isNotNull())
    return latest(rows.withColumn("arrived", _day("ingested_at")), ("arrived",))


def known_flags(versions: DataFrame, window: int = 14, q: float = 0.85, min_periods: int = 365) -> DataFrame:
    """Each market day's stress flag from the records that had arrived by the end of that day.

    A day without a return in that view has no row.
    """
    rows = versions.select(M, "asset", _day("ts").alias("day"), "arrived", "price")
    spread = rows.repartition(training_partitions(rows.sparkSession), M)
    flags = spread.groupBy(M).applyInPandas(_replay(window, q, min_periods),
                                            "market_id long, day int, known_stress boolean")
    return flags.select(M, F.timestamp_seconds(F.col("day").cast("long") * SECONDS_PER_DAY).alias("ts"),
                        "known_stress")


def compare_with_final(known: DataFrame, flags: DataFrame) -> DataFrame:
    """Known and final flag of every market day that has either."""
    final = flags.select(M, "ts", F.col("is_stress").alias("final_stress"))
    return known.join(final, [M, "ts"], "full_outer").select(M, "ts", "known_stress", "final_stress")
