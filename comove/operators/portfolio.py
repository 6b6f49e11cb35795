"""Minimum-variance portfolios, to see whether spreading money still lowers risk in stress."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.operators.correlation import by_market

M = "market_id"

#: Rows of history that one task weighs at a time.
ROWS_PER_GROUP = 1_000

#: A set of returns counts as dependent when its smallest direction is this much shorter than its longest.
DEPENDENT = 1e-10


def minimum_variance_weights(history: np.ndarray) -> np.ndarray:
    """Weights that sum to 1 with the smallest sample variance, for each of many windows.

    ``history`` is windows × assets × rows; weights may be negative.  A window
    without a single best set of weights gives NaN: there, some shift of money
    between assets would change nothing.  The last asset takes what the others
    leave, so the best weights of the others are a least-squares fit of its
    returns by their differences from it.
    """
    centred = history - history.mean(axis=2, keepdims=True)
    last = centred[:, -1]
    spread = centred[:, :-1] - last[:, None]
    length = np.sqrt((spread ** 2).sum(axis=2))
    size = np.sqrt((history ** 2).sum(axis=2).max(axis=1))
    single = (length > 1e-12 * size[:, None]).all(axis=1)
    weights = np.full(history.shape[:2], np.nan)
    if history.shape[1] == 1:
        return np.ones_like(weights)
    if history.shape[1] - 1 >= history.shape[2] or not single.any():
        return weights
    left, sizes, right = np.linalg.svd(spread[single] / length[single, :, None], full_matrices=False)
    with np.errstate(divide="ignore", invalid="ignore"):
        fit = np.einsum("wij,wj->wi", left, np.einsum("wjt,wt->wj", right, -last[single]) / sizes)
    fit[sizes[:, -1] <= DEPENDENT * sizes[:, 0]] = np.nan
    others = fit / length[single]
    weights[single] = np.column_stack([others, 1 - others.sum(axis=1)])
    return weights


def _weigh(window: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rn")
        returns = np.stack(rows["rets"].to_numpy())
        at = np.flatnonzero((rows["rn"] // ROWS_PER_GROUP == key[1]) & (rows["rn"] >= window))
        if not len(at):
            return pd.DataFrame({M: [], "ts": rows["ts"][:0], "min_var_ret": [], "equal_ret": []})
        history = np.lib.stride_tricks.sliding_window_view(returns, window, axis=0)[at - window]
        weighted = (minimum_variance_weights(history) * returns[at]).sum(axis=1)
        found = np.isfinite(weighted)
        return pd.DataFrame({M: key[0], "ts": rows["ts"].to_numpy()[at][found], "min_var_ret": weighted[found],
                             "equal_ret": returns[at].mean(axis=1)[found]})
    return run


def portfolio_returns(returns: DataFrame, window: int = 90) -> DataFrame:
    """Daily return of the minimum-variance and of the equal-weight portfolio of each market.

    A row's weights come from the ``window`` return rows before it alone.  Rows
    without a single best set of weights are left out.  Each market's history is
    cut into groups of rows, with the rows before a group copied into it, so a
    long history is spread over many tasks.
    """
    days = by_market(returns).groupBy(M, "ts").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("asset", "ret"))), lambda x: x["ret"]).alias("rets"))
    rn = F.row_number().over(Window.partitionBy(M).orderBy("ts")) - 1
    group = F.floor(F.col("rn") / ROWS_PER_GROUP)
    copied = F.floor((F.col("rn") + window) / ROWS_PER_GROUP)
    rows = days.withColumn("rn", rn).withColumn("part", F.explode(F.sequence(group, copied)))
    return rows.groupBy(M, "part").applyInPandas(
        _weigh(window), "market_id long, ts timestamp, min_var_ret double, equal_ret double")


def volatility_by_regime(portfolios: DataFrame, flags: DataFrame) -> DataFrame:
    """Days and volatility of both portfolios in normal and in stress days."""
    regime = F.when(F.col("is_stress"), "stress").otherwise("normal")
    return (portfolios.join(flags.select(M, "ts", regime.alias("regime")), [M, "ts"]).groupBy(M, "regime")
            .agg(F.count("*").alias("n_days"), F.stddev_samp("min_var_ret").alias("min_var_vol"),
                 F.stddev_samp("equal_ret").alias("equal_vol")))
