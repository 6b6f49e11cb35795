"""Correlation matrices and matrix series, in long format.

A matrix is ``(market_id, asset_a, asset_b, corr)`` with every ordered pair
and the diagonal.  Pair statistics are computed once per unordered pair
(``asset_a < asset_b``) and mirrored at the end, so matrices are exactly
symmetric and the pair work is halved.  The diagonal is 1.0 wherever the
asset's variance is positive.

Pairs are generated per market day from an array of that day's assets, so
with input hash-partitioned by ``market_id`` the per-asset windows, the
pair generation and the per-pair windows all run without another shuffle.

Rolling and exponentially weighted series hold many times more cells than there
are returns.  Spark groups the returns by market, a task computes the matrices of
a market as arrays, some days at a time, and only the rows that a query asks for
are unfolded from them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.columns import guarded_corr

M = "market_id"

#: Days whose matrices are computed together; with 20 assets their windows take a few MB.
SLICE_DAYS = 256

# What a block of the exponentially weighted series leaves out weighs less than
# this, so even the square of an extreme return is forgotten by then; the weights
# inside a block span twice as many powers of ten, which a double still holds.
BLOCK_WEIGHT_RATIO = 1e-60


def by_market(df: DataFrame) -> DataFrame:
    """Hash-partition by ``market_id`` so every later per-market step runs in place.

    Spark drops this exchange when the input already has that partitioning; it
    matters after a checkpoint or a file read, which forget it, and without it
    each later window would shuffle the much larger pair rows on its own keys.
    """
    return df.repartition(M)


def mirror(upper: DataFrame, keys: list[str], value: str = "corr") -> DataFrame:
    """From rows with ``asset_a <= asset_b`` to every ordered pair.

    Each off-diagonal row is exploded into itself and its swap, so the plan
    that produced ``upper`` runs once (a union would run it twice).
    """
    a, b = F.col("asset_a"), F.col("asset_b")
    same = F.struct(a.alias("x"), b.alias("y"))
    cells = F.when(a == b, F.array(same)).otherwise(F.array(same, F.struct(b.alias("x"), a.alias("y"))))
    return (upper.select(*keys, value, F.explode(cells).alias("_c"))
            .select(*keys, F.col("_c.x").alias("asset_a"), F.col("_c.y").alias("asset_b"), value))


def pair_join(left: DataFrame, keys: list[str], payload: list[str],
              day_aggs: list[F.Column] | None = None) -> DataFrame:
    """Pairs a <= b of an asset-level table that share ``keys`` (a market day).

    The asset rows of each key are collected into one array (a market has a
    few dozen assets at most) and every pair is generated from it in place.
    Grouping by keys that start with ``market_id`` keeps a market-partitioned
    input where it is, so the later per-pair windows need no shuffle of the
    pair rows.  ``day_aggs`` are extra aggregates of the key group, carried on
    every pair row.  Columns of the first asset get suffix ``_a``, of the
    second ``_b``.
    """
    fields = ["asset"] + list(payload)
    grouped = left.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias("_xs"), *(day_aggs or []))
    extra = [c for c in grouped.columns if c not in keys and c != "_xs"]

    def with_partners(p):
        partners = F.filter("_xs", lambda q: q["asset"] >= p["asset"])
        return F.transform(partners, lambda q: F.struct(*[p[f].alias(f + "_a") for f in fields],
                                                         *[q[f].alias(f + "_b") for f in fields]))
    return grouped.select(*keys, *extra, F.inline(F.flatten(F.transform("_xs", with_partners))))


def correlation_matrix(returns: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over the days both assets have.

    Null when fewer than two common days or a std is 0, never an error.
    """
    keys = [M] + list(by or [])
    r = by_market(returns.where(F.col("ret").isNotNull()).select(*keys, "ts", "asset", "ret"))
    pairs = pair_join(r, keys + ["ts"], ["ret"])
    x, y = F.col("ret_a"), F.col("ret_b")
    stats = pairs.groupBy(*keys, "asset_a", "asset_b").agg(
        F.covar_samp(x, y).alias("cov"), F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    corr = F.when(F.col("asset_a") == F.col("asset_b"),
                  F.when(F.col("sx") > 0, F.lit(1.0))).otherwise(guarded_corr(F.col("cov"), F.col("sx"), F.col("sy")))
    return mirror(stats.select(*keys, "asset_a", "asset_b", corr.alias("corr")), keys)


def _matrix_series(returns: DataFrame, matrices: Callable[[np.ndarray], Iterator[tuple]]) -> DataFrame:
    """One correlation matrix per market day: ``market_id, ts, assets, cells, is_first``.

    Each market's returns become a table of days by assets.  ``matrices`` yields
    the positions of some of its days and their matrices, slice by slice.
    ``cells`` holds a matrix row by row, in the order of ``assets``; ``is_first``
    marks the market's first matrix.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        names = sorted(rows["asset"].unique().to_pylist())
        days, day = np.unique(rows["ts"].cast(pa.int64()).to_numpy(), return_inverse=True)
        values = np.full((len(days), len(names)), np.nan)
        values[day, pc.index_in(rows["asset"], pa.array(names)).to_numpy()] = rows["ret"].to_numpy()
        first = None
        for kept, cells in matrices(values):
            if first is None and len(kept):
                first = kept[0]

            def arrays(flat, size):
                return pa.ListArray.from_arrays(pa.array(np.arange(len(kept) + 1) * size, pa.int32()), flat)
            axis = pa.array(names).take(pa.array(np.tile(np.arange(len(names)), len(kept))))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(rows[M][0], len(kept)), pa.array(days[kept]).cast(rows.schema.field("ts").type),
                 arrays(axis, len(names)), arrays(pa.array(cells.ravel()), len(names) ** 2), pa.array(kept == first)],
                names=[M, "ts", "assets", "cells", "is_first"])

    return (returns.where(F.col("asset").isNotNull()).select(M, "ts", "asset", "ret").groupBy(M)
            .applyInArrow(run, f"{M} long, ts timestamp, assets array<string>, cells array<double>, is_first boolean"))


def matrix_cells(matrices: DataFrame) -> DataFrame:
    """Rows of cells from a series with one matrix a row.

    A day stays one row with one array until its cells are read, so neither a
    shuffle nor a sort ever meets the cells, which are many times the returns.
    """
    return (matrices.select(M, "ts", "assets", F.posexplode("cells").alias("_i", "corr"))
            .select(M, "ts", F.expr("assets[int(_i div size(assets))]").alias("asset_a"),
                    F.expr("assets[_i % size(assets)]").alias("asset_b"), "corr"))


def _unit_matrices(products: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Correlations from sums of products and the roots of each asset's own sum."""
    corr = np.clip(products / (size[:, :, None] * size[:, None, :]), -1.0, 1.0)
    each = np.arange(corr.shape[1])
    corr[:, each, each] = 1.0
    return corr


def rolling_correlation(returns: DataFrame, window: int = 90) -> DataFrame:
    """The matrices of :func:`rolling_matrices` as rows of cells."""
    return matrix_cells(rolling_matrices(returns, window))


def rolling_matrices(returns: DataFrame, window: int = 90) -> DataFrame:
    """Pearson matrix over the last ``window`` return rows of each market, one matrix a row.

    Rows before the ``window``-th, and every day on which any pair is
    undefined (an asset with zero std in the frame), are dropped whole.
    The input must be a complete panel (one row per asset on every day), as
    the returns table is.

    Every window is centred and scaled on its own, so an extreme return is
    forgotten once it has left the window.
    """
    def matrices(values: np.ndarray) -> Iterator[tuple]:
        for start in range(0, len(values) - window + 1, SLICE_DAYS):
            frames = sliding_window_view(values[start:start + SLICE_DAYS + window - 1], window, axis=0)
            kept = np.nonzero((frames.max(axis=2) > frames.min(axis=2)).all(axis=1))[0]
            centred = frames[kept] - frames[kept].mean(axis=2, keepdims=True)
            centred /= np.abs(centred).max(axis=2, keepdims=True)
            products = centred @ centred.transpose(0, 2, 1)
            yield kept + start + window - 1, _unit_matrices(products, np.sqrt((centred * centred).sum(axis=2)))

    return _matrix_series(returns, matrices)


def ewma_block_size(span: float) -> int:
    """Rows per block, so that a whole block ago weighs under ``BLOCK_WEIGHT_RATIO``."""
    lam = 1.0 - 2.0 / (span + 1.0)
    return max(1, int(math.ceil(math.log(BLOCK_WEIGHT_RATIO) / math.log(lam))))


def ewma_correlation(returns: DataFrame, span: float = 60) -> DataFrame:
    """Exponentially weighted Pearson matrix with weight λ^(t - i), λ = 1 - 2/(span + 1).

    Variances and covariances grow by one term per row, the product of its
    distances from the weighted means before it (times √(W' / W), with W' and W
    the sums of weights before and after).  No large sums are ever subtracted,
    so an extreme return on any row costs no precision.

    Rows are cut into blocks of B rows; the sums of each block begin with the
    block before it, and its weights are λ^(start - i), so running sums stay
    finite for any series length.  Null on the first row and while an asset's
    returns have all been equal; such days are dropped whole.
    """
    lam = 1.0 - 2.0 / (span + 1.0)
    size = ewma_block_size(span)

    def matrices(values: np.ndarray) -> Iterator[tuple]:
        moved = np.maximum.accumulate(values) > np.minimum.accumulate(values)
        for start in range(0, len(values), size):
            first = max(0, start - size)
            rows = values[first:start + size]
            weight = lam ** (start - np.arange(first, first + len(rows), dtype=float))[:, None]
            total = np.cumsum(weight, axis=0)
            mean = np.cumsum(weight * rows, axis=0) / total
            step = np.zeros_like(rows)
            step[1:] = (rows[1:] - mean[:-1]) * np.sqrt(weight[1:] * total[:-1] / total[1:])
            squares = np.cumsum(step * step, axis=0)
            own = (moved[first:start + size] & (squares > 0)).all(axis=1)
            own[:start - first] = False
            # The products of a slice continue the sums of the one before it.
            before = np.zeros((rows.shape[1], rows.shape[1]))
            for i in range(0, len(rows), SLICE_DAYS):
                part = step[i:i + SLICE_DAYS]
                products = part[:, :, None] * part[:, None, :]
                products[0] += before
                products = np.cumsum(products, axis=0)
                before = products[-1]
                kept = np.nonzero(own[i:i + SLICE_DAYS])[0]
                yield kept + i + first, _unit_matrices(products[kept], np.sqrt(squares[kept + i]))

    return matrix_cells(_matrix_series(returns, matrices))


def mean_pair_correlation(series: DataFrame) -> DataFrame:
    """Time average of each pair's correlation."""
    return series.groupBy(M, "asset_a", "asset_b").agg(F.avg("corr").alias("corr"))


def symmetrize(matrix: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(C + Cᵀ) / 2; a cell without its swapped partner keeps its own value.

    Both cells of a pair meet in one window partition keyed by the unordered
    pair, so no join is needed.
    """
    keys = keys or [M]
    lo = F.least("asset_a", "asset_b")
    hi = F.greatest("asset_a", "asset_b")
    w = Window.partitionBy(*keys, lo, hi)
    both = F.sum("corr").over(w)
    cells = F.count(F.lit(1)).over(w)
    value = F.when(F.col("asset_a") == F.col("asset_b"), F.col("corr")).when(
        cells == 2, both / 2).otherwise(F.col("corr"))
    return matrix.select(*keys, "asset_a", "asset_b", value.alias("corr"))


def asset_mean_correlation(series: DataFrame, name: str) -> DataFrame:
    """Per day and asset, mean correlation with all assets, itself included."""
    return (series.groupBy(M, "ts", F.col("asset_b").alias("asset"))
            .agg(F.avg("corr").alias("mean_corr"))
            .select(F.lit(name).alias("series"), M, "ts", "asset", "mean_corr"))


def market_correlation(matrix: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean of the non-null off-diagonal cells; 0.0 when there is none."""
    keys = keys or [M]
    off = F.when(F.col("asset_a") != F.col("asset_b"), F.col("corr"))
    return matrix.groupBy(*keys).agg(F.coalesce(F.avg(off), F.lit(0.0)).alias("value"))


def _anchor_rows(matrix: DataFrame, aliases) -> DataFrame:
    """Cells of each market's anchor row against its peers, with ``anchor``."""
    names = F.array(*[F.lit(a) for a in aliases])
    found = (matrix.select(M, F.col("asset_a").alias("anchor")).distinct()
             .withColumn("_p", F.array_position(names, F.col("anchor")))
             .where(F.col("_p") > 0)
             .groupBy(M).agg(F.min(F.struct("_p", "anchor")).alias("_best"))
             .select(M, F.col("_best.anchor").alias("anchor")))
    return (matrix.join(found, M)
            .where((F.col("asset_a") == F.col("anchor")) & (F.col("asset_b") != F.col("anchor")))
            .select(M, "anchor", F.col("asset_b").alias("peer"), "corr"))


def anchor_summary(matrix: DataFrame, aliases=("corecoin",)) -> DataFrame:
    """Most and least correlated peer of the anchor asset, and the mean peer correlation."""
    rows = _anchor_rows(matrix, aliases).where(F.col("corr").isNotNull())
    agg = rows.groupBy(M, "anchor").agg(
        F.min(F.struct((-F.col("corr")).alias("k"), F.col("peer"), F.col("corr"))).alias("most"),
        F.min(F.struct(F.col("corr").alias("k"), F.col("peer"))).alias("least"),
        F.avg("corr").alias("mean_corr"))
    return agg.select(M, "anchor", F.col("most.peer").alias("most_peer"), F.col("most.corr").alias("most_corr"),
                      F.col("least.peer").alias("least_peer"), F.col("least.k").alias("least_corr"), "mean_corr")


def anchor_peers(matrix: DataFrame, aliases=("corecoin",)) -> DataFrame:
    """Every peer of the anchor ranked by descending correlation, ties by name."""
    rows = _anchor_rows(matrix, aliases).where(F.col("corr").isNotNull())
    w = Window.partitionBy(M).orderBy(F.col("corr").desc(), F.col("peer"))
    return rows.select(M, "anchor", "peer", "corr", F.row_number().over(w).cast("int").alias("rank"))


def extreme_pairs(matrix: DataFrame) -> DataFrame:
    """Highest and lowest correlated distinct pair; ties go to the smallest pair."""
    upper = matrix.where((F.col("asset_a") < F.col("asset_b")) & F.col("corr").isNotNull())
    agg = upper.groupBy(M).agg(
        F.min(F.struct((-F.col("corr")).alias("k"), "asset_a", "asset_b", "corr")).alias("highest"),
        F.min(F.struct(F.col("corr").alias("k"), "asset_a", "asset_b", "corr")).alias("lowest"))
    out = agg.select(M, F.explode(F.array(
        F.struct(F.lit("highest").alias("which"), F.col("highest.asset_a").alias("asset_a"),
                 F.col("highest.asset_b").alias("asset_b"), F.col("highest.corr").alias("corr")),
        F.struct(F.lit("lowest").alias("which"), F.col("lowest.asset_a").alias("asset_a"),
                 F.col("lowest.asset_b").alias("asset_b"), F.col("lowest.corr").alias("corr")))).alias("e"))
    return out.select(M, "e.which", "e.asset_a", "e.asset_b", "e.corr")


def correlation_distance(matrix: DataFrame) -> DataFrame:
    """Distance 1 - corr for every cell; null where corr is null."""
    return matrix.select(M, "asset_a", "asset_b", (1 - F.col("corr")).alias("distance"))
