"""Which price series of all markets move together, as a network of linked series.

Every series is compared with every other one, across markets too.  Series are
dealt into blocks, each a row that holds its series as one table, and a task
compares two blocks by a few matrix products.  The pairs of blocks come from a
Cartesian product, which reads both from the checkpoint, so a series is shuffled
once, however many blocks there are.  A task returns no pairs: only how many
links each series has there, and which of the blocks' series it is connected to.
So its output grows with its series, not with its links, and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.operators.components import connected_components
from comove.operators.correlation import by_market
from comove.session import shared_dir

M = "market_id"

#: Series of one block; two blocks over 3,000 days take about 50 MB.
BLOCK = 1024

BLOCK_OUTPUT = "block int, market_ids array<long>, assets array<string>, days array<long>, returns binary"

LINK_OUTPUT = "market_id long, asset string, n_links long, head_market_id long, head_asset string"


def _exact_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Correlation of two equally long series; NaN if one is constant."""
    if (x == x[0]).all() or (y == y[0]).all():
        return math.nan
    x, y = x - x.mean(), y - y.mean()
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float(x @ y / math.sqrt((x @ x) * (y @ y)))


def linked(a: np.ndarray, b: np.ndarray, min_days: int, above: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (series by day, NaN where missing) correlate above ``above``.

    Sums over the shared days come from matrix products.  Pairs that rounding
    could decide, because a variance nearly vanishes in its sums or the
    correlation lies at the limit, are computed once more on their own.
    """
    def parts(rows):
        known = np.isfinite(rows)
        centred = np.where(known, rows - np.nanmedian(rows, axis=1, keepdims=True), 0.0)
        largest = np.abs(centred).max(axis=1, keepdims=True)
        return known.astype(float), centred / np.where(largest > 0, largest, 1)

    (known_a, x), (known_b, y) = parts(a), parts(b)
    days = known_a @ known_b.T
    shared = np.maximum(days, 1)
    sum_x, sum_y = x @ known_b.T, known_a @ y.T
    square_x, square_y = (x * x) @ known_b.T, known_a @ (y * y).T
    var_x, var_y = square_x - sum_x ** 2 / shared, square_y - sum_y ** 2 / shared
    with np.errstate(all="ignore"):
        corr = (x @ y.T - sum_x * sum_y / shared) / np.sqrt(var_x * var_y)
    enough = days >= min_days
    found = enough & (corr > above)
    moving = (square_x > 0) & (square_y > 0)
    doubtful = (var_x < 1e-6 * square_x) | (var_y < 1e-6 * square_y) | (np.abs(corr - above) < 1e-9)
    found &= moving
    for i, j in zip(*np.nonzero(enough & moving & doubtful)):
        both = np.isfinite(a[i]) & np.isfinite(b[j])
        found[i, j] = _exact_correlation(a[i, both], b[j, both]) > above
    return found


def _heads(near: np.ndarray) -> np.ndarray:
    """The first member of each row's group in a symmetric matrix of links."""
    label = np.arange(len(near))
    while True:
        nearer = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
        nearer = nearer[nearer]
        if (nearer == label).all():
            return label
        label = nearer


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All series of a partition as one row, their returns as a table of series by day."""
    found = list(batches)
    if not sum(batch.num_rows for batch in found):
        return
    series = pa.Table.from_batches(found).sort_by([(M, "ascending"), ("asset", "ascending")]).combine_chunks()
    days, day = np.unique(pc.list_flatten(series["days"]).to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy())
    values = np.full((len(series), len(days)), np.nan)
    values[row, day] = pc.list_flatten(series["returns"]).to_numpy()
    yield pa.RecordBatch.from_arrays(
        [pa.array([series["block"][0].as_py()], pa.int32()), pa.array([series[M].to_pylist()], pa.list_(pa.int64())),
         pa.array([series["asset"].to_pylist()], pa.list_(pa.string())), pa.array([days], pa.list_(pa.int64())),
         pa.array([values.tobytes()], pa.binary())],
        names=["block", "market_ids", "assets", "days", "returns"])


def _on_days(block: dict, days: np.ndarray) -> np.ndarray:
    """The returns of a packed block with a column for each of ``days``, which include its own."""
    values = np.frombuffer(block["returns"]).reshape(len(block["assets"]), -1)
    rows = np.full((len(values), len(days)), np.nan)
    rows[:, np.searchsorted(days, block["days"])] = values
    return rows


def _compare_blocks(min_days: int, above: float):
    def links(low: dict, high: dict) -> pa.RecordBatch:
        days = np.union1d(low["days"], high["days"])
        rows = _on_days(low, days)
        if low["block"] == high["block"]:
            markets, assets = low["market_ids"], low["assets"]
            near = linked(rows, rows, min_days, above)
            near = near | near.T
            np.fill_diagonal(near, False)
        else:
            markets, assets = low["market_ids"] + high["market_ids"], low["assets"] + high["assets"]
            near = np.zeros((len(assets), len(assets)), dtype=bool)
            near[:len(rows), len(rows):] = linked(rows, _on_days(high, days), min_days, above)
            near |= near.T
        markets, assets, heads = pa.array(markets, pa.int64()), pa.array(assets, pa.string()), pa.array(_heads(near))
        found = pa.RecordBatch.from_arrays(
            [markets, assets, pa.array(near.sum(axis=1), pa.int64()), markets.take(heads), assets.take(heads)],
            names=[M, "asset", "n_links", "head_market_id", "head_asset"])
        return found.filter(pc.greater(found["n_links"], 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                yield links(pair["low"], pair["high"])
    return run


def block_pairs(packed: DataFrame) -> DataFrame:
    """Every two blocks, and each with itself, as ``low`` and ``high``; nothing is shuffled for it."""
    low, high = (packed.select(F.struct("*").alias(name)) for name in ("low", "high"))
    return low.join(high.hint("shuffle_replicate_nl"), F.col("low.block") <= F.col("high.block"))


def correlation_network(returns: DataFrame, min_days: int = 90, above: float = 0.5, block: int = BLOCK) -> DataFrame:
    """Each series' number of links, and the group of series that links connect.

    A series is an asset of one market.  Two are linked when they share at
    least ``min_days`` days with a return and correlate above ``above`` on
    them; a series that is constant there has no link.  A group is named by
    its smallest (``market_id``, ``asset``); a series without links is a group
    of its own.  Missing and non-finite returns count as no return.
    """
    shared_dir(returns.sparkSession)
    known = returns.where(F.col("ret").isNotNull() & ~F.isnan("ret") & (F.abs("ret") < F.lit(math.inf)))
    ordered = F.array_sort(F.collect_list(F.struct(F.unix_micros("ts").alias("day"), "ret")))
    series = (by_market(known.select(M, "ts", "asset", "ret")).groupBy(M, "asset").agg(ordered.alias("_days"))
              .select(M, "asset", F.col("_days.day").alias("days"), F.col("_days.ret").alias("returns")).checkpoint())
    blocks = max(1, math.ceil(series.count() / block))
    own = F.pmod(F.xxhash64(M, "asset"), F.lit(blocks)).cast("int")
    packed = (series.withColumn("block", own).repartitionById(blocks, "block")
              .mapInArrow(_pack_block, BLOCK_OUTPUT).checkpoint())
    links = block_pairs(packed).mapInArrow(_compare_blocks(min_days, above), LINK_OUTPUT).checkpoint()

    node = F.struct(F.col(M).alias(M), F.col("asset").alias("asset"))
    head = F.struct(F.col("head_market_id").alias(M), F.col("head_asset").alias("asset"))
    groups = connected_components(links.select(node.alias("a"), head.alias("b")))
    counts = links.groupBy(M, "asset").agg(F.sum("n_links").alias("n_links"))
    named = (series.select(M, "asset").join(counts, [M, "asset"], "left")
             .join(groups.select("node.*", "component"), [M, "asset"], "left")
             .select(M, "asset", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                     F.coalesce("component", node).alias("component")))
    sizes = named.groupBy("component").agg(F.count("*").alias("group_size"))
    return named.join(sizes, "component").select(
        M, "asset", "n_links", "group_size", F.col(f"component.{M}").alias("group_market_id"),
        F.col("component.asset").alias("group_asset"))
