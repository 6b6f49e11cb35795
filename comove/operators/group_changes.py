"""How the groups of assets that move together change from quarter to quarter."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.operators.classify import training_partitions
from comove.operators.structure import _square, kmeans_labels
from comove.sources.published import utc_date

M = "market_id"

QUARTER = [M, "quarter_start"]


def quarter_end_matrices(series: DataFrame) -> DataFrame:
    """The last matrix of each market and UTC calendar quarter, with its day as ``as_of``."""
    # Each pair's last cell first, so that one row a quarter is left of its many days before the days are compared.
    cells = (series.withColumn("quarter_start", F.trunc(utc_date("ts"), "quarter").cast("date"))
             .groupBy(*QUARTER, "asset_a", "asset_b").agg(F.max("ts").alias("ts"), F.max_by("corr", "ts").alias("corr")))
    last = F.max("ts").over(Window.partitionBy(*QUARTER))
    return (cells.withColumn("as_of", last).where(F.col("ts") == F.col("as_of"))
            .select(*QUARTER, "as_of", "asset_a", "asset_b", "corr"))


def _grouped(k: int, n_init: int, seed: int):
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        assets, corr = _square(cells, "corr")
        labels = kmeans_labels(np.nan_to_num(corr), min(k, len(assets)), n_init, seed)
        return pd.DataFrame({M: cells[M].iloc[0], "quarter_start": cells["quarter_start"].iloc[0], "asset": assets,
                             "as_of": cells["as_of"].iloc[0], "cluster": labels})
    return run


def kept_shares(labels: DataFrame) -> DataFrame:
    """Adds ``kept_share``: of the other assets, those with which this asset kept its relation.

    Two assets keep it when they are in one cluster both in this and in the
    market's previous quarter, or in different ones both times.  Only assets
    with a cluster in both quarters are compared; null if there are no others.
    Counting clusters suffices, so no pairs are formed.
    """
    quarters = Window.partitionBy(M).orderBy("quarter_start")
    before = Window.partitionBy(M, "asset").orderBy("quarter_start")
    last = F.lag(F.struct("_number", "cluster")).over(before)
    previous = F.when(last["_number"] == F.col("_number") - 1, last["cluster"])
    rows = (labels.withColumn("_number", F.dense_rank().over(quarters)).withColumn("_before", previous))

    def members(*keys: str) -> F.Column:
        return F.count("_before").over(Window.partitionBy(*QUARTER, *keys))

    both = members("cluster", "_before")
    kept = (both - 1) + (members() - members("cluster") - members("_before") + both)
    share = F.when(F.col("_before").isNotNull() & (members() > 1), kept / (members() - 1))
    return rows.withColumn("kept_share", share).drop("_number", "_before")


def group_changes(series: DataFrame, k: int = 2, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Clusters of each market's assets at the end of every quarter, and how far each asset kept its company.

    ``series`` holds a correlation matrix per market and day.  Quarters without
    one are passed over.  Clusters are numbered by their alphabetically first asset.
    """
    matrices = quarter_end_matrices(series)
    labels = (matrices.repartition(training_partitions(matrices.sparkSession), *QUARTER).groupBy(*QUARTER)
              .applyInPandas(_grouped(k, n_init, seed),
                             "market_id long, quarter_start date, asset string, as_of timestamp, cluster int"))
    return kept_shares(labels).select(*QUARTER, "asset", "as_of", "cluster", "kept_share")
