"""Loading saved results, held to the columns they are stated to have.

A job that builds on saved results should fail on a wrong one when it loads
it, not somewhere inside a later plan.  Every result here has its columns and
types written down; one that is absent or differs is an error.  Cluster labels
are optional, since no other result needs them: absent ones load as an empty
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comove.plans import storage
from comove.sources.snapshots import SchemaError

#: Columns of each saved result that other jobs load.
RESULTS = {
    "returns": "market_id long, ts timestamp, asset string, ret double",
    "report_matrix": "market_id long, asset_a string, asset_b string, corr double",
    "stress_flags": "market_id long, ts timestamp, downside_vol double, threshold double, is_stress boolean",
    "regime_correlation": "market_id long, regime string, asset_a string, asset_b string, corr double",
    "regime_volatility": "market_id long, regime string, asset string, vol double, n long",
    "kmeans_clusters": "market_id long, asset string, cluster int",
    "silhouette": "market_id long, n_clusters int, score double",
    "report_variance_shares": "market_id long, component string, explained_variance_ratio double",
    "classification_report": "market_id long, class_name string, precision double, recall double, f1 double, "
                             "support long",
}

OPTIONAL = {"kmeans_clusters"}


class MissingResult(FileNotFoundError):
    """A required result was never saved, or its writing was not finished."""


def read_result(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The saved result ``name`` of the job in ``root``, with exactly its stated columns."""
    schema = T._parse_datatype_string(RESULTS[name])
    if not storage.exists(spark, storage.table_path(root, name)):
        if name in OPTIONAL:
            return spark.createDataFrame([], schema)
        raise MissingResult(f"result {name} is missing in {root}")
    if not storage.table_complete(spark, root, name):
        raise MissingResult(f"result {name} in {root} is incomplete")
    saved = storage.read_table(spark, root, name)
    found = {f.name: f.dataType.simpleString() for f in saved.schema}
    stated = {f.name: f.dataType.simpleString() for f in schema}
    if found != stated:
        raise SchemaError(f"result {name} has columns {found}, not {stated}")
    return saved.select(*stated)


def regime_results(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Saved regime correlations and volatilities as cells of one table, and the cluster labels.

    A volatility's cell pairs its asset with itself.
    """
    pairs = read_result(spark, root, "regime_correlation")
    single = read_result(spark, root, "regime_volatility")
    cells = pairs.select(F.lit("correlation").alias("result"), "market_id", "regime", "asset_a", "asset_b",
                         F.col("corr").alias("value")).unionByName(
        single.select(F.lit("volatility").alias("result"), "market_id", "regime", F.col("asset").alias("asset_a"),
                      F.col("asset").alias("asset_b"), F.col("vol").alias("value")))
    return cells, read_result(spark, root, "kmeans_clusters")
