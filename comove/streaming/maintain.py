"""Clean prices and per-market results kept current from a stream of feed files.

Snapshot files are read with Structured Streaming.  Each micro-batch is
handed to ``foreachBatch``, which

1. adds the batch to the bucketed clean prices table (quarantining
   rejected records), and
2. recomputes the derived tables (stress flags, rolling correlation, ...)
   for the market buckets the batch touched, replacing exactly those bucket
   partitions.

A late record can change a market's whole history downstream (alignment,
returns, the expanding quantile), so a touched market is recomputed in full
from its clean rows; untouched buckets are never read or rewritten.  The
stream's checkpoint records which files were consumed, so a restart resumes
where it stopped, and a replayed batch gives the same tables because both
steps are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comove.plans import storage
from comove.sources.snapshots import SNAPSHOT_COLUMNS
from comove.sources.upsert import CleanPriceTable
from pyspark.sql import types as T

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(name, dtype) for name, dtype in SNAPSHOT_COLUMNS.items()]
    + [T.StructField("market_cap", T.DoubleType()), T.StructField("total_volume", T.DoubleType())])

Derivation = Callable[[DataFrame], DataFrame]


class DerivedTable:
    """A per-market result of the clean prices, stored partitioned by the same bucket.

    Every refreshed bucket also holds one row without a market, so that a bucket
    whose result has become empty is replaced like any other.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, compute: Derivation):
        self.spark, self.root, self.name, self.compute = spark, root.rstrip("/"), name, compute
        self.path = f"{self.root}/{name}"

    def refresh(self, prices: CleanPriceTable, touched: DataFrame, batch_id: str) -> None:
        result = self.compute(prices.buckets_of(touched))
        bucketed = result.withColumn("bucket", F.pmod(F.xxhash64("market_id"), F.lit(prices.buckets)).cast("int"))
        bucketed = bucketed.unionByName(touched.select("bucket"), allowMissingColumns=True)
        staged = storage.write_and_read(self.spark, bucketed, self.root, f"staging/{self.name}/{batch_id}")
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.path))

    def current(self) -> DataFrame:
        return derived(self.spark, self.root, self.name)


def process_batch(prices: CleanPriceTable, derived: list[DerivedTable], batch: DataFrame, batch_id: str) -> None:
    """Apply one micro-batch: upsert the clean prices, then refresh touched buckets."""
    batch = batch.select(*SNAPSHOT_COLUMNS)
    touched = storage.write_and_read(prices.spark, prices.upsert(batch, batch_id), prices.root, f"touched/{batch_id}")
    for table in derived:
        table.refresh(prices, touched, batch_id)


def start(spark: SparkSession, source: str, root: str, checkpoint: str,
          derivations: dict[str, Derivation] | None = None, files_per_batch: int = 1,
          buckets: int = 64) -> StreamingQuery:
    """Consume every available feed file under ``source`` in micro-batches, then stop.

    ``root`` holds the clean prices table and one table per derivation;
    ``checkpoint`` is the stream's progress folder, to be reused on restart.
    """
    prices = CleanPriceTable(spark, root, buckets)
    derived = [DerivedTable(spark, root, name, fn) for name, fn in (derivations or {}).items()]
    stream = (spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))

    def each(batch: DataFrame, epoch: int) -> None:
        process_batch(prices, derived, batch, f"epoch-{epoch}")

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_to_end(spark: SparkSession, source: str, root: str, checkpoint: str,
               derivations: dict[str, Derivation] | None = None, files_per_batch: int = 1) -> None:
    """Start the stream, process everything available and wait for it to finish."""
    query = start(spark, source, root, checkpoint, derivations, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    return CleanPriceTable(spark, root).current()


def derived(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of a derived table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}").where("market_id is not null").drop("bucket")
