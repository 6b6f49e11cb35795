"""A clean prices table that accepts batches of late and corrected records.

Markets are dealt to hash buckets.  An upsert writes the batch's own clean rows
as one new folder, partitioned by bucket, and leaves the stored rows alone, so
its cost follows the batch and not the table.  A short list names the folders
that hold each bucket's rows.  Readers take the latest list and merge the
folders under the winner rule.  A bucket with many folders is merged into one
by the next batch that touches it.

Applying the same records twice gives the same table, because the winner rule
is a maximum.  A stop loses nothing: written rows that are not listed yet are
noted, and the next upsert lists them first.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.plans import storage
from comove.sources.snapshots import (CLEAN_COLUMNS, SNAPSHOT_COLUMNS, check_schema, pick_latest,
                                      quarantined, typed_rows)

DEFAULT_BUCKETS = 64
#: Folders of one bucket from which on they are merged.
MOST_FOLDERS = 8

TABLE_SCHEMA = "market_id long, asset string, ts timestamp, price double, snap_id long, ingested_at timestamp"


class CleanPriceTable:
    """Clean prices stored under ``root/prices``, with their lists and the quarantine beside them."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("market_id"), F.lit(self.buckets)).cast("int").alias("bucket")

    def _folders(self) -> dict[int, list[str]]:
        """The folders that hold each bucket's rows."""
        versions = storage.names_in(self.spark, f"{self.root}/lists")
        if not versions:
            # A table without lists has one folder for each bucket.
            parts = storage.names_in(self.spark, f"{self.root}/prices")
            return {int(part.removeprefix("bucket=")): ["prices"] for part in parts if part.startswith("bucket=")}
        text = storage.read_text(self.spark, f"{self.root}/lists/{max(versions)}")
        return {int(bucket): folders for bucket, folders in json.loads(text).items()}

    def _rows(self, folders: dict[int, list[str]]) -> DataFrame:
        """Stored rows of the listed folders, not merged yet."""
        paths = [f"{self.root}/{name}/bucket={bucket}" for bucket, names in folders.items() for name in names]
        if not paths:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        return self.spark.read.schema(TABLE_SCHEMA).parquet(*paths)

    def _merged(self, folders: dict[int, list[str]]) -> DataFrame:
        # A key has one row in a folder, so no record is frequent enough to fill its market's task.
        return pick_latest(self._rows(folders).repartition("market_id")).select(*CLEAN_COLUMNS)

    def current(self) -> DataFrame:
        return self._merged(self._folders())

    def touched_buckets(self, batch: DataFrame) -> DataFrame:
        """Buckets a batch of raw records falls into."""
        return batch.select(self._bucket()).distinct()

    def buckets_of(self, touched: DataFrame) -> DataFrame:
        """Clean rows of the given buckets, partitioned by market; no others are read."""
        wanted = {row.bucket for row in touched.select("bucket").distinct().collect()}
        return self._merged({bucket: names for bucket, names in self._folders().items() if bucket in wanted})

    def _note_publishing(self, notes: list[tuple[str, list[int]]]) -> None:
        storage.write_table(self.spark.createDataFrame(notes, "name string, merged array<int>").coalesce(1),
                            self.root, "publishing")

    def _publish(self, name: str) -> None:
        """List a written folder; it takes the place of all others in buckets that it merged."""
        merged = {bucket for row in storage.read_table(self.spark, self.root, "publishing").where(F.col("name") == name)
                  .collect() for bucket in row.merged}
        folders = self._folders()
        for part in storage.names_in(self.spark, f"{self.root}/{name}"):
            if part.startswith("bucket="):
                bucket = int(part.removeprefix("bucket="))
                others = [] if bucket in merged else folders.get(bucket, [])
                folders[bucket] = [*(other for other in others if other != name), name]
        number = int(max(storage.names_in(self.spark, f"{self.root}/lists"), default="0")) + 1
        storage.write_text(self.spark, json.dumps(folders), f"{self.root}/lists", f"{number:012}")
        self._note_publishing([])

    def recover(self) -> None:
        """List the rows that an earlier upsert had written."""
        if storage.table_complete(self.spark, self.root, "publishing"):
            for row in storage.read_table(self.spark, self.root, "publishing").collect():
                self._publish(row.name)

    def upsert(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Merge raw feed records into the table; ``batch_id`` names its quarantine and its folder.

        Returns the buckets of the batch's records, rejected ones included.
        """
        check_schema(batch, SNAPSHOT_COLUMNS)
        self.recover()
        rejected = storage.write_and_read(self.spark, quarantined(batch), self.root, f"quarantine/{batch_id}")
        rows = typed_rows(batch).where(F.col("ts").isNotNull()).select(*CLEAN_COLUMNS)
        full = {bucket: names for bucket, names in self._folders().items() if len(names) >= MOST_FOLDERS}
        if full:
            touched = {row.bucket for row in self.touched_buckets(rows).collect()}
            full = {bucket: names for bucket, names in full.items() if bucket in touched}
            rows = rows.unionByName(self._rows(full))
        name = f"prices/{batch_id}-{uuid.uuid4().hex[:8]}"
        (pick_latest(rows).select(*CLEAN_COLUMNS, self._bucket()).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{self.root}/{name}"))
        self._note_publishing([(name, sorted(full))])
        written = [int(part.removeprefix("bucket=")) for part in storage.names_in(self.spark, f"{self.root}/{name}")
                   if part.startswith("bucket=")]
        self._publish(name)
        return (self.spark.createDataFrame([(bucket,) for bucket in written], "bucket int")
                .unionByName(self.touched_buckets(rejected)).distinct())
