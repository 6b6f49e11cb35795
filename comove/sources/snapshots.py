"""Raw price snapshot feed: parsing, validation, de-duplication and upserts.

The feed delivers one record per (market, asset, day) and sometimes the same
record again (same ``snap_id``) or a later correction (new ``snap_id``, later
``ingested_at``).  Cleaning keeps, per key, the record with the latest
``ingested_at`` and then the largest ``snap_id``.  Exact re-deliveries are
identical, so the same rule absorbs them and no separate de-duplication
shuffle is needed.

Cleaning shuffles twice: the winner-rule aggregate (after a map-side
partial aggregate that collapses re-deliveries), then a hash exchange of the
clean rows on ``market_id``, whose partitioning every later per-market window
and aggregation reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comove.functions.columns import canonical_asset, clean_number, parse_snap_day

SNAPSHOT_COLUMNS = {
    "snap_id": T.LongType(),
    "market_id": T.LongType(),
    "asset": T.StringType(),
    "snapped_at": T.StringType(),
    "price": T.DoubleType(),
    "ingested_at": T.TimestampType(),
    "source_file": T.StringType(),
}

CLEAN_COLUMNS = ["market_id", "asset", "ts", "price", "snap_id", "ingested_at"]

REJECT_BAD_DAY = "unparseable or non-midnight snapped_at"


class SchemaError(ValueError):
    """An input table lacks a column or has the wrong type."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def check_schema(df: DataFrame, expected: dict) -> None:
    """Raise when a required column is missing or has another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in expected.items():
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != dtype and not (
                isinstance(dtype, T.TimestampType) and isinstance(actual[name], T.TimestampNTZType)):
            problems.append(f"column {name} is {actual[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaError("; ".join(problems))


def normalize_prices(snaps: DataFrame) -> DataFrame:
    """One typed row per raw record, repeats and unparseable days included.

    ``asset`` is canonical, ``ts`` the UTC midnight of an accepted day text
    (else null) and ``price`` null for a null or NaN price.
    """
    return snaps.select(
        F.col("snap_id"), F.col("market_id"),
        canonical_asset("asset").alias("asset"),
        parse_snap_day("snapped_at").alias("ts"),
        clean_number("price").alias("price"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"))


def typed_rows(snaps: DataFrame) -> DataFrame:
    """Normalised rows with a validated price: null, NaN and negative become null."""
    norm = normalize_prices(snaps)
    return norm.withColumn("price", F.when(F.col("price") >= 0, F.col("price")))


def quarantined(snaps: DataFrame) -> DataFrame:
    """Raw records that cleaning rejects, with the reason."""
    return (snaps.withColumn("ts", parse_snap_day("snapped_at"))
            .where(F.col("ts").isNull()).drop("ts")
            .withColumn("reason", F.lit(REJECT_BAD_DAY)))


# The winner order (latest ingested_at, then largest snap_id) as one exact
# DECIMAL(38,0): micros * 10^20 + (snap_id + 2^63).  The second term lies in
# [0, 2^64), inside [0, 10^20), so the key orders exactly like the pair, and a
# max over a decimal has a fixed-width buffer that hash aggregation can keep.
KEY_SHIFT = "100000000000000000000"
SNAP_OFFSET = "9223372036854775808"
MISSING_MICROS = -(10 ** 17)


def _dec(text: str) -> F.Column:
    return F.lit(text).cast("decimal(38,0)")


def _winner_key() -> F.Column:
    micros = F.coalesce(F.unix_micros(F.col("ingested_at").cast("timestamp")), F.lit(MISSING_MICROS))
    snap = F.coalesce(F.col("snap_id"), F.lit(-(2 ** 63)).cast("long"))
    return micros.cast("decimal(38,0)") * _dec(KEY_SHIFT) + (snap.cast("decimal(38,0)") + _dec(SNAP_OFFSET))


def pick_latest(rows: DataFrame, more_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (market, asset, day): latest ``ingested_at``, then largest ``snap_id``.

    ``more_keys`` are further columns that tell rows apart.

    One hash aggregate over the winner key with map-side partial
    aggregation: copies of a record collapse in the task that read them,
    before anything is shuffled, however many times the record was delivered,
    and no task has to sort its rows.
    """
    keyed = rows.withColumn("_key", _winner_key())
    best = keyed.groupBy("market_id", "asset", "ts", *more_keys).agg(
        F.max_by("price", "_key").alias("price"), F.max("_key").alias("_key"))
    snap_part = F.pmod(F.col("_key"), _dec(KEY_SHIFT))
    micros = F.expr(f"CAST((_key - pmod(_key, CAST('{KEY_SHIFT}' AS DECIMAL(38,0)))) "
                    f"div CAST('{KEY_SHIFT}' AS DECIMAL(38,0)) AS BIGINT)")
    return best.select(
        "market_id", "asset", "ts", *more_keys, "price",
        (snap_part - _dec(SNAP_OFFSET)).cast("long").alias("snap_id"),
        F.when(micros != MISSING_MICROS, F.timestamp_micros(micros)).alias("ingested_at"))


def clean_snapshots(snaps: DataFrame) -> DataFrame:
    """Clean prices: one validated price per (market_id, asset, ts).

    The winner rule is aggregated before the rows are partitioned by market,
    so re-deliveries are combined map-side instead of all landing in their
    market's task.  The clean rows are then hash-partitioned by
    ``market_id``, so the per-market windows downstream run without another
    exchange.
    """
    check_schema(snaps, SNAPSHOT_COLUMNS)
    typed = typed_rows(snaps).where(F.col("ts").isNotNull())
    return pick_latest(typed).repartition("market_id").select(*CLEAN_COLUMNS)


def merge_snapshot_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw records into a clean prices table.

    A batch record replaces the stored row of its key when it was ingested
    later, or at the same time with a larger ``snap_id``; new keys are added.
    Merging the same batch twice changes nothing, because the winner rule is
    a maximum.
    """
    check_schema(batch, SNAPSHOT_COLUMNS)
    incoming = typed_rows(batch).where(F.col("ts").isNotNull()).select(*CLEAN_COLUMNS)
    both = existing.select(*CLEAN_COLUMNS).unionByName(incoming)
    return pick_latest(both).repartition("market_id").select(*CLEAN_COLUMNS)


def split_at_cutoff(snaps: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Records ingested up to and including ``cutoff``, and those after it."""
    cut = F.lit(cutoff).cast("timestamp")
    return snaps.where(F.col("ingested_at") <= cut), snaps.where(F.col("ingested_at") > cut)
