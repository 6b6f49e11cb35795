"""CSV price files and wide day × column layouts.

Per-asset files: ``<root>/<market_id>/<asset>.csv`` with the header
``snapped_at,price,market_cap,total_volume``.  They are read in one
``spark.read.csv`` call with an explicit schema; ``enforceSchema=False`` makes
a file whose header differs an error, and a requested file that does not
exist is an error too.

Wide layouts hold one folder per market whose columns depend on the market
(its assets).  Spark's CSV writer needs one schema for all files, so each
market's lines and its single header line are rendered with built-in string
functions and written as text partitioned by ``market_id``; the reader pairs
every data line with the header of its market folder, so it does not depend
on which file of the folder a line landed in.  Headers, one short line a
market, are sent to the tasks that read the lines, which stay where they are.  Doubles are written with Spark's
exact decimal form, so they read back bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comove.functions.columns import parse_snap_day

M = "market_id"

PRICE_FILE_SCHEMA = T.StructType([
    T.StructField("snapped_at", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
])

DAY = "day"


def price_file_paths(root: str, listing: list[tuple[int, str]]) -> list[str]:
    """Paths of the files for requested (market_id, asset) pairs."""
    base = root.rstrip("/")
    return [f"{base}/{m}/{a}.csv" for m, a in listing]


def read_price_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """One row per data line: market from the folder, asset from the file name."""
    df = (spark.read.schema(PRICE_FILE_SCHEMA)
          .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
          .option("columnPruning", False)  # else only the needed columns' names are checked
          .csv(paths))
    path = F.col("_metadata.file_path")
    return df.select(
        F.regexp_extract(path, r"/(\d+)/[^/]+\.csv$", 1).cast("long").alias(M),
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1).alias("asset"),
        parse_snap_day("snapped_at").alias("ts"),
        F.col("price"))


def _day_text(ts: str) -> F.Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def _cell(value: F.Column) -> F.Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def write_wide(df: DataFrame, root: str, row_keys: list[str], column: str, value: str) -> None:
    """Overwrite one wide CSV per market: day, other row keys, one column per ``column`` value.

    ``df`` is long, with ``market_id``, ``ts``, ``row_keys`` (after ``ts``),
    ``column`` and ``value``.  Columns are in code-point order; an absent or
    null cell is empty.
    """
    extra = [k for k in row_keys if k != "ts"]
    names = df.groupBy(M).agg(F.array_sort(F.collect_set(column)).alias("_cols"))
    rows = (df.groupBy(M, "ts", *extra)
            .agg(F.map_from_entries(F.collect_list(F.struct(F.col(column), _cell(F.col(value))))).alias("_v"))
            .join(names, M))
    cells = F.transform("_cols", lambda c: F.coalesce(F.element_at("_v", c), F.lit("")))
    data = rows.select(M, F.lit(1).alias("_kind"), F.col("ts").alias("_ts"), *[F.col(k).alias(f"_{k}") for k in extra],
                       F.concat_ws(",", _day_text("ts"), *[F.col(k) for k in extra],
                                   F.array_join(cells, ",")).alias("value"))
    header = names.select(M, F.lit(0).alias("_kind"), F.lit(None).cast("timestamp").alias("_ts"),
                          *[F.lit(None).cast("string").alias(f"_{k}") for k in extra],
                          F.concat_ws(",", F.lit(DAY), *[F.lit(k) for k in extra],
                                      F.array_join("_cols", ",")).alias("value"))
    order = [M, "_kind", "_ts"] + [f"_{k}" for k in extra]
    (header.unionByName(data).repartition(M).sortWithinPartitions(*order)
     .select(M, "value").write.mode("overwrite").partitionBy(M).text(root))


def read_wide(spark: SparkSession, root: str, id_columns: int = 1) -> DataFrame:
    """Long rows ``(market_id, ts, key, name, cell)`` from files written by :func:`write_wide`.

    The first ``id_columns`` fields after the day are row keys; ``key`` holds
    the first of them (or null when there is none).  Each line is split and
    paired with the header of its market folder; empty cells become null.
    """
    lines = spark.read.text(root).select(M, F.split("value", ",", -1).alias("_f"))
    is_header = F.col("_f")[0] == DAY
    headers = lines.where(is_header).select(M, F.col("_f").alias("_h")).distinct()
    data = lines.where(~is_header)
    skip = id_columns
    key = F.col("_f")[1] if id_columns > 1 else F.lit(None).cast("string")
    joined = data.join(F.broadcast(headers), M).select(
        M, parse_snap_day(F.col("_f")[0]).alias("ts"), key.alias("key"),
        F.arrays_zip(F.slice("_h", skip + 1, F.size("_h")).alias("name"),
                     F.slice("_f", skip + 1, F.size("_f")).alias("cell")).alias("_z"))
    return joined.select(M, "ts", "key", F.inline("_z")).withColumn(
        "cell", F.when(F.col("cell") != "", F.col("cell")))


def read_wide_panel(spark: SparkSession, root: str) -> DataFrame:
    """A wide day × asset price file back to ``(market_id, ts, asset, price)``."""
    cells = read_wide(spark, root, id_columns=1)
    return cells.select(M, "ts", F.col("name").alias("asset"), F.col("cell").try_cast("double").alias("price"))


def read_matrix_series(spark: SparkSession, root: str) -> DataFrame:
    """A correlation matrix series, stacked (day, asset_a, assets...) or flat (day, columns...).

    Each market folder's header decides its layout: a second column named
    ``asset_a`` means stacked; otherwise every column after the day is a
    value column and ``asset_a`` is null.  Non-numeric cells read as null.
    """
    lines = spark.read.text(root).select(M, F.split("value", ",", -1).alias("_f"))
    headers = lines.where(F.col("_f")[0] == DAY).select(
        M, F.col("_f").alias("_h"), (F.col("_f")[1] == "asset_a").alias("_stacked")).distinct()
    data = lines.where(F.col("_f")[0] != DAY).join(F.broadcast(headers), M)
    start = F.when(F.col("_stacked"), 3).otherwise(2)
    zipped = F.arrays_zip(F.slice("_h", start, F.size("_h")).alias("name"), F.slice("_f", start, F.size("_f")).alias("cell"))
    out = data.select(M, parse_snap_day(F.col("_f")[0]).alias("ts"),
                      F.when(F.col("_stacked"), F.col("_f")[1]).alias("asset_a"), zipped.alias("_z"))
    return (out.select(M, "ts", "asset_a", F.inline("_z"))
            .select(M, "ts", "asset_a", F.col("name").alias("asset_b"),
                    F.when(F.col("cell") != "", F.col("cell")).try_cast("double").alias("corr")))


def write_matrix_series(series: DataFrame, root: str) -> None:
    """Overwrite a matrix series per market in the stacked layout."""
    write_wide(series, root, ["ts", "asset_a"], "asset_b", "corr")


def write_matrices(matrices: DataFrame, root: str) -> None:
    """Like :func:`write_matrix_series`, for a series with one matrix a row.

    Expects ``market_id, ts, assets, cells, is_first``, each market's rows in one
    partition, as :func:`comove.operators.correlation.rolling_matrices` returns
    them.  Each matrix becomes its lines in place, so no cell is shuffled.
    """
    def line(asset: F.Column, i: F.Column) -> F.Column:
        row = F.slice("cells", i * F.size("assets") + 1, F.size("assets"))
        return F.concat_ws(",", _day_text("ts"), asset, F.array_join(F.transform(row, _cell), ","))

    lines = F.array_join(F.transform("assets", line), "\n")
    header = F.concat_ws(",", F.lit(DAY), F.lit("asset_a"), F.array_join("assets", ","))
    (matrices.sortWithinPartitions(M, "ts")
     .select(M, F.when(F.col("is_first"), F.concat_ws("\n", header, lines)).otherwise(lines).alias("value"))
     .write.mode("overwrite").partitionBy(M).text(root))
