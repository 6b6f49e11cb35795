"""Daily correlation features, regime labels and the chronological split.

Labels come from interval tables (the detected regime timeline, or analyst
windows).  Intervals are expanded to the days they cover and joined to the
days on (market, day), so no day is compared with intervals that miss it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.columns import SECONDS_PER_DAY, add_days, canonical_asset, days_between

M = "market_id"

FEATURES = ["rolling_mean", "ewma_mean", "mean_diff", "corr_dispersion",
            "rolling_mean_lag1", "rolling_mean_lag2", "rolling_mean_lag3", "corr_velocity"]

REGIME_KINDS = ("stress", "normal")


def common_timestamps(rolling: DataFrame, ewma: DataFrame) -> DataFrame:
    """(market, day) present in both correlation series, once each."""
    r = rolling.select(M, "ts").distinct()
    e = ewma.select(M, "ts").distinct()
    return r.join(e, [M, "ts"], "left_semi")


def _daily_means(asset_means: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per day: mean and sample std across the assets' mean correlations, on ``days`` if given."""
    kept = asset_means if days is None else asset_means.join(days, [M, "ts"], "left_semi")
    return kept.groupBy(M, "ts").agg(F.avg("mean_corr").alias("mean"),
                                     F.stddev_samp("mean_corr").alias("dispersion"))


def lag_features(rolling_means: DataFrame, days: DataFrame) -> DataFrame:
    """Value of each common day with its 1-, 2- and 3-row lags and one-row change."""
    daily = _daily_means(rolling_means, days).select(M, "ts", F.col("mean").alias("value"))
    w = Window.partitionBy(M).orderBy("ts")
    return daily.select(M, "ts", "value",
                        F.lag("value", 1).over(w).alias("lag1"), F.lag("value", 2).over(w).alias("lag2"),
                        F.lag("value", 3).over(w).alias("lag3"),
                        (F.col("value") - F.lag("value", 1).over(w)).alias("change"))


def correlation_features(rolling_means: DataFrame, ewma_means: DataFrame,
                         days: DataFrame | None = None) -> DataFrame:
    """The eight classifier features per market and common day; rows with a null dropped.

    The inner join of the two daily tables already keeps only the days both
    series have, so ``days`` is needed only to restrict them further; leaving
    it out spares a second evaluation of each series.
    """
    r = _daily_means(rolling_means, days).select(
        M, "ts", F.col("mean").alias("rolling_mean"), F.col("dispersion").alias("corr_dispersion"))
    e = _daily_means(ewma_means, days).select(M, "ts", F.col("mean").alias("ewma_mean"))
    w = Window.partitionBy(M).orderBy("ts")
    out = (r.join(e, [M, "ts"])
           .withColumn("mean_diff", F.col("rolling_mean") - F.col("ewma_mean"))
           .withColumn("rolling_mean_lag1", F.lag("rolling_mean", 1).over(w))
           .withColumn("rolling_mean_lag2", F.lag("rolling_mean", 2).over(w))
           .withColumn("rolling_mean_lag3", F.lag("rolling_mean", 3).over(w))
           .withColumn("corr_velocity", F.col("rolling_mean") - F.col("rolling_mean_lag1")))
    return out.select(M, "ts", *FEATURES).na.drop(subset=FEATURES)


def label_by_intervals(days: DataFrame, intervals: DataFrame, day_col: str = "ts",
                       default: str = "normal") -> DataFrame:
    """Kind of the interval of the same market with start <= day <= end, else ``default``.

    ``intervals`` has ``market_id, kind, start_ts, end_ts`` and optional
    priority columns ``created_at`` and ``window_id``; on overlap the
    latest ``created_at`` and then the largest ``window_id`` win.  A null
    ``end_ts`` is open-ended.  Days are UTC midnights.

    Each interval is expanded to the midnights it covers, clipped to the span
    of its market's days (which also closes an open end), and joined to the
    days on (market, day).  That is an equality join: a day meets only the
    intervals that contain it, and the work is linear in the covered days.
    """
    cols = intervals.columns
    created = F.col("created_at") if "created_at" in cols else F.lit(None).cast("timestamp")
    wid = F.col("window_id") if "window_id" in cols else F.lit(None).cast("long")
    iv = intervals.select(M, F.col("kind").alias("_kind"), F.col("start_ts").alias("_s"),
                          F.col("end_ts").alias("_e"), created.alias("_c"), wid.alias("_w"))
    d = days.select(M, day_col).distinct()
    span = d.groupBy(M).agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    first = F.greatest(_midnight_on_or_after(F.col("_s")), F.col("_lo"))
    last = F.least(F.coalesce(F.col("_e"), F.col("_hi")), F.col("_hi"))
    covered = (iv.join(span, M)
               .withColumn("_from", first)
               .withColumn("_n", days_between("_from", last))
               .where(F.col("_n") >= 0)
               .withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_n").cast("int"))))
               .select(M, add_days("_from", F.col("_k")).alias(day_col), "_kind", "_c", "_w"))
    best = (covered.join(d, [M, day_col], "left_semi")
            .groupBy(M, day_col)
            .agg(F.max(F.struct(F.col("_c").alias("c"), F.col("_w").alias("w"), F.col("_kind").alias("k")))
                 .alias("_b")))
    return (days.join(best, [M, day_col], "left")
            .withColumn("label", F.coalesce(F.col("_b.k"), F.lit(default)))
            .withColumn("window_id", F.col("_b.w")).drop("_b"))


def _midnight_on_or_after(ts: F.Column) -> F.Column:
    return F.timestamp_seconds(F.ceil(F.unix_seconds(ts) / SECONDS_PER_DAY) * SECONDS_PER_DAY)


def clean_windows(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Analyst windows with a canonical kind, and the rejected ones with a reason.

    A window is rejected when its kind is not 'stress' or 'normal' after
    trimming and lower-casing, or when it ends before it starts.
    """
    kind = canonical_asset("kind")
    marked = windows.withColumn("kind", kind).withColumn(
        "reason",
        F.when(F.col("kind").isNull() | ~F.col("kind").isin(*REGIME_KINDS), F.lit("unknown kind"))
        .when(F.col("end_ts").isNotNull() & (F.col("end_ts") < F.col("start_ts")), F.lit("end before start")))
    good = marked.where(F.col("reason").isNull()).drop("reason")
    return good, marked.where(F.col("reason").isNotNull())


def label_days_by_window(days: DataFrame, windows: DataFrame) -> DataFrame:
    """Label each market day from the analyst windows covering it."""
    good, _ = clean_windows(windows)
    labelled = label_by_intervals(days.select(M, "ts"), good)
    return labelled.select(M, "ts", "label", "window_id")


def chronological_split(df: DataFrame, test_size: float = 0.2) -> DataFrame:
    """The last ceil(test_size · n) rows of each market are 'test', the rest 'train'."""
    w = Window.partitionBy(M).orderBy("ts")
    n = F.count(F.lit(1)).over(Window.partitionBy(M))
    n_test = F.ceil(n * F.lit(test_size) - F.lit(1e-9))
    split = F.when(F.row_number().over(w) > n - n_test, "test").otherwise("train")
    return df.withColumn("split", split)


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Weight n / (classes · class size) per training row of each market."""
    n = F.count(F.lit(1)).over(Window.partitionBy(M))
    per_class = F.count(F.lit(1)).over(Window.partitionBy(M, label))
    classes = F.size(F.collect_set(label).over(Window.partitionBy(M)))
    return train.withColumn("weight", n / (classes * per_class))
