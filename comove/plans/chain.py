"""The analysis chain from raw snapshots, as lazily composed DataFrames.

Each builder takes the DataFrames it needs, so a job can start from the raw
feed or from tables an earlier job wrote.  Defaults follow the standard
analysis: 90-row rolling and 60-span weighted correlations, a 14-row downside
volatility with a 0.85 expanding quantile after 365 values, stress periods of
at least two days, five principal components, k = 2 clusters, a 100-tree
forest, a 0.35 probability cut-off, a 90-row beta and 10-day windows
around each stress start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.functions.columns import utc_midnight
from comove.operators import classify, correlation, features, panel, regimes, structure
from comove.sources.snapshots import clean_snapshots, read_table

M = "market_id"


@dataclass(frozen=True)
class Parameters:
    rolling_window: int = 90
    ewma_span: float = 60
    downside_window: int = 14
    stress_quantile: float = 0.85
    warm_up: int = 365
    min_stress_days: int = 2
    volatility_window: int = 30
    pca_components: int = 5
    report_components: int = 2
    clusters: int = 2
    cluster_starts: int = 10
    sweep_max_k: int = 6
    seed: int = 42
    test_share: float = 0.2
    trees: int = 100
    cutoff: float = 0.35
    anchor_aliases: tuple = ("corecoin",)
    beta_window: int = 90
    transition_days: int = 10


DEFAULTS = Parameters()


def snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "price_snaps")


def clean_prices(spark: SparkSession, tables: str) -> DataFrame:
    return clean_snapshots(snapshots(spark, tables))


def aligned_prices(clean: DataFrame) -> DataFrame:
    return panel.align_panel(clean)


def returns_from_clean(clean: DataFrame) -> DataFrame:
    return panel.returns_panel(clean)


def returns(spark: SparkSession, tables: str) -> DataFrame:
    return returns_from_clean(clean_prices(spark, tables))


def flags(rets: DataFrame, p: Parameters = DEFAULTS) -> DataFrame:
    return regimes.stress_flags(rets, p.downside_window, p.stress_quantile, p.warm_up)


def timeline(flag_rows: DataFrame, p: Parameters = DEFAULTS) -> DataFrame:
    return regimes.regime_timeline(flag_rows, p.min_stress_days)


def regime_correlation(rets: DataFrame, flag_rows: DataFrame) -> DataFrame:
    return regimes.regime_correlation(regimes.regime_returns(rets, flag_rows))


def regime_summary(rets: DataFrame, flag_rows: DataFrame) -> DataFrame:
    return regimes.regime_summary(regime_correlation(rets, flag_rows), flag_rows)


def rolling(rets: DataFrame, p: Parameters = DEFAULTS) -> DataFrame:
    return correlation.rolling_correlation(rets, p.rolling_window)


def ewma(rets: DataFrame, p: Parameters = DEFAULTS) -> DataFrame:
    return correlation.ewma_correlation(rets, p.ewma_span)


def report_matrix(rolling_series: DataFrame) -> DataFrame:
    """The summary report's matrix: time-averaged rolling correlation, symmetrised."""
    return correlation.symmetrize(correlation.mean_pair_correlation(rolling_series))


def feature_table(rolling_series: DataFrame, ewma_series: DataFrame) -> DataFrame:
    """Classifier features on the days both series have (their daily tables are inner-joined)."""
    r = correlation.asset_mean_correlation(rolling_series, "rolling")
    e = correlation.asset_mean_correlation(ewma_series, "ewma")
    return features.correlation_features(r, e)


def labelled_split(feature_rows: DataFrame, periods: DataFrame, p: Parameters = DEFAULTS) -> DataFrame:
    """Feature rows with their timeline label and train/test split."""
    labelled = features.label_by_intervals(feature_rows, periods).drop("window_id")
    return features.chronological_split(labelled, p.test_share)


def train(split_rows: DataFrame, p: Parameters = DEFAULTS) -> DataFrame:
    weights = features.balanced_weights(split_rows.where(F.col("split") == "train"))
    return classify.train_forests(split_rows, weights, p.trees, p.seed)


def held_out_report(trained: DataFrame, p: Parameters = DEFAULTS) -> DataFrame:
    scored = classify.threshold(classify.scores_of(trained), p.cutoff)
    return classify.classification_report(scored, "label", "prediction")


def score_truth_by_windows(predictions: DataFrame, windows: DataFrame) -> DataFrame:
    """External score predictions with truth from the analyst windows."""
    days = predictions.withColumn("ts", utc_midnight(F.col("score_day")))
    good, _ = features.clean_windows(windows)
    truth = features.label_by_intervals(days.select(M, "ts"), good)
    return days.join(truth.select(M, "ts", "label"), [M, "ts"])


def score_truth_by_timeline(predictions: DataFrame, periods: DataFrame) -> DataFrame:
    """External score predictions with truth from the detected regime timeline."""
    days = predictions.withColumn("ts", utc_midnight(F.col("score_day")))
    truth = features.label_by_intervals(days.select(M, "ts"), periods)
    return days.join(truth.select(M, "ts", "label"), [M, "ts"])


def static_matrix(rets: DataFrame) -> DataFrame:
    return correlation.correlation_matrix(rets)


def cluster_labels(matrix: DataFrame, p: Parameters = DEFAULTS) -> DataFrame:
    return structure.kmeans_clusters(matrix, p.clusters, p.cluster_starts, p.seed)
