"""Named analysis queries over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
(``price_snaps``, ``markets``, ``regime_windows``, ``stress_scores``) and
returns a DataFrame.  Job-style queries also write their tables into a fresh
folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.functions.columns import correlation_band as band_of
from comove.operators import classify, correlation as corr_ops, features as feat_ops
from comove.operators import group_changes, groupings, network, panel, point_in_time as pit, portfolio
from comove.operators import regimes as reg_ops, stats, structure
from comove.plans import chain, pipeline, results, storage
from comove.plans.chain import DEFAULTS
from comove.session import run_dir
from comove.sources import snapshots as snap_ops
from comove.sources.ticks import hourly_prices

M = "market_id"


# -- ingestion ---------------------------------------------------------------

def normalize_prices(spark: SparkSession, tables: str) -> DataFrame:
    return snap_ops.normalize_prices(chain.snapshots(spark, tables))


def ingest_price_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    out = run_dir(spark, "ingest")
    pipeline.run_stage(spark, "ingest", tables, out)
    return storage.read_table(spark, out, "clean_prices")


# -- panel -----------------------------------------------------------------------

def _clean(spark, tables):
    return chain.clean_prices(spark, tables)


def align_panel(spark: SparkSession, tables: str) -> DataFrame:
    return panel.align_panel(_clean(spark, tables))


def fill_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return panel.fill_gaps(panel.align_panel(_clean(spark, tables)))


def simple_returns(spark: SparkSession, tables: str) -> DataFrame:
    return panel.simple_returns(panel.align_panel(_clean(spark, tables)))


def drop_incomplete_days(spark: SparkSession, tables: str) -> DataFrame:
    return panel.drop_incomplete(simple_returns(spark, tables))


def history_loss_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Assets that shorten their market's common history, and by how many days."""
    return panel.history_losses(_clean(spark, tables))


def zero_filled_returns(spark: SparkSession, tables: str) -> DataFrame:
    return panel.zero_filled_returns(storage.materialize(simple_returns(spark, tables)))


def build_returns_panel(spark: SparkSession, tables: str) -> DataFrame:
    out = run_dir(spark, "returns")
    for stage in ("ingest", "returns"):
        pipeline.run_stage(spark, stage, tables, out)
    return storage.read_table(spark, out, "returns")


def wide_panel_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the aligned price panel as wide per-market files (twice) and read it back."""
    from comove.sources import files
    out = run_dir(spark, "wide")
    for stage in ("ingest", "returns"):
        pipeline.run_stage(spark, stage, tables, out)
    aligned = storage.read_table(spark, out, "aligned_prices")
    path = storage.table_path(out, "wide_prices")
    files.write_wide(aligned, path, ["ts"], "asset", "price")
    files.write_wide(aligned, path, ["ts"], "asset", "price")
    return files.read_wide_panel(spark, path)


def _returns(spark, tables):
    return chain.returns(spark, tables)


def _returns_once(spark, tables):
    """Returns computed once and checkpointed, for queries that read them more than once."""
    return storage.materialize(chain.returns(spark, tables))


# -- statistics --------------------------------------------------------------

def summary_statistics(spark: SparkSession, tables: str) -> DataFrame:
    return stats.summary_statistics(_returns(spark, tables))


def approx_return_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    return stats.approx_return_quartiles(_returns(spark, tables))


def rolling_volatility(spark: SparkSession, tables: str) -> DataFrame:
    return stats.rolling_volatility(_returns(spark, tables), DEFAULTS.volatility_window)


def rolling_beta(spark: SparkSession, tables: str) -> DataFrame:
    """Each asset's rolling sensitivity to its market's equal-weight return."""
    return stats.rolling_beta(_returns(spark, tables), DEFAULTS.beta_window)


def asset_order(spark: SparkSession, tables: str) -> DataFrame:
    return stats.asset_order(_returns(spark, tables))


# -- correlation -------------------------------------------------------------

def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return corr_ops.correlation_matrix(_returns(spark, tables))


def rolling_correlation(spark: SparkSession, tables: str) -> DataFrame:
    return chain.rolling(_returns(spark, tables))


def ewma_correlation(spark: SparkSession, tables: str) -> DataFrame:
    return chain.ewma(_returns(spark, tables))


def mean_pair_correlation(spark: SparkSession, tables: str) -> DataFrame:
    return corr_ops.mean_pair_correlation(rolling_correlation(spark, tables))


def symmetrize(spark: SparkSession, tables: str) -> DataFrame:
    return chain.report_matrix(rolling_correlation(spark, tables))


def asset_mean_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Mean correlation of each asset and day in both series, 'rolling' and 'ewma'."""
    _, rolling, ewma = _series(spark, tables)
    return (corr_ops.asset_mean_correlation(rolling, "rolling")
            .unionByName(corr_ops.asset_mean_correlation(ewma, "ewma")))


def market_correlation(spark: SparkSession, tables: str) -> DataFrame:
    return corr_ops.market_correlation(symmetrize(spark, tables))


def correlation_band(spark: SparkSession, tables: str) -> DataFrame:
    return market_correlation(spark, tables).withColumn("band", band_of("value"))


def anchor_summary(spark: SparkSession, tables: str) -> DataFrame:
    return corr_ops.anchor_summary(symmetrize(spark, tables), DEFAULTS.anchor_aliases)


def anchor_peers(spark: SparkSession, tables: str) -> DataFrame:
    return corr_ops.anchor_peers(symmetrize(spark, tables), DEFAULTS.anchor_aliases)


def extreme_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return corr_ops.extreme_pairs(symmetrize(spark, tables))


def correlation_distance(spark: SparkSession, tables: str) -> DataFrame:
    return corr_ops.correlation_distance(correlation_matrix(spark, tables))


# -- regimes -----------------------------------------------------------------

def market_return(spark: SparkSession, tables: str) -> DataFrame:
    return reg_ops.market_return(_returns(spark, tables))


def market_index(spark: SparkSession, tables: str) -> DataFrame:
    return reg_ops.market_index(market_return(spark, tables))


def downside_returns(spark: SparkSession, tables: str) -> DataFrame:
    return reg_ops.downside_returns(market_return(spark, tables))


def downside_volatility(spark: SparkSession, tables: str) -> DataFrame:
    return reg_ops.downside_volatility(downside_returns(spark, tables), DEFAULTS.downside_window)


def expanding_quantile(spark: SparkSession, tables: str) -> DataFrame:
    return reg_ops.expanding_quantile(downside_volatility(spark, tables), DEFAULTS.stress_quantile,
                                      DEFAULTS.warm_up)


def stress_flags(spark: SparkSession, tables: str) -> DataFrame:
    return chain.flags(_returns(spark, tables))


def intraday_stress_job(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly stress flags from raw ticks; an hour counts when every asset of the market has a price."""
    prices = hourly_prices(snap_ops.read_table(spark, tables, "intraday_prices"))
    return chain.flags(chain.returns_from_clean(prices))


def point_in_time_stress_flags(spark: SparkSession, tables: str) -> DataFrame:
    """The stress flag known at the end of each day beside the one known today."""
    typed = snap_ops.typed_rows(chain.snapshots(spark, tables))
    versions = storage.materialize(pit.record_versions(typed, snap_ops.pick_latest))
    known = pit.known_flags(versions, DEFAULTS.downside_window, DEFAULTS.stress_quantile, DEFAULTS.warm_up)
    return pit.compare_with_final(known, chain.flags(chain.returns_from_clean(snap_ops.pick_latest(versions))))


def read_saved_results(spark: SparkSession, tables: str) -> DataFrame:
    """Save the regime correlations and volatilities, and load them again as a report would."""
    out = run_dir(spark, "saved")
    rets = _returns_once(spark, tables)
    tagged = storage.materialize(reg_ops.regime_returns(rets, chain.flags(rets)))
    storage.write_table(reg_ops.regime_correlation(tagged), out, "regime_correlation")
    storage.write_table(reg_ops.regime_volatility(tagged), out, "regime_volatility")
    cells, _ = results.regime_results(spark, out)
    return cells


def _flags_once(spark, tables):
    """Flags computed once and checkpointed, for queries that read them more than once."""
    return storage.materialize(stress_flags(spark, tables))


def stress_periods(spark: SparkSession, tables: str) -> DataFrame:
    return reg_ops.stress_periods(stress_flags(spark, tables), DEFAULTS.min_stress_days)


def normal_periods(spark: SparkSession, tables: str) -> DataFrame:
    flags = _flags_once(spark, tables)
    return reg_ops.normal_periods(reg_ops.stress_periods(flags, DEFAULTS.min_stress_days), flags)


def regime_timeline(spark: SparkSession, tables: str) -> DataFrame:
    return chain.timeline(_flags_once(spark, tables))


def regime_returns(spark: SparkSession, tables: str) -> DataFrame:
    rets = _returns_once(spark, tables)
    return reg_ops.regime_returns(rets, chain.flags(rets))


def regime_correlation(spark: SparkSession, tables: str) -> DataFrame:
    return reg_ops.regime_correlation(regime_returns(spark, tables))


def regime_volatility(spark: SparkSession, tables: str) -> DataFrame:
    return reg_ops.regime_volatility(regime_returns(spark, tables))


def regime_counts(spark: SparkSession, tables: str) -> DataFrame:
    flags = _flags_once(spark, tables)
    return reg_ops.regime_counts(flags, reg_ops.stress_periods(flags, DEFAULTS.min_stress_days))


def correlation_difference(spark: SparkSession, tables: str) -> DataFrame:
    return reg_ops.correlation_difference(regime_correlation(spark, tables))


def regime_volatility_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Assets ranked per market by how much their volatility rises on stress days."""
    return reg_ops.volatility_ratio(regime_volatility(spark, tables))


def correlation_regime_transition(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rolling correlation just before and just after each stress period starts."""
    rets = _returns_once(spark, tables)
    stress = reg_ops.stress_periods(chain.flags(rets), DEFAULTS.min_stress_days)
    return reg_ops.regime_transition(chain.rolling(rets), stress, DEFAULTS.transition_days)


def regime_summary(spark: SparkSession, tables: str) -> DataFrame:
    rets = _returns_once(spark, tables)
    return chain.regime_summary(rets, chain.flags(rets))


def diversification_under_stress(spark: SparkSession, tables: str) -> DataFrame:
    """Volatility of minimum-variance and equal weights per regime; both daily return series are written."""
    rets = _returns_once(spark, tables)
    series = storage.write_and_read(spark, portfolio.portfolio_returns(rets, DEFAULTS.rolling_window),
                                    run_dir(spark, "diversification"), "portfolio_returns")
    return portfolio.volatility_by_regime(series, chain.flags(rets))


# -- features and classification -----------------------------------------

def _series(spark, tables):
    rets = _returns_once(spark, tables)
    return rets, chain.rolling(rets), chain.ewma(rets)


def common_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    _, rolling, ewma = _series(spark, tables)
    return feat_ops.common_timestamps(rolling, ewma)


def lag_features(spark: SparkSession, tables: str) -> DataFrame:
    _, rolling, ewma = _series(spark, tables)
    days = feat_ops.common_timestamps(rolling, ewma)
    return feat_ops.lag_features(corr_ops.asset_mean_correlation(rolling, "rolling"), days)


def correlation_features(spark: SparkSession, tables: str) -> DataFrame:
    _, rolling, ewma = _series(spark, tables)
    out = run_dir(spark, "features")
    return storage.write_and_read(spark, chain.feature_table(rolling, ewma), out, "correlation_features")


def _labelled(spark, tables):
    rets, rolling, ewma = _series(spark, tables)
    feats = storage.materialize(chain.feature_table(rolling, ewma))
    periods = storage.materialize(chain.timeline(chain.flags(rets)))
    return feats, periods


def label_features_by_regime(spark: SparkSession, tables: str) -> DataFrame:
    feats, periods = _labelled(spark, tables)
    return feat_ops.label_by_intervals(feats.select(M, "ts"), periods).select(M, "ts", "label")


def chronological_split(spark: SparkSession, tables: str) -> DataFrame:
    feats, periods = _labelled(spark, tables)
    return chain.labelled_split(feats, periods).select(M, "ts", "label", "split")


def balanced_weights(spark: SparkSession, tables: str) -> DataFrame:
    feats, periods = _labelled(spark, tables)
    train = chain.labelled_split(feats, periods).where(F.col("split") == "train")
    return feat_ops.balanced_weights(train).select(M, "ts", "label", "weight")


def _trained(spark, tables):
    feats, periods = _labelled(spark, tables)
    out = run_dir(spark, "forest")
    trained = storage.write_and_read(spark, chain.train(chain.labelled_split(feats, periods)), out, "forest_output")
    storage.write_table(classify.skipped_of(trained), out, "skipped_markets")
    return trained


def regime_classifier(spark: SparkSession, tables: str) -> DataFrame:
    return classify.scores_of(_trained(spark, tables))


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    return classify.importances_of(_trained(spark, tables))


def label_days_by_window(spark: SparkSession, tables: str) -> DataFrame:
    windows = snap_ops.read_table(spark, tables, "regime_windows")
    _, rejected = feat_ops.clean_windows(windows)
    storage.write_table(rejected, run_dir(spark, "windows"), "rejected_windows")
    return feat_ops.label_days_by_window(storage.materialize(market_return(spark, tables)), windows)


def threshold_predictions(spark: SparkSession, tables: str) -> DataFrame:
    return classify.threshold_predictions(snap_ops.read_table(spark, tables, "stress_scores"), DEFAULTS.cutoff)


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    preds = threshold_predictions(spark, tables)
    windows = snap_ops.read_table(spark, tables, "regime_windows")
    return classify.classification_report(chain.score_truth_by_windows(preds, windows))


def score_evaluation_vs_detected(spark: SparkSession, tables: str) -> DataFrame:
    preds = threshold_predictions(spark, tables)
    periods = regime_timeline(spark, tables)
    return classify.classification_report(chain.score_truth_by_timeline(preds, periods))


# -- structure ---------------------------------------------------------------

def pca_explained_variance(spark: SparkSession, tables: str) -> DataFrame:
    return structure.variance_shares(structure.principal_components(_returns(spark, tables), DEFAULTS.pca_components))


def pca_loadings(spark: SparkSession, tables: str) -> DataFrame:
    return structure.loadings(structure.principal_components(_returns(spark, tables), DEFAULTS.pca_components))


def report_variance_shares(spark: SparkSession, tables: str) -> DataFrame:
    zero = zero_filled_returns(spark, tables)
    return structure.variance_shares(structure.principal_components(zero, DEFAULTS.report_components))


def kmeans_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return chain.cluster_labels(correlation_matrix(spark, tables))


def _static_matrix(spark, tables):
    return storage.materialize(correlation_matrix(spark, tables))


def silhouette(spark: SparkSession, tables: str) -> DataFrame:
    matrix = _static_matrix(spark, tables)
    labels = storage.materialize(chain.cluster_labels(matrix))
    return structure.silhouette_scores(structure.point_distances(matrix), labels)


def silhouette_sweep(spark: SparkSession, tables: str) -> DataFrame:
    matrix = _static_matrix(spark, tables)
    sweep = storage.materialize(
        structure.kmeans_sweep(matrix, DEFAULTS.sweep_max_k, DEFAULTS.cluster_starts, DEFAULTS.seed))
    return (structure.silhouette_scores(structure.point_distances(matrix), sweep, keys=(M, "k"))
            .select(M, "k", "score"))


def compare_clustering_methods(spark: SparkSession, tables: str) -> DataFrame:
    """Two groups of assets per market and method, with the silhouette that says which split is clearest."""
    matrix = _static_matrix(spark, tables)
    labels = storage.materialize(groupings.two_groups(matrix, DEFAULTS.cluster_starts, DEFAULTS.seed))
    return groupings.compare_groupings(matrix, labels)


def correlation_network_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of price series, over all markets, that links of high correlation connect."""
    return network.correlation_network(chain.returns(spark, tables))


def group_changes_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each market's two groups of assets at every quarter's end, and how much of its company each asset kept."""
    rolling = chain.rolling(chain.returns(spark, tables))
    return group_changes.group_changes(rolling, DEFAULTS.clusters, DEFAULTS.cluster_starts, DEFAULTS.seed)


def mds_embedding(spark: SparkSession, tables: str) -> DataFrame:
    dist = correlation_distance(spark, tables)
    return structure.mds_map(dist, DEFAULTS.seed).select(M, "asset", "dim1", "dim2")


def cluster_members(spark: SparkSession, tables: str) -> DataFrame:
    rets = _returns_once(spark, tables)
    labels = chain.cluster_labels(corr_ops.correlation_matrix(rets))
    assets = corr_ops.mean_pair_correlation(chain.rolling(rets)).select(M, F.col("asset_a").alias("asset"))
    return structure.cluster_members(labels, assets)


# -- jobs --------------------------------------------------------------------

def _run_until(spark, tables, name, last, table):
    """Run a stage after those it reads from, and return one of its tables."""
    out = run_dir(spark, name)
    for stage in pipeline.required_stages(last):
        pipeline.run_stage(spark, stage, tables, out)
    return storage.read_table(spark, out, table)


def describe_returns_job(spark: SparkSession, tables: str) -> DataFrame:
    return _run_until(spark, tables, "describe", "describe", "summary_statistics")


def correlation_series_job(spark: SparkSession, tables: str) -> DataFrame:
    return _run_until(spark, tables, "correlations", "correlations", "rolling_correlation")


def regime_detection_job(spark: SparkSession, tables: str) -> DataFrame:
    return _run_until(spark, tables, "regimes", "regimes", "regime_timeline")


def pca_job(spark: SparkSession, tables: str) -> DataFrame:
    return _run_until(spark, tables, "pca", "pca", "pca_explained_variance")


def clustering_job(spark: SparkSession, tables: str) -> DataFrame:
    return _run_until(spark, tables, "clustering", "clustering", "kmeans_clusters")


def regime_classification_job(spark: SparkSession, tables: str) -> DataFrame:
    return _run_until(spark, tables, "classification", "classification", "classification_report")


def market_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return _run_until(spark, tables, "report", "report", "market_report")


def full_analysis_run(spark: SparkSession, tables: str) -> DataFrame:
    return pipeline.run_analysis(spark, tables, run_dir(spark, "analysis"))

