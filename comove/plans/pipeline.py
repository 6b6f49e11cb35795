"""The full analysis as nine stages that each write their tables.

Stages run in order and each reads what earlier stages wrote, so every stage
starts from stored tables rather than a long lineage, and a rerun can reuse
any stage whose outputs are complete.  The stage loop itself is a fixed list
of nine steps; all data work inside a stage is Spark jobs.

ingest → returns → describe → correlations → regimes → pca → clustering →
classification → report
"""

from __future__ import annotations

import logging
import traceback

from pyspark.sql import DataFrame, SparkSession

from comove.operators import classify, correlation, panel, regimes, stats, structure
from comove.plans import chain, report, storage
from comove.plans.chain import DEFAULTS, Parameters
from comove.sources.snapshots import SNAPSHOT_COLUMNS, check_schema, clean_snapshots, quarantined

M = "market_id"

log = logging.getLogger(__name__)

STAGES = ["ingest", "returns", "describe", "correlations", "regimes", "pca", "clustering",
          "classification", "report"]

#: The stages whose tables each stage reads.
READS_FROM = {
    "ingest": (), "returns": ("ingest",), "describe": ("returns",), "correlations": ("returns",),
    "regimes": ("returns",), "pca": ("returns",), "clustering": ("returns", "describe"),
    "classification": ("correlations", "regimes"), "report": ("regimes", "clustering", "classification"),
}


def required_stages(last: str) -> list[str]:
    """``last`` and all stages that it depends on, in running order."""
    needed = {last}
    for stage in reversed(STAGES):
        if stage in needed:
            needed.update(READS_FROM[stage])
    return [stage for stage in STAGES if stage in needed]


def by_market(df: DataFrame) -> DataFrame:
    """Hash-partition a stored table by market once; later per-market steps reuse it."""
    return df.repartition(M)


def _read(spark, out, name, partition=True):
    df = storage.read_table(spark, out, name)
    return by_market(df) if partition else df


def stage_ingest(spark: SparkSession, tables: str, out: str, p: Parameters) -> list[str]:
    snaps = chain.snapshots(spark, tables)
    check_schema(snaps, SNAPSHOT_COLUMNS)
    storage.write_table(clean_snapshots(snaps), out, "clean_prices")
    storage.write_table(quarantined(snaps), out, "quarantine")
    return ["clean_prices", "quarantine"]


def stage_returns(spark, tables, out, p) -> list[str]:
    clean = _read(spark, out, "clean_prices")
    aligned = panel.fill_forward(panel.align_panel(clean))
    aligned = storage.write_and_read(spark, aligned, out, "aligned_prices")
    rets = panel.drop_incomplete(panel.simple_returns(by_market(aligned), fill=False))
    storage.write_table(rets, out, "returns")
    return ["aligned_prices", "returns"]


def stage_describe(spark, tables, out, p) -> list[str]:
    rets = _read(spark, out, "returns")
    storage.write_table(stats.summary_statistics(rets), out, "summary_statistics")
    storage.write_table(correlation.correlation_matrix(rets), out, "correlation_matrix")
    storage.write_table(stats.rolling_beta(rets, p.beta_window), out, "rolling_beta")
    return ["summary_statistics", "correlation_matrix", "rolling_beta"]


def stage_correlations(spark, tables, out, p) -> list[str]:
    rets = _read(spark, out, "returns")
    rolling = storage.write_and_read(spark, chain.rolling(rets, p), out, "rolling_correlation")
    storage.write_table(chain.report_matrix(rolling), out, "report_matrix")
    storage.write_table(chain.ewma(rets, p), out, "ewma_correlation")
    return ["rolling_correlation", "report_matrix", "ewma_correlation"]


def stage_regimes(spark, tables, out, p) -> list[str]:
    rets = _read(spark, out, "returns")
    storage.write_table(regimes.market_index(regimes.market_return(rets)), out, "market_index")
    flags = storage.write_and_read(spark, chain.flags(rets, p), out, "stress_flags")
    flags = by_market(flags)
    storage.write_table(flags.select(M, "ts", "downside_vol"), out, "downside_volatility")
    storage.write_table(chain.timeline(flags, p), out, "regime_timeline")
    tagged = regimes.regime_returns(rets, flags)
    storage.write_table(regimes.regime_correlation(tagged), out, "regime_correlation")
    vols = storage.write_and_read(spark, regimes.regime_volatility(tagged), out, "regime_volatility")
    storage.write_table(regimes.volatility_ratio(vols), out, "regime_volatility_ratio")
    return ["market_index", "stress_flags", "downside_volatility", "regime_timeline",
            "regime_correlation", "regime_volatility", "regime_volatility_ratio"]


def stage_pca(spark, tables, out, p) -> list[str]:
    rets = _read(spark, out, "returns")
    comps = storage.write_and_read(spark, structure.principal_components(rets, p.pca_components),
                                   out, "pca_components")
    storage.write_table(structure.variance_shares(comps), out, "pca_explained_variance")
    storage.write_table(structure.loadings(comps), out, "pca_loadings")
    return ["pca_components", "pca_explained_variance", "pca_loadings"]


def stage_clustering(spark, tables, out, p) -> list[str]:
    rets = _read(spark, out, "returns")
    aligned = _read(spark, out, "aligned_prices")
    matrix = _read(spark, out, "correlation_matrix")
    storage.write_table(stats.asset_order(rets), out, "asset_order")
    zero = panel.zero_filled_returns(panel.simple_returns(aligned, fill=False))
    shares = structure.variance_shares(structure.principal_components(zero, p.report_components))
    storage.write_table(shares, out, "report_variance_shares")
    labels = storage.write_and_read(spark, chain.cluster_labels(matrix, p), out, "kmeans_clusters")
    dist = structure.point_distances(matrix)
    storage.write_table(structure.silhouette_scores(dist, labels), out, "silhouette")
    sweep = storage.materialize(structure.kmeans_sweep(matrix, p.sweep_max_k, p.cluster_starts, p.seed))
    storage.write_table(structure.silhouette_scores(dist, sweep, keys=(M, "k"))
                        .select(M, "k", "score"), out, "silhouette_sweep")
    storage.write_table(structure.mds_map(correlation.correlation_distance(matrix), p.seed),
                        out, "mds_embedding")
    return ["asset_order", "report_variance_shares", "kmeans_clusters", "silhouette",
            "silhouette_sweep", "mds_embedding"]


def stage_classification(spark, tables, out, p) -> list[str]:
    rolling = _read(spark, out, "rolling_correlation")
    ewma = _read(spark, out, "ewma_correlation")
    periods = _read(spark, out, "regime_timeline")
    stress = regimes.stress_periods(_read(spark, out, "stress_flags"), p.min_stress_days)
    storage.write_table(regimes.regime_transition(rolling, stress, p.transition_days), out,
                        "correlation_regime_transition")
    feats = storage.write_and_read(spark, chain.feature_table(rolling, ewma), out, "correlation_features")
    split = chain.labelled_split(by_market(feats), periods, p)
    trained = storage.write_and_read(spark, chain.train(split, p), out, "forest_output")
    storage.write_table(classify.skipped_of(trained), out, "skipped_markets")
    storage.write_table(chain.held_out_report(trained, p), out, "classification_report")
    storage.write_table(classify.importances_of(trained), out, "feature_importance")
    return ["correlation_regime_transition", "correlation_features", "forest_output", "skipped_markets",
            "classification_report", "feature_importance"]


def stage_report(spark, tables, out, p) -> list[str]:
    report.write_report(spark, out, p)
    return ["market_report", "report_status"]


STAGE_FUNCTIONS = {
    "ingest": stage_ingest, "returns": stage_returns, "describe": stage_describe,
    "correlations": stage_correlations, "regimes": stage_regimes, "pca": stage_pca,
    "clustering": stage_clustering, "classification": stage_classification, "report": stage_report,
}


def run_stage(spark: SparkSession, stage: str, tables: str, out: str, p: Parameters = DEFAULTS) -> None:
    """Run one stage: clear its marker, overwrite its tables, then mark it done."""
    storage.clear_mark(spark, out, stage)
    written = STAGE_FUNCTIONS[stage](spark, tables, out, p)
    storage.mark_done(spark, out, stage, written)


def run_analysis(spark: SparkSession, tables: str, out: str, p: Parameters = DEFAULTS,
                 stages: list[str] | None = None) -> DataFrame:
    """Run the stages in order, stopping at the first one that raises.

    Returns ``(stage, position, status)`` with 'done', 'failed' or 'not run'.
    A failed stage's error is logged and stored as the table ``errors``.
    """
    statuses, failed = [], False
    for pos, stage in enumerate(stages or STAGES, start=1):
        if failed:
            statuses.append((stage, pos, "not run"))
            continue
        try:
            run_stage(spark, stage, tables, out, p)
            statuses.append((stage, pos, "done"))
        except Exception:
            log.exception("stage %s failed", stage)
            storage.write_table(spark.createDataFrame([(stage, traceback.format_exc())], "stage string, error string"),
                                out, "errors")
            failed = True
            statuses.append((stage, pos, "failed"))
    return spark.createDataFrame(statuses, "stage string, position int, status string")


def resume_analysis(spark: SparkSession, tables: str, out: str, p: Parameters = DEFAULTS) -> DataFrame:
    """Rerun after a stop: reuse complete stages, recompute the rest in order.

    A stage is reused only when its marker and all its tables are complete
    and no earlier stage was recomputed; partial outputs are overwritten.
    """
    statuses, recomputed = [], False
    for stage in STAGES:
        if not recomputed and storage.stage_done(spark, out, stage):
            statuses.append((stage, "reused"))
            continue
        recomputed = True
        run_stage(spark, stage, tables, out, p)
        statuses.append((stage, "computed"))
    return spark.createDataFrame(statuses, "stage string, status string")
