"""The per-market summary report as one long table.

Rows are ``(market_id, section, metric, subject, value)``.  Each section is
computed and written by a job of its own, from saved results that it loads
itself, so whatever goes wrong in one (a missing result, or an error that only
shows while its tasks run) leaves the others as they are.  The status table
says of every market and section whether it is 'done', 'empty' (no anchor
asset, no stress regime, a classifier that was skipped, ...) or 'failed', with
the error's message.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.functions.columns import correlation_band
from comove.operators import correlation, regimes, structure
from comove.plans import storage
from comove.plans.chain import DEFAULTS, Parameters
from comove.plans.results import read_result

M = "market_id"
REPORT = "market_id long, section string, metric string, subject string, value double"

log = logging.getLogger(__name__)

#: Gives the saved result of a name.
Reader = Callable[[str], DataFrame]


def _rows(df: DataFrame, metric: str, subject, value) -> DataFrame:
    return df.select(M, F.lit(metric).alias("metric"), subject.cast("string").alias("subject"),
                     F.col(value).cast("double").alias("value"))


def anchor_section(read: Reader, p: Parameters) -> list[DataFrame]:
    """How the anchor asset moves with its peers."""
    anchor = correlation.anchor_summary(read("report_matrix"), p.anchor_aliases)
    return [_rows(anchor, "most_correlated", F.col("most_peer"), "most_corr"),
            _rows(anchor, "least_correlated", F.col("least_peer"), "least_corr"),
            _rows(anchor, "mean_peer_correlation", F.col("anchor"), "mean_corr")]


def market_section(read: Reader, p: Parameters) -> list[DataFrame]:
    """The market's overall correlation and its band."""
    overall = correlation.market_correlation(read("report_matrix"))
    return [_rows(overall, "market_correlation", correlation_band("value"), "value")]


def regime_section(read: Reader, p: Parameters) -> list[DataFrame]:
    """Mean correlation in normal and stress days, and its rise."""
    summary = regimes.regime_summary(read("regime_correlation"), read("stress_flags"))
    return [_rows(summary, metric, F.lit(""), metric) for metric in ("normal_corr", "stress_corr", "increase")]


def cluster_section(read: Reader, p: Parameters) -> list[DataFrame]:
    """Cluster members, their silhouette and the first components' variance shares."""
    assets = read("report_matrix").select(M, F.col("asset_a").alias("asset"))
    members = structure.cluster_members(read("kmeans_clusters"), assets)
    shares = read("report_variance_shares")
    name = F.concat_ws(": ", F.col("cluster").cast("string"), F.col("members"))
    return [_rows(members, "size", name, "size"), _rows(read("silhouette"), "silhouette", F.lit(""), "score"),
            *(_rows(shares.where(F.col("component") == c), f"{c.lower()}_share", F.lit(""), "explained_variance_ratio")
              for c in ("PC1", "PC2"))]


def classifier_section(read: Reader, p: Parameters) -> list[DataFrame]:
    """Held-out accuracy of the stress classifier."""
    accuracy = read("classification_report").where(F.col("class_name") == "accuracy")
    return [_rows(accuracy, "accuracy", F.lit(""), "f1")]


SECTIONS = {"anchor": anchor_section, "market": market_section, "regime": regime_section,
            "cluster": cluster_section, "classifier": classifier_section}


def error_message(error: BaseException) -> str:
    """What the error behind a failed job says, without the stack traces of the jobs around it."""
    while (cause := getattr(error, "_cause", None) or error.__cause__) is not None:
        error = cause
    return str(getattr(error, "_desc", None) or error)


def write_report(spark: SparkSession, root: str, p: Parameters = DEFAULTS, sections: dict = SECTIONS) -> None:
    """Write ``market_report`` from the results saved in ``root``, and ``report_status`` beside it."""
    written, failures = [spark.createDataFrame([], REPORT)], []
    for section, build in sections.items():
        try:
            rows = reduce(DataFrame.unionByName, build(lambda name: read_result(spark, root, name), p))
            written.append(storage.write_and_read(spark, rows.withColumn("section", F.lit(section)),
                                                  root, f"report_sections/{section}"))
        except Exception as error:
            log.exception("report section %s failed", section)
            failures.append((section, error_message(error)))
    report = storage.write_and_read(spark, reduce(DataFrame.unionByName, written), root, "market_report")
    failed = spark.createDataFrame(failures, "section string, error string")
    found = report.select(M, "section").distinct().withColumn("found", F.lit(True))
    wanted = read_result(spark, root, "returns").select(M).distinct().withColumn(
        "section", F.explode(F.array(*map(F.lit, sections))))
    status = (F.when(F.col("error").isNotNull(), "failed").when(F.col("found"), "done").otherwise("empty"))
    storage.write_table(wanted.join(F.broadcast(failed), "section", "left").join(found, [M, "section"], "left")
                        .select(M, "section", status.alias("status"), "error"), root, "report_status")
