"""Writing and reading job tables, and markers for completed stages.

Tables are Parquet folders written with ``mode("overwrite")``, so a rerun
replaces a partial or older output completely.  A stage is complete only
when its marker exists; the marker is removed before a stage starts and
written after its last table, so an interrupted stage is never mistaken for
a finished one.  Paths go through the Hadoop file system of the session, so
the same code works on a local disk or a shared cluster store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str) -> str:
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def write_and_read(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage."""
    write_table(df, root, name)
    return read_table(spark, root, name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, without drafts; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    names = [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []
    return [name for name in names if not name.startswith((".", "_"))]


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def write_text(spark: SparkSession, text: str, folder: str, name: str) -> None:
    """Write a small new file, which appears under its name only when it is complete."""
    fs, draft = _fs(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, _fs(spark, f"{folder}/{name}")[1]):
        raise RuntimeError(f"{folder}/{name} was written by someone else")


def table_complete(spark: SparkSession, root: str, name: str) -> bool:
    """A table folder that a finished write left behind."""
    return exists(spark, table_path(root, name) + "/_SUCCESS")


def marker_path(root: str, stage: str) -> str:
    return table_path(root, f"_stages/{stage}")


def mark_done(spark: SparkSession, root: str, stage: str, tables: list[str]) -> None:
    spark.createDataFrame([(stage, t) for t in tables], "stage string, table string") \
        .coalesce(1).write.mode("overwrite").json(marker_path(root, stage))


def clear_mark(spark: SparkSession, root: str, stage: str) -> None:
    """Remove this stage's own marker, written by an earlier run of the same job."""
    fs, p = _fs(spark, marker_path(root, stage))
    if fs.exists(p):
        fs.delete(p, True)


def stage_done(spark: SparkSession, root: str, stage: str) -> bool:
    """Marker present, and every table it lists was completely written."""
    if not exists(spark, marker_path(root, stage) + "/_SUCCESS"):
        return False
    tables = [r["table"] for r in spark.read.json(marker_path(root, stage)).collect()]
    return all(table_complete(spark, root, t) for t in tables)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small, reused intermediate into the shared checkpoint folder.

    Later references read the checkpoint instead of re-running the plan
    (and any Python groups in it); the lineage is cut, so a lost executor
    re-reads the files rather than recomputing from the raw feed.
    """
    from comove.session import shared_dir
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
