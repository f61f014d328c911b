"""Which of several written snapshots is the current one.

A snapshot goes to a folder of its own and is published only once it is complete,
by a row in a small table beside it.  The next run finds it there; what a stopped
run left unfinished is never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The dataset at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _latest(spark: SparkSession, root: str):
    published = read_or_none(spark, f"{root}/versions")
    return None if published is None else published.agg(F.max(F.struct("version", "folder"))).first()[0]


def current(spark: SparkSession, root: str) -> str | None:
    """Folder of the snapshot published last under ``root``, None before the first."""
    latest = _latest(spark, root)
    return latest and latest.folder


def publish(spark: SparkSession, root: str, folder: str) -> None:
    """Make a completely written snapshot folder the current one under ``root``."""
    latest = _latest(spark, root)
    row = spark.range(0, 1, 1, 1).select(F.lit(latest.version + 1 if latest else 1).cast("long").alias("version"), F.lit(folder).alias("folder"))
    row.write.mode("append").parquet(f"{root}/versions")


def published(spark: SparkSession, root: str) -> DataFrame | None:
    """Every snapshot folder published under ``root``, one row each; None before the first."""
    return read_or_none(spark, f"{root}/versions")
