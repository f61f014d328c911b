"""Spreading narrow inputs over the cluster before CPU-heavy steps.

A table stored as one large Parquet row group scans as a single partition, and
every expression above the scan then runs in one task.  ``spread`` deals the
rows round-robin over as many partitions as the cluster has cores, but only
when the input has fewer partitions than that; inputs that already scan in
parallel are left alone, so at scale it costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least one partition per core, round-robin, when it has fewer."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
