"""Centroid clustering that keeps a matrix of dot products and only updates it.

Vectors are made of integers, so dot products with the centroids are exact.  They
are stored with each vector.  When centroids move, a product changes by the vector's
components where the centroid changed, times the change; all other components are
left out.  The nearest centroid follows from the products and the centroids' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import work_folder

#: Components beyond this count as this, so that all products fit in 64 bits.
LARGEST = 1 << 26


def _whole_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with integer components, of the rows whose vector is complete."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limited = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")
    usable = vectors.filter((F.size(vector_col) == dims) & finite)
    return usable.select(F.col(id_col).alias("id"), F.transform(vector_col, limited).alias("vector"))


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _assign(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Bring the products from centroids ``old`` to ``new`` and choose each vector's nearest one."""
    moved = [(c, np.flatnonzero(new[c] != old[c])) for c in range(len(new))]
    lengths = (new * new).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, products = _matrix(batch.column("vector"), batch.num_rows), _matrix(batch.column("products"), batch.num_rows)
            for centroid, changed in moved:
                if len(changed):
                    products[:, centroid] += vectors[:, changed] @ (new[centroid] - old[centroid])[changed]
            apart = lengths - 2 * products
            nearest = apart.argmin(axis=1)
            distance = apart[np.arange(len(apart)), nearest] + (vectors * vectors).sum(axis=1)
            starts = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(new), pa.int32())
            columns = [batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(starts, pa.array(products.ravel())), pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "products", "cluster", "distance"])

    id_type = state.schema["id"].dataType.simpleString()
    return state.select("id", "vector", "products").mapInArrow(run, f"id {id_type}, vector array<int>, products array<long>, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return (id, cluster, distance, cluster_inertia, inertia, centroid), one row per usable vector.

    A component x counts as floor(``scale`` * x).  The first centroids are the vectors
    whose ids have the smallest hashes; each round then assigns all vectors to the
    nearest centroid, ties to the one with the smaller number, and moves the centroids
    to the floor of their vectors' means.  A centroid without vectors stays.

    Vectors that are null, of another length, or hold null or non-finite components
    are left out.  Repeated rows count as often as they occur, also those without an
    id.  With fewer vectors than ``clusters`` there are as many centroids as vectors.
    Sums too large for 64 bits are null.  Each round's products are written to the
    session's shared folder; only centroids and their sums reach the driver.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "clusters")
    whole = _whole_vectors(vectors, dims, scale, id_col, vector_col)
    by_hash = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    first = whole.select(by_hash.alias("hash"), "vector").orderBy("hash", "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], dtype=np.int64).reshape(-1, dims)
    state, before = whole.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids))), np.zeros_like(centroids)
    for number in range(rounds + 1):
        _assign(state, before, centroids).write.parquet(f"{folder}/{number}")
        state, before = spark.read.parquet(f"{folder}/{number}"), centroids.copy()
        if number < rounds:
            sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(dims)]
            for row in state.groupBy("cluster").agg(F.count("*").alias("size"), *sums).collect():
                centroids[row.cluster] = [row[f"s{i}"] // row["size"] for i in range(dims)]
    inertia = state.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    total = sum(row.cluster_inertia for row in inertia) if all(row.cluster_inertia is not None for row in inertia) else None
    total = total if total is not None and total < 1 << 63 else None
    facts = [(row.cluster, row.cluster_inertia, total, centroids[row.cluster].tolist()) for row in inertia]
    described = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    # One row per centroid, so it is always small enough to send everywhere.
    return state.join(F.broadcast(described), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
