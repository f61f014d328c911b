"""Nearest vectors by counting collisions of random projections.

Vectors are dealt into blocks.  A block's index is a sorted array for each of a number
of random directions, holding its vectors' projections onto it.  Around a query's own
projections windows are opened in all arrays.  They widen step by step, as if all were
hashed anew with wider buckets, and a vector is compared with the query once it lies in
enough windows.  A query is done when enough vectors are found within the distance
that the windows stand for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import work_folder

PROJECTIONS = 96
#: Half the width of a window, as a multiple of the distance that it stands for.
HALF_WIDTH = 1.5
#: The chance of a vector at that distance to lie in a window: that of a normal variable within ``HALF_WIDTH``.
IN_WINDOW = 0.8664
#: Windows that a vector must lie in: one and a half standard deviations fewer than expected.
THRESHOLD = int(PROJECTIONS * IN_WINDOW - 1.5 * (PROJECTIONS * IN_WINDOW * (1 - IN_WINDOW)) ** 0.5)
#: How much windows widen at each step, and the number of steps up to the first estimate.
WIDENING, STEPS = 1.06, 8
#: Vectors of a block compared outright, which gives the first estimate.
PROBED = 256
#: Vectors in a block of the index, and queries that search it in one task.
BLOCK_ROWS, QUERY_ROWS = 8192, 65536
#: Queries whose windows are worked out together.
TOGETHER = 256
SEED = 20


class BlockIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1], PROJECTIONS))
        projected = (vectors @ self.directions).T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        # Equal vectors may differ in the last digits of their projections.
        self.slack = 1e-9 * np.abs(projected).max(initial=0)

    def _distances(self, query: np.ndarray, positions: np.ndarray | slice) -> np.ndarray:
        return np.sqrt(((self.vectors[positions] - query) ** 2).sum(axis=1))

    def _bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place of each query's window in each array."""
        at = lambda values, side: np.stack([np.searchsorted(row, v, side) for row, v in zip(self.sorted, values.T)], axis=1)
        return at(low, "left"), at(high, "right")

    def nearest(self, queries: np.ndarray, own: list[int | None], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the positions and distances of the ``k`` nearest vectors found.

        ``own`` has the position of each query in the block, if it is there: a query is
        no neighbour of itself.  Of equally near vectors, earlier ones come first.
        """
        size, probed = len(self.vectors), max(PROBED, 2 * k)
        distance = np.full((len(queries), size), np.inf)
        compared = np.zeros((len(queries), size), dtype=bool)
        compared[:, :probed] = True
        for i, query in enumerate(queries):
            distance[i, :probed] = self._distances(query, slice(probed))
            if own[i] is not None:
                distance[i, own[i]], compared[i, own[i]] = np.inf, True
        if size > probed:
            self._widen(queries, k, np.partition(distance[:, :probed], k - 1, axis=1)[:, k - 1], distance, compared)
        out = []
        for row in distance:
            found = np.flatnonzero(row <= np.partition(row, k - 1)[k - 1]) if size > k else np.arange(size)
            found = found[np.isfinite(row[found])]
            found = found[np.argsort(row[found], kind="stable")[:k]]
            out.append((found, row[found]))
        return out

    def _widen(self, queries: np.ndarray, k: int, farthest: np.ndarray, distance: np.ndarray, compared: np.ndarray) -> None:
        """Compare each query with the vectors that lie in enough of its windows.

        Within ``farthest`` ``k`` vectors are known already, so no search goes beyond it.
        """
        centre = queries @ self.directions
        hits = np.zeros(distance.shape, dtype=np.int64)
        low, high = self._bounds(centre, centre)
        high = low.copy()
        active = np.arange(len(queries))
        for step in reversed(range(STEPS)):
            reach = farthest[active] / WIDENING**step
            half = (HALF_WIDTH * reach + self.slack)[:, None]
            wider_low, wider_high = self._bounds(centre[active] - half, centre[active] + half)
            for i, query in enumerate(active):
                # Only what the windows gained is counted.
                gained = [row[a:b] for row, a, b in zip(self.order, wider_low[i].tolist(), low[query].tolist())]
                gained += [row[a:b] for row, a, b in zip(self.order, high[query].tolist(), wider_high[i].tolist())]
                hits[query] += np.bincount(np.concatenate(gained), minlength=hits.shape[1])
                fresh = np.flatnonzero((hits[query] >= THRESHOLD) & ~compared[query])
                distance[query, fresh] = self._distances(queries[query], fresh)
                compared[query, fresh] = True
            low[active], high[active] = wider_low, wider_high
            active = active[(distance[active] <= reach[:, None]).sum(axis=1) < k]
            if not len(active):
                return


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        index = index.sort_by("id")
        asked, found, distance = [], [], []
        if index.num_rows and queries.num_rows:
            place = {row: at for at, row in enumerate(index.column("row").to_pylist())}
            block = BlockIndex(_matrix(index.column("vector")))
            for start in range(0, queries.num_rows, TOGETHER):
                part = queries.slice(start, TOGETHER)
                rows = part.column("row").to_pylist()
                for row, (positions, apart) in zip(rows, block.nearest(_matrix(part.column("vector")), [place.get(row) for row in rows], k)):
                    asked += [row] * len(positions)
                    found += positions.tolist()
                    distance += apart.tolist()
        return pa.table({"row": pa.array(asked, pa.int64()), "id": index.column("id").take(pa.array(found, pa.int64())), "score": pa.array(distance, pa.float64())})

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return (query_id, rank, id, score): the ``k`` nearest vectors found for each query.

    ``is_query`` marks the rows that are queries; all other rows are searched for each
    of them.  ``score`` is the Euclidean distance.  Of equally near vectors, the one
    with the smaller id comes first.

    Rows without an id, and vectors that are null, all zero or hold null or non-finite
    components, take no part.  Vectors are only compared with those of their own
    length.  Rows that repeat an id are vectors, and queries, of their own.
    Each block of the index answers by itself, so a query meets every block once and
    brings back no more than ``k`` vectors from each.
    """
    spark, x = vectors.sparkSession, F.col(vector_col)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(x, lambda c: c != 0)
    usable = vectors.filter(F.col(id_col).isNotNull() & finite).select(F.col(id_col).alias("id"), x.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    # Numbered once and stored, so that every reader sees the same numbers.
    path = work_folder(spark, "neighbours")
    usable.select(F.monotonically_increasing_id().alias("row"), F.size("vector").alias("dims"), "*").write.parquet(path)
    stored = spark.read.parquet(path)
    parts = lambda count, rows: F.ceil(count / rows).cast("int")
    # One row for each length that vectors have: never more than the longest vector has components.
    sizes = F.broadcast(stored.groupBy("dims").agg(parts(F.count("*"), BLOCK_ROWS).alias("blocks"), parts(F.count_if("asks"), QUERY_ROWS).alias("shares")))
    dealt = lambda: spark.read.parquet(path).join(sizes, "dims")
    every = lambda count: F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))
    index = dealt().select("dims", "row", "id", "vector", F.pmod("row", "blocks").cast("int").alias("block"), every(F.col("shares")).alias("share"))
    queries = dealt().filter("asks").select("dims", "row", "vector", F.pmod("row", "shares").cast("int").alias("share"), every(F.col("blocks")).alias("block"))
    keys = ["dims", "block", "share"]
    kind = stored.schema["id"].dataType.simpleString()
    found = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_search(k), f"row long, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("row").orderBy("score", "id"))
    best = found.select("row", "id", "score", rank.alias("rank")).filter(F.col("rank") <= k)
    return best.join(stored.filter("asks").select("row", F.col("id").alias("query_id")), "row").select("query_id", "rank", F.col("id").alias(id_col), "score")
