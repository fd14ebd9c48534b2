"""Nearest neighbours by counting collisions on random lines.

Vectors are projected on random lines, and each line keeps its projections in sorted order. A
window around the query's projection widens in steps on every line at once. Vectors close to the
query fall into the window on most lines, so a vector is compared with the query in full only once
it has been met on enough lines. The search ends when the wanted number of vectors lies within the
radius that the present window stands for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored, table

NEIGHBOURS = 10
LINES = 40
#: Lines on which a vector must be met. One at the radius is met on 87 of 100 lines.
LEAST_MET = 28
HALF_WINDOW = 1.5
WIDENING = 1.5
#: Vectors and queries that a task holds at a time. Each block of one side is sent to every block of
#: the other, so larger blocks mean fewer copies.
BLOCK, QUERY_BLOCK = 1 << 15, 1 << 15
SEED = 5


class LineIndex:
    """Vectors (one a row) in the order of their projections on each line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1], LINES))
        projected = self.vectors @ self.lines
        self.order = np.argsort(projected, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(projected.T, self.order, 1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, nearest first, ties by id."""
        at = query @ self.lines
        reach = np.maximum(at - self.sorted[:, 0], self.sorted[:, -1] - at).max() / HALF_WINDOW
        radius = max(reach / 64, np.finfo(float).tiny)
        met, full = np.zeros(len(self.ids), np.int64), self.ids == query_id
        wanted = min(k, len(self.ids) - int(full.sum()))
        found, distances = [np.empty(0, np.int64)], [np.empty(0)]
        low = high = np.array([np.searchsorted(line, x) for line, x in zip(self.sorted, at, strict=True)])
        while wanted:
            half = HALF_WINDOW * radius
            new_low = np.array([np.searchsorted(line, x - half, "left") for line, x in zip(self.sorted, at, strict=True)])
            new_high = np.array([np.searchsorted(line, x + half, "right") for line, x in zip(self.sorted, at, strict=True)])
            entered = [o[a:b] for o, a, b in zip(self.order, new_low, low, strict=True)] + [o[a:b] for o, a, b in zip(self.order, high, new_high, strict=True)]
            met += np.bincount(np.concatenate(entered), minlength=len(met))
            low, high = new_low, new_high
            everything = radius > reach
            near = np.flatnonzero(~full & ((met >= LEAST_MET) | everything))
            full[near] = True
            found.append(near)
            distances.append(np.sqrt(((self.vectors[near] - query) ** 2).sum(1)))
            if everything or (np.concatenate(distances) <= radius).sum() >= wanted:
                break
            radius *= WIDENING
        rows, far = np.concatenate(found), np.concatenate(distances)
        best = np.lexsort((rows, far))[:k]
        return self.ids[rows[best]], far[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS, block: int = BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score`` for each row of ``vectors(vec_id, embedding)`` that the
    SQL condition ``is_query`` holds for: its ``k`` nearest other vectors by Euclidean distance.

    Blocks of queries meet blocks of vectors, each with an index of its own, and a query keeps the
    nearest of what all blocks return. There are at least as many blocks as shuffle partitions. Rows without an id, and vectors that are null, empty, zero
    or hold a null, NaN or infinite component take no part. Only vectors of equal length are
    compared. Rows with the same id count once, with the greatest of their embeddings. Other
    columns are ignored."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    rows = stored(good.groupBy("vec_id").agg(F.max("embedding").alias("embedding")).withColumn("size", F.size("embedding")), "vectors")
    queries = rows.where(is_query)
    blocks = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // block))
    query_blocks = max(1, -(-queries.count() // query_block))

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    def search(those: pa.Table, asked: pa.Table) -> pa.Table:
        columns: list[list] = [[], [], []]
        if those.num_rows and asked.num_rows:
            index = LineIndex(those["vec_id"].to_numpy(), _matrix(those["embedding"]))
            for query_id, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["embedding"]), strict=True):
                ids, scores = index.search(query_id, query, k)
                for column, values in zip(columns, ([query_id] * len(ids), ids, scores), strict=True):
                    column.extend(values)
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    keys = ("size", "part", "asked")
    left = dealt(rows, "part", blocks, "asked", query_blocks).groupBy(*keys)
    right = dealt(queries, "asked", query_blocks, "part", blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), "vec_id % 100 = 0")
