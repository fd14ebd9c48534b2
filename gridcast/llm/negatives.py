"""Hard negatives for training embeddings: rows of another label that lie nearly as close to an
anchor as its own positives do.

Anchors and candidates meet in tiles. Vectors are fixed-point integers, so a tile of inner products
is one exact integer matrix product, worked out with Strassen's seven half-size products. From every
tile an anchor keeps only its best few rows, and the best of these small lists are the best of all.
A first pass finds each anchor's positives; a second one finds, for each positive, the negatives
within the window of scores that the positive's own score opens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored

POSITIVES, NEGATIVES = 5, 10
#: A negative scores at least and at most so many hundredths of the positive's score.
LEAST, MOST = 30, 90
#: Components are rounded down to multiples of one part in SCALE.
SCALE = 256
#: Candidates and anchors that a task holds at a time, and anchors of one matrix product.
BLOCK, ANCHOR_BLOCK, TILE = 1 << 15, 1 << 13, 128
#: Candidates are not cut into smaller blocks than this to give every task some.
SMALL_BLOCK = 1 << 10
#: Matrices with a side of at most this length are multiplied directly.
LEAF = 32


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices (modulo 2 ** 64 where sums exceed 64 bits)."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _leaf_product(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, h = len(a) // 2, len(b) // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :h], b[:j, h:], b[j:, :h], b[j:, h:]
    out = np.zeros((2 * i, 2 * h), np.int64)
    c11, c12, c21, c22 = out[:i, :h], out[:i, h:], out[i:, :h], out[i:, h:]
    for left, right, plus, minus in (
        (a11 + a22, b11 + b22, (c11, c22), ()),
        (a21 + a22, b11, (c21,), (c22,)),
        (a11, b12 - b22, (c12, c22), ()),
        (a22, b21 - b11, (c11, c21), ()),
        (a11 + a12, b22, (c12,), (c11,)),
        (a21 - a11, b11 + b12, (c22,), ()),
        (a12 - a22, b21 + b22, (c11,), ()),
    ):
        part = product(left, right)
        for c in plus:
            c += part
        for c in minus:
            c -= part
    return out[:m, :n]


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Floating point is many times faster, and exact while every sum fits its 53 bits."""
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    if largest * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _first(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, ties in the order of ``rows``."""
    if len(rows) > k:
        least = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
        above, level = rows[scores[rows] > least], rows[scores[rows] == least]
        rows = np.concatenate((above, level[: k - len(above)]))
    return rows[np.argsort(-scores[rows], kind="stable")]


def _best_per_tile(rows: DataFrame, anchors: DataFrame, keys: list[str], choose, schema: str) -> DataFrame:
    """``choose(anchor, scores, ids, labels)`` for every anchor and every block of the rows that
    agree with it in ``keys``; it gives lists of the columns that follow ``anchor_id`` in ``schema``."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = rows.count()
    blocks, anchor_blocks = max(min(partitions, candidates // SMALL_BLOCK), -(-candidates // BLOCK)), -(-anchors.count() // ANCHOR_BLOCK)
    names = [column.split()[0] for column in schema.split(", ")]

    def dealt(side: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1)))
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1))).cast("int")).withColumn(other, everywhere)

    def search(those: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[list] = [[] for _ in names]
        if those.num_rows and asked.num_rows:
            those = those.sort_by("vec_id")
            ids, labels, points = those["vec_id"].to_numpy(), those["label"].to_numpy(), _matrix(those["point"]).T
            for start in range(0, asked.num_rows, TILE):
                tile = asked.slice(start, TILE)
                for anchor, scores in zip(tile.drop_columns("point").to_pylist(), product(_matrix(tile["point"]), points), strict=True):
                    columns = choose(anchor, scores, ids, labels)
                    for column, values in zip(found, [[anchor["vec_id"]] * len(columns[0]), *columns], strict=True):
                        column.extend(values)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, found, strict=True)})

    by = [*keys, "part", "asked"]
    left = dealt(rows, "part", blocks, "asked", anchor_blocks).groupBy(*by)
    return left.cogroup(dealt(anchors, "asked", anchor_blocks, "part", blocks).groupBy(*by)).applyInArrow(search, schema)


def _ranked(found: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST) -> DataFrame:
    """For each row of ``vectors(vec_id, embedding, label)`` that the SQL condition ``is_anchor``
    (on ``vec_id``) holds for, and each of its positives, the hardest negatives in the window.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. A score is
    the inner product of two vectors in steps of 1/256. Positives are the ``positives`` other rows of
    the anchor's label with the highest scores; negatives are the ``negatives`` highest of other
    labels whose score is between ``least`` and ``most`` hundredths of the positive's. Ties go to the
    smaller id. Positives below zero have no such window.

    Rows without an id, label or vector take no part, nor do empty vectors and those with a null, NaN
    or infinite component. Only vectors of equal length are compared. Rows with the same id count
    once, with the greatest label and then vector. Other columns are ignored. No rows give no rows."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (F.size("embedding") > 0)
    good = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where("vec_id is not null and label is not null").where(usable)
    once = good.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("kept"))
    point = F.transform("kept.embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = stored(once.select("vec_id", "kept.label", point.alias("point"), F.size("kept.embedding").alias("length")), "points")
    anchors = rows.where(is_anchor)

    def nearest_alike(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        best = _first(scores, np.flatnonzero(ids != anchor["vec_id"]), positives)
        return [ids[best], scores[best]]

    alike = _best_per_tile(rows, anchors, ["length", "label"], nearest_alike, "anchor_id long, positive_id long, positive_score long")
    alike = _ranked(alike, ["anchor_id"], "positive_score", "positive_id", positives).where("positive_score >= 0")
    windows = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("windows"))

    def within_windows(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[list]:
        found: list[list] = [[], [], [], []]
        other = labels != anchor["label"]
        for window in anchor["windows"]:
            score = window["positive_score"]
            low, high = -(-least * score // 100), most * score // 100
            best = _first(scores, np.flatnonzero(other & (scores >= low) & (scores <= high)), negatives)
            for column, values in zip(found, ([window["positive_id"]] * len(best), [score] * len(best), ids[best], scores[best]), strict=True):
                column.extend(values)
        return found

    asked = stored(anchors.join(windows, "vec_id"), "windows")
    found = _best_per_tile(rows, asked, ["length"], within_windows, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
