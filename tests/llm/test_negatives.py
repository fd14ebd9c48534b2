"""Hard negatives against all pairs, and the matrix product against plain multiplication."""

import numpy as np
import pytest

from gridcast.llm import negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 35), (70, 129, 67), (40, 0, 50)])
def test_product_is_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(7)
    for top in (300, 2**40):  # sums beyond 2 ** 53 can't go through floating point
        a, b = rng.integers(-top, top, (m, k)), rng.integers(-top, top, (k, n))
        assert (negatives.product(a, b) == a @ b).all()


def all_pairs(rows, positives=5, negatives=10):
    """``rows`` of (id, label, integer vector), worked out one anchor at a time."""
    found = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scores = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            inside = [(n, i) for n, i, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside[:negatives], 1)]
    return sorted(found)


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 12)).astype("float32")
    vectors[100:180] = vectors[100]  # many ties
    labels = rng.integers(0, 4, 300)
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(400 + 10 * i, [1.0, 2.0, -0.5 * i], i % 2) for i in range(6)]  # vectors of another length
    plain = [(i, c, np.floor(256 * np.array(v, "float32").astype(float)).astype(int)) for i, v, c in rows]
    odd = [(None, [1.0] * 12, 1), (500, None, 1), (510, [1.0] * 12, None), (520, [], 1), (530, [float("nan")] * 12, 1), (540, [None] * 12, 1), (550, [float("inf")] * 12, 1), rows[0]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, part int, asked string")
    monkeypatch.setattr(negatives, "BLOCK", 50)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    got = negatives.hard_negatives(table, "vec_id % 10 = 0")
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in got.collect()) == all_pairs(plain)
    assert negatives.hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0
