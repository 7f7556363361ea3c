"""Hard negatives against a plain search over all pairs, with odd rows, ties and several blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.llm import hard_negatives


def plain_search(rows):
    usable = [(i, label, [int(x) for x in np.floor(256 * np.array(v, float))]) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: int(sum(int(x) * int(y) for x, y in zip(a, b)))
    found = set()
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        scored = sorted((-score(vector, v), i, other) for i, other, v in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(window, 1)}
    return found


def test_mined_negatives_equal_a_plain_search(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0.2, 0.3, 8).tolist(), int(rng.integers(4))) for i in range(300)]
    rows += [(300 + i, [0.5] * 8, i % 3) for i in range(60)]
    # Odd rows: no id, label or vector, components that are null or not finite, a short and a zero vector.
    rows += [(None, [0.1] * 8, 1), (400, [0.3] * 8, None), (401, None, 1), (402, [None] + [0.1] * 7, 1), (403, [float("nan")] * 8, 1),
             (404, [float("inf")] * 8, 2), (410, [0.9, 0.9], 1), (420, [0.0] * 8, 2), (430, [], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as row_block")
    expected = plain_search(rows)
    for sizes in ({}, {"anchor_rows": 15, "other_rows": 100}):
        got = hard_negatives.mine(df, "vec_id", "embedding", "label", F.col("vec_id") % 10 == 0, **sizes).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_both_sides_of_a_cell_meet_when_partitions_stay_apart(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0.2, 0.3, 8).tolist(), i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = hard_negatives.mine(df, "vec_id", "embedding", "label", F.col("vec_id") % 10 == 0, anchor_rows=10, other_rows=50).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(got) > 0 and {tuple(r) for r in got} == plain_search(rows)


def test_long_vectors_take_part(spark):
    # Made up: scores beyond 2^56, and two vectors whose scores with most others do not fit 64 bits.
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(0.5, 0.3, 4) * 2.0 ** 22).tolist(), i % 3) for i in range(60)]
    rows += [(60, [1e38] * 4, 0), (61, [-1e38, 0.0, 0.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = hard_negatives.mine(df, "vec_id", "embedding", "label", F.col("vec_id") % 10 == 0).collect()
    expected = {row for row in plain_search(rows) if row[4] < 2 ** 63}
    assert {tuple(r) for r in got} == expected and max(row[4] for row in expected) > 2 ** 56


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 47, 35), (70, 64, 131), (5, 200, 90)])
@pytest.mark.parametrize("largest", [300, 2 ** 28])
def test_products_are_exact(shape, largest):
    rng = np.random.default_rng(2)
    a, b = rng.integers(-largest, largest, shape[:2]), rng.integers(-largest, largest, shape[1:])
    assert (hard_negatives.multiply(a, b) == a.astype(object) @ b.astype(object)).all()


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(empty, "vec_id", "embedding", "label", F.col("vec_id") % 100 == 0).collect() == []
