"""Hard negatives against ranking every row, and the matrix product against numpy's."""

import math
import random

import numpy as np
import pytest

from sunledger.llm.negatives import mine_negatives, multiply


def rank_all(rows, every, positives, negatives):
    """The same result by scoring every row for every anchor in memory."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in whole.items()}
        ranked = sorted(whole, key=lambda i: (-scores[i], i))
        for one in [i for i in ranked if whole[i][0] == label and i != anchor][:positives]:
            fits = [i for i in ranked if whole[i][0] != label
                    and 30 * scores[one] <= 100 * scores[i] <= 90 * scores[one]]
            out += [(anchor, one, at, i, scores[one], scores[i]) for at, i in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile_rows", [20, 1 << 16])
def test_negatives_equal_a_full_ranking(spark, tile_rows):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.75, rng.random()]) for _ in range(7)], rng.choice([0, 0, 0, 1, 2]))
            for i in range(200)]
    rows += [(300, None, 1), (310, [0.5] * 7, None), (320, [None] + [0.5] * 6, 1), (330, [math.nan] * 7, 0),
             (340, [math.inf] * 7, 0), (350, [0.0] * 7, 9)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<float>, label int, rank int")
    got = sorted(tuple(r) for r in mine_negatives(table, every=10, tile_rows=tile_rows).collect())
    single = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert got == rank_all(single, 10, 5, 10)
    assert got
    again = mine_negatives(table.unionAll(table), every=10, tile_rows=tile_rows)
    assert sorted(tuple(r) for r in again.collect()) == got  # rows repeated in full count once


def test_no_vectors_give_no_negatives(spark):
    assert mine_negatives(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).collect() == []


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 65), (64, 64, 64), (40, 3, 90), (0, 5, 20)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-10**6, 10**6, shape[:2]), rng.integers(-10**6, 10**6, shape[1:])
    assert (multiply(a, b) == a @ b).all()
