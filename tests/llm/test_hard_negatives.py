"""Hard negatives against a search of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantloom.llm import hard_negatives as module
from grantloom.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute(rows, is_anchor, n_positives=5, n_negatives=5):
    def usable(row):
        return row[1] is not None and row[2] is not None and all(x is not None and math.isfinite(x) for x in row[1])

    rows = [(i, [math.floor(256 * x) for x in vector], label) for i, vector, label in filter(usable, rows)]
    found = set()
    for anchor, own, label in rows:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, vector)), i, other) for i, vector, other in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:n_positives]:
            near = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:n_negatives]
            found |= {(anchor, positive, place, i, -score, -s) for place, (s, i, _) in enumerate(near, 1)}
    return found


def made_up_rows(n, dimensions, seed, spread=1.0):
    """Clustered vectors, some of them copies, so that scores tie."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, spread) for _ in range(dimensions)] for _ in range(6)]
    rows = []
    for i in range(n):
        if rows and rng.random() < 0.3:
            rows.append((i, rng.choice(rows)[1], rng.randrange(4)))
        else:
            rows.append((i, [float(np.float32(x + rng.gauss(0, spread / 3))) for x in rng.choice(centres)], rng.randrange(4)))
    return rows


@pytest.mark.parametrize("dimensions, spread", [(12, 0.3), (3, 0.01), (16, 300.0)])
def test_equals_brute_force(spark, monkeypatch, dimensions, spread):
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 20)
    rows = made_up_rows(400, dimensions, 3, spread)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {tuple(row) for row in hard_negatives(vectors, F.col("vec_id") % 8 == 0).collect()}
    expected = brute(rows, lambda i: i % 8 == 0)
    assert found == expected and len(found) > 100


def test_table_lookups_give_inner_products():
    rng = np.random.default_rng(1)
    for bits, dimensions in ((2, 1), (9, 13), (20, 64)):
        high = 1 << (bits - 1)
        rows, anchors = rng.integers(-high, high, (50, dimensions)), rng.integers(-high, high, (7, dimensions))
        assert (scores(bit_planes(rows, bits), subset_sums(anchors)) == rows @ anchors.T).all()


def test_odd_rows(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [1.0, 0.4], 2), (3, None, 1), (4, [1.0, None], 2), (5, [nan, 1.0], 2),
            (6, [infinity, 1.0], 1), (7, [1.0, 0.4], None), (8, [], 1), (9, [1.0], 2), (10, [1.0, 0.4], 2), (11, [1e30, 1.0], 2)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("x")).withColumn("id", F.lit(None).cast("int"))
    found = sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") == 0).collect()))
    one = 256 * 256 + 128 * 128
    near = 256 * 256 + 128 * 102
    assert found == [(0, 1, 1, 2, one, near), (0, 1, 2, 10, one, near), (0, 1, 3, 9, one, 256 * 256)]
    # A row delivered twice ranks once.
    twice = sorted(map(tuple, hard_negatives(vectors.unionAll(vectors), F.col("vec_id") == 0).collect()))
    assert twice == found
    assert hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
