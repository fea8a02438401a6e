"""Hard negatives against a plain search through all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def by_brute_force(rows: list[tuple], every: int) -> set[tuple]:
    ints = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows}
    want = set()
    for anchor in (i for i in ints if i % every == 0):
        vector, own = ints[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, (v, label) in ints.items() if i != anchor)
        for positive_score, positive, _ in [s for s in scores if s[2] == own][:5]:
            p = -positive_score
            fit = [(-s, i) for s, i, label in scores if label != own and 30 * p <= -100 * s <= 90 * p]
            want |= {(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(fit[:10], 1)}
    return want


@pytest.mark.parametrize("n, a, b", [(70, 65, 129), (33, 100, 34), (3, 5, 7), (64, 0, 4)])
def test_products_are_exact(n, a, b):
    draw = np.random.default_rng(n)
    one, other = draw.integers(-(10**6), 10**6, (a, n)), draw.integers(-(10**6), 10**6, (b, n))
    assert (hn.inner_products(one, other) == one @ other.T).all()


def test_against_all_pairs(spark, monkeypatch):
    for name, rows in (("BLOCK_ROWS", 60), ("ANCHOR_ROWS", 20), ("TILE_ROWS", 25), ("SMALL", 4)):
        monkeypatch.setattr(hn, name, rows)
    draw = random.Random(2)
    rows = [(i, [draw.gauss(0.2 * (i % 3), 0.3) for _ in range(9)], i % 3, "other") for i in range(300)]
    rows += [(i, rows[5][1], i % 3, "copy") for i in range(300, 360)]  # many ties
    rows += [(400, [0.0] * 9, 1, "zero"), (404, rows[0][1], 77, "label of its own")]
    want = by_brute_force(rows, 4)
    odd = [(500, None, 1, ""), (504, [0.1, None], 1, ""), (508, [float("inf")] * 9, 1, ""), (512, [0.5] * 9, None, ""), (None, [0.5] * 9, 1, "")]
    repeated = [(8, rows[8][1], 99, "a greater label"), rows[12]]
    vectors = spark.createDataFrame(rows + odd + repeated, SCHEMA)
    found = hn.hard_negatives(vectors, F.col("vec_id") % 4 == 0)
    assert found.columns == COLUMNS
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_no_vectors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
