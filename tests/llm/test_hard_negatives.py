"""Mined negatives against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeyard.llm import hard_negatives
from changeyard.llm.hard_negatives import mine_hard_negatives


def brute_force(rows, anchors, positives, negatives):
    """All scores of all usable rows, for small inputs."""
    width = max(len(v) for _, v, _ in rows)
    whole = {i: np.array([int(np.floor(x * 256)) for x in v] + [0] * (width - len(v))) for i, v, _ in rows}
    label = {i: lab for i, _, lab in rows}
    out = set()
    for a in anchors:
        scored = sorted((-int(whole[a] @ whole[i]), i) for i in whole if i != a)
        near = [(i, -s) for s, i in scored if label[i] == label[a]][:positives]
        for positive, top in near:
            hard = [(i, -s) for s, i in scored if label[i] != label[a] and 50 * top <= -100 * s <= 95 * top][:negatives]
            out |= {(a, positive, rank + 1, i, top, s) for rank, (i, s) in enumerate(hard)}
    return out


@pytest.mark.parametrize("block", [64, 100_000])
def test_mined_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 5)
    random = np.random.default_rng(3)
    points = random.normal(size=(400, 40)) * np.linspace(2, 0.1, 40)
    rows = [(i, [float(x) for x in p], i % 4) for i, p in enumerate(points)]
    rows += [(400 + i, [0.5] * 40, i % 3) for i in range(60)] + [(500, [1.0, 2.0], 1), (550, [], 2), (600, [0.0] * 40, 9)]
    unused = [(650, None, 1), (700, [None] * 40, 1), (750, [float("nan")] * 40, 1), (800, [1.0] * 40, None), (None, [1.0] * 40, 1)]
    vectors = spark.createDataFrame(rows + unused + rows[:20], "vec_id long, embedding array<double>, label int")
    vectors = vectors.withColumn("block", F.lit("clash")).withColumn("windows", F.lit(1))
    got = mine_hard_negatives(vectors, vectors.filter("vec_id % 50 = 0")).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force(rows, [i for i, _, _ in rows if i % 50 == 0], 5, 3)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(empty, empty).count() == 0
