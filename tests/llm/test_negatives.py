"""Hard negatives against a plain search of all pairs, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, anchor string"


def plain_negatives(rows, is_anchor):
    good = [(i, np.floor(256 * np.array(v, np.float32).astype(float)), l) for i, v, l, _ in rows
            if v is not None and l is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, v, l in good:
        if is_anchor(i):
            scored = sorted((-int(v @ w), j, m == l) for j, w, m in good if j != i)
            for p, positive, _ in [s for s in scored if s[2]][:5]:
                fits = [s for s in scored if not s[2] and -50 * p <= -100 * s[0] <= -95 * p]
                yield from ((i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(fits[:3], 1))


@pytest.fixture(params=["spread", "clustered", "copies"])
def rows(request):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    width = {"spread": 3.0, "clustered": 0.1, "copies": 0.0}[request.param]
    out = []
    for i in range(700):
        vector = [x + rng.gauss(0, width) for x in rng.choice(centres)]
        norm = math.sqrt(sum(x * x for x in vector)) * rng.choice([1, 1, 2])
        out.append((i, [x / norm for x in vector], rng.randrange(4), "x"))
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf, *[0.0] * 7]]
    return out + [(1000 + 10 * i, v, 1, None) for i, v in enumerate(odd)] + [(1050, [0.5] * 8, None, None), (1060, [0.0] * 8, 2, None)]


@pytest.mark.parametrize("leaf_rows, per_block", [(16, 20), (512, 20_000)])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, rows, leaf_rows, per_block):
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", per_block)
    got = negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    expected = sorted(plain_negatives(rows, lambda i: i % 10 == 0))
    assert sorted(map(tuple, got.collect())) == expected and expected


def test_ranges_rule_out_most_of_a_clustered_tree():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(40, 16)).repeat(100, axis=0) * 100 + rng.normal(size=(4000, 16)))
    rows = negatives.Rows(np.arange(4000), np.zeros(4000, int), vectors)
    seen = []
    search = negatives.Search(rows[:1], np.zeros(1, int), np.array([-np.inf]), np.array([np.inf]), True, 5)
    compare = search._compare
    search._compare = lambda part, windows: (seen.append(len(part)), compare(part, windows))
    search.visit(negatives.Node(rows), np.zeros(1, int))
    scores = vectors @ vectors[0]
    scores[0] = -np.inf
    assert search.scores[0].tolist() == sorted(scores, reverse=True)[:5]
    assert sum(seen) < 2000


@pytest.mark.parametrize("given", [[], [(50, None, None, None)], [(50, [1.0], 1, "x")]])
def test_tables_without_matches(spark, given):
    assert negatives.mine_hard_negatives(spark.createDataFrame(given, SCHEMA), F.col("vec_id") % 50 == 0).isEmpty()
