"""Vector search against all products, on random vectors of mixed length and odd rows."""

import numpy as np

from filmscope.llm import inner_products


def brute_force(vectors, queries, k):
    expected = {}
    for q in queries:
        scores = [(-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        expected[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return expected


def test_top_partners_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 50)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 20)
    monkeypatch.setattr(inner_products, "LOT", 3)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    vectors = {i: np.floor(draw.lognormal(3, 0.8) * (centres[i % 6] + draw.normal(scale=0.1, size=12))) for i in range(400)}
    vectors |= {400 + i: vectors[0] for i in range(70)} | {500: np.zeros(12), 510: np.ones(3), 511: np.ones(3)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(0, vectors[0].tolist())]
    rows += [(600, None), (610, [None] * 12), (620, [float("nan")] * 12), (630, [float("inf")] * 12), (None, [1.0] * 12)]
    found = {}
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    for r in sorted(inner_products.top_inner_products(df, "vec_id % 10 = 0", 7).collect()):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    assert found == brute_force(vectors, [i for i in vectors if i % 10 == 0], 7)


def test_no_vectors_give_no_partners(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert inner_products.top_inner_products(none, "true", 7).count() == 0
