"""Mixing rates against their targets, and the classifier on held-out labels."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmscope.llm import mixing, queries


def test_rates_meet_targets_and_change_as_little_as_they_can(spark):
    draw = np.random.default_rng(2)
    shares = draw.dirichlet([1.0, 0.3, 0.2], 2_000)
    tokens = draw.integers(0, 900, 2_000)
    rows = [(i, int(t), [float(x) for x in s]) for i, (t, s) in enumerate(zip(tokens, shares))]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, shares array<double>")
    found = mixing.fit_rates(docs, {"a": 0.9, "b": 0.07, "c": 0.03}).orderBy("doc_id").toPandas()
    rates = found["rate"].to_numpy()
    got = (shares * (tokens * rates)[:, None]).sum(0)
    assert rates.min() == 0
    assert got / got.sum() == pytest.approx([0.9, 0.07, 0.03], abs=1e-4)
    assert got[0] == pytest.approx((shares[:, 0] * tokens).sum(), rel=1e-4)


def test_held_out_toxic_and_poor_documents_lose_weight(spark, sf01):
    folder = f"{os.path.dirname(sf01)}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rates = queries.mixed_rates(docs, labels.where("doc_id % 2 = 0"))
    held = rates.join(queries.document_domains(labels.where("doc_id % 2 = 1")), "doc_id")
    found = {r["domain"]: r for r in held.groupBy("domain").agg(F.mean("rate").alias("rate"), F.mean((F.col("rate") >= 0.5).cast("int")).alias("stay")).collect()}
    assert found["good"]["stay"] > 0.98
    assert found["toxic"]["stay"] < 0.35
    assert found["poor"]["stay"] < 0.3


def test_missing_labels_and_texts(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (2, "a b c", 3), (None, "a", 4)], "doc_id long, text string, rate int")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        assert sorted(r["n_tokens"] for r in queries.mixed_rates(docs, some).collect()) == [0, 0, 1, 3]
    assert queries.mixed_rates(docs.limit(0), labels).count() == 0
    two = spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    assert queries.mixed_rates(docs, two).count() == 4
