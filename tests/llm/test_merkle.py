"""Proofs of rows against trees built plainly."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from filmscope.llm import merkle


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, place):
    found = []
    for level in tree[:-1]:
        start = place - place % 3
        found.append(("".join(level[start:place]), "".join(level[place + 1 : start + 3])))
        place //= 3
    return found


def plain_proofs(rows):
    sources = defaultdict(list)
    for i, source, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2])):
        sources[source].append((i, leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([leaf for _, leaf in sources[s]]) for s in order]
    top = levels([tree[-1][0] for tree in trees])
    return [
        (i, s, leaf, tree[-1][0], top[-1][0], siblings(tree, place) + siblings(top, n))
        for n, (s, tree) in enumerate(zip(order, trees))
        for place, (i, leaf) in enumerate(sources[s])
    ]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 243, None: 1, "é": 3}, {"b": 1500, "": 244, "c": 2, None: 28}])
def test_proofs_equal_plain_trees(spark, sizes):
    rows = [(10 * i, s, joined(str(s), str(i))) for s, n in sizes.items() for i in range(n)]
    rows += rows[:1]
    proofs = merkle.prove(spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(4))
    found = [(*r[:5], [tuple(x) for x in r["siblings"]]) for r in proofs.collect()]
    order = lambda r: (str(r[1]), r[0], r[5])
    assert sorted(found, key=order) == sorted(plain_proofs(rows), key=order)
    folded = proofs.select((merkle.fold(F.col("leaf"), F.col("siblings")) == F.col("root")).alias("same")).distinct()
    assert [r["same"] for r in folded.collect()] == [True]


def test_only_what_is_asked_is_proven_and_a_changed_row_fails(spark):
    docs = [(i, "web" if i % 3 else None, "en", None, None if i == 4 else f"text {i}") for i in range(900)]
    docs = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string")
    changed = merkle.row_digest(text=F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text")))
    rows = docs.select("doc_id", "source", merkle.row_digest().alias("leaf"), changed.alias("copy"), F.lit(1).alias("rank"))
    proofs = merkle.prove(rows, "doc_id IN (0, 4, 7, 899)")
    held = proofs.select("doc_id", (merkle.fold(F.col("copy"), F.col("siblings")) == F.col("root")).alias("held"), "leaf")
    held = {r["doc_id"]: r for r in held.collect()}
    assert {i: r["held"] for i, r in held.items()} == {0: True, 4: True, 7: False, 899: True}
    assert held[4]["leaf"] == joined("1:4", "3:web", "2:en", "-", "-")
    assert merkle.prove(rows.limit(0)).count() == 0
