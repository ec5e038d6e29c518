"""Mixing documents to target weights when nobody knows for sure which domain each belongs to.

A classifier fitted on labelled documents gives every document a share in each domain.  Sampling
rates are then chosen so that the expected tokens of each domain meet their target: the smallest
change from a rate of 1, counted by tokens, that does so with no rate below 0.  Projected
gradient steps find it.  Each moves all rates along the domains' misses, scaled by how the domains
overlap among documents still in the mix, and lifts negative rates to 0.  As the sum of the steps
gives a document's rate from its shares alone, a step is one aggregation over a narrow table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmscope.llm.tables import saved
from filmscope.llm.text_columns import words

#: Labelled documents that the classifier is fitted on, at most: as many of each domain, a fixed choice by hash of the id.
LABELLED_SAMPLE = 12_000
#: What the classifier takes as words: the first letters of each, so that forms of a telling word support each other, and
#: runs of other characters between words.
PIECE = r"(\p{L}{1,5}+|[^\p{L}\s]++)(?:(?<=\p{L})\p{L}*+)?"
#: Labelled documents that must have a word for it to count, and the weight of the penalty on all coefficients' sum.
LEAST_DOCUMENTS, SPARSITY = 6, 0.0003
#: Steps after which fitting ends, and the miss of the targets, as a share of all tokens, that is good enough.
MOST_STEPS, TOLERANCE = 25, 1e-6


def pieces(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(PIECE), F.lit(1))


def labelled_sample(docs: DataFrame, labelled: DataFrame, domains: list[str], most: int) -> tuple[DataFrame, dict[int, int]]:
    """Label and pieces of up to ``most`` labelled documents, as many of each domain, and how many each domain has in all."""
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", number.cast("double").alias("label"))
    known = saved(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "known-domains")
    totals = {int(r["label"]): r["count"] for r in known.groupBy("label").count().collect()}
    chosen = known.limit(0)
    for label in totals:
        of_one = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // len(domains))
        chosen = chosen.unionByName(of_one)
    return saved(docs.join(F.broadcast(chosen), "doc_id").select("label", pieces(F.col("text")).alias("pieces")), "labelled-words"), totals


def memberships(docs: DataFrame, labelled: DataFrame, domains: list[str], most: int = LABELLED_SAMPLE) -> DataFrame:
    """doc_id, n_tokens (words) and ``shares``, the probability of each domain in turn.

    ``labelled`` has doc_id and ``domain``; a document with two labels counts for both.  The classifier sees the words'
    frequencies and weighs the domains alike, so it learns rare ones too; its shares are then corrected for how frequent
    each domain is among labelled documents.  Without labels of two domains, or words that
    several labelled documents have, it has nothing to tell apart: then
    every document has the labels' own proportions, and equal shares if there are none.  A NULL text is an empty one, and
    repeated rows stay.  Other columns play no part.
    """
    docs = docs.select("doc_id", "text")
    counted = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_tokens"), "text")
    sample, totals = labelled_sample(docs, labelled, domains, most)
    common = sample.select(F.explode(F.array_distinct("pieces")).alias("piece")).groupBy("piece").count()
    if len(totals) < 2 or common.where(F.col("count") >= LEAST_DOCUMENTS).isEmpty():
        fixed = [totals.get(i, 0 if totals else 1) for i in range(len(domains))]
        return counted.select("doc_id", "n_tokens", F.array(*[F.lit(float(n / sum(fixed))) for n in fixed]).alias("shares"))
    chosen = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    weight = F.create_map(*[F.lit(float(x)) for label, n in chosen.items() for x in (label, sum(chosen.values()) / n)])
    model = Pipeline(
        stages=[
            CountVectorizer(inputCol="pieces", outputCol="counts", minDF=LEAST_DOCUMENTS, vocabSize=1 << 20),
            Normalizer(inputCol="counts", outputCol="features", p=1.0),
            LogisticRegression(family="multinomial", regParam=SPARSITY, elasticNetParam=1.0, maxIter=40, weightCol="weight"),
        ]
    ).fit(sample.withColumn("weight", weight[F.col("label")]))
    corrected = [F.coalesce(F.get("p", F.lit(i)), F.lit(0.0)) * float(totals.get(i, 0)) for i in range(len(domains))]
    told = model.transform(counted.select("doc_id", "n_tokens", pieces(F.col("text")).alias("pieces")))
    told = told.select("doc_id", "n_tokens", vector_to_array("probability").alias("p")).select("doc_id", "n_tokens", F.array(*corrected).alias("p"))
    total = F.aggregate("p", F.lit(0.0), lambda a, b: a + b)
    return told.select("doc_id", "n_tokens", F.transform("p", lambda share: share / total).alias("shares"))


def rate(moved: np.ndarray) -> Column:
    """A document's rate after steps that add up to ``moved``, a number for each domain."""
    change = sum((F.get("shares", F.lit(k)) * float(x) for k, x in enumerate(moved)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1 - change)


def expected_tokens(docs: DataFrame, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens of each domain at the rates after ``moved``, and the overlaps of the domains."""
    domains = range(len(moved))
    share = lambda k: F.get("shares", F.lit(k))
    pairs = [(i, j) for i in domains for j in domains if i <= j]
    weight = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
    sums = [F.sum(F.col("n_tokens") * F.col("rate") * share(k)) for k in domains]
    sums += [F.sum(weight * share(i) * share(j)) for i, j in pairs]
    found = [x or 0.0 for x in docs.select("n_tokens", "shares", rate(moved).alias("rate")).agg(*sums).first()]
    overlaps = np.zeros((len(moved), len(moved)))
    for (i, j), x in zip(pairs, found[len(moved) :]):
        overlaps[i, j] = overlaps[j, i] = x
    return np.array(found[: len(moved)]), overlaps


def fit_rates(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with a sampling ``rate`` of 0 or more for each, and ``miss``.

    ``weights`` are the wanted shares of each domain's tokens, in the order of ``shares``.  The first
    domain keeps its expected number of tokens, and the others follow from the weights.  Documents
    without tokens get the rate of their shares too.  If no rates meet the targets, the nearest
    that were found are returned.  ``miss`` tells by how much: the largest difference between a domain's
    expected tokens and its target, as a share of all tokens.
    """
    wanted = np.array(list(weights.values()))
    return meet_targets(docs, len(wanted), lambda totals: totals[0] * wanted / wanted[0])


def fit_parts(docs: DataFrame, parts: dict[str, float]) -> DataFrame:
    """As ``fit_rates``, with each domain brought to a part of its expected tokens, in the order of ``shares``.

    A domain loses the same part whether it is rare or frequent.
    """
    return meet_targets(docs, len(parts), lambda totals: totals * np.array(list(parts.values())))


def meet_targets(docs: DataFrame, domains: int, targets: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``docs`` with the rates that bring the domains' expected tokens to ``targets`` of those they have."""
    moved = np.zeros(domains)
    totals, overlaps = expected_tokens(docs, moved)
    target, all_tokens = targets(totals), totals.sum()
    length = 1.0
    for _ in range(MOST_STEPS):
        miss = totals - target
        if np.abs(miss).max() <= TOLERANCE * all_tokens:
            break
        step = length * np.linalg.pinv(overlaps, rcond=1e-10) @ miss
        new_totals, new_overlaps = expected_tokens(docs, moved + step)
        if np.linalg.norm(new_totals - target) < np.linalg.norm(miss):
            moved, totals, overlaps, length = moved + step, new_totals, new_overlaps, 1.0
        else:
            length /= 4
    miss = float(np.abs(totals - target).max() / all_tokens) if all_tokens else 0.0
    return docs.withColumn("rate", rate(moved)).withColumn("miss", F.lit(miss))
