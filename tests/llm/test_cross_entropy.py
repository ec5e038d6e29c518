"""Language-model scores on held-out documents, and word hashes against plain words."""

import re

import numpy as np
from pyspark.sql import functions as F

from filmscope.llm import cross_entropy
from filmscope.llm.word_hashes import word_hashes


def test_hashes_tell_words_apart_and_ignore_case():
    texts = [None, "", "The the THE thé\tThÉ", "a\nb \x0b ba ab", "x" * 3_000_000 + " x", " the"]
    hashes, of = word_hashes(texts)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = [(i, w) for i, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", lower(t))]
    assert of.tolist() == [i for i, _ in words]
    seen = {}
    assert all(seen.setdefault(w, h) == h for (_, w), h in zip(words, hashes.tolist()))
    assert len(set(seen.values())) == len(seen)


def test_held_out_documents_of_the_target_score_lower(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    scores = cross_entropy.score(cross_entropy.mark_target(docs, docs.where("lang = 'fr' AND doc_id % 2 = 0")))
    rows = scores.join(docs.where("doc_id % 2 = 1").select("doc_id", "lang"), "doc_id").where("n_words > 20").toPandas()
    own, other = rows[rows.lang == "fr"].score.to_numpy(), rows[rows.lang != "fr"].score.to_numpy()
    assert (own[:, None] < other).mean() > 0.95


def test_every_document_of_a_large_target_counts(spark):
    text = F.concat_ws(" ", F.concat(F.lit("a"), F.col("id") % 1_000), F.concat(F.lit("b"), F.col("id") % 77))
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    scores = cross_entropy.score(cross_entropy.mark_target(docs, docs))
    assert scores.where("score = 0").count() == 25_000


def test_words_never_share_counts(spark):
    """Words that no other document has are all equally unlikely, however many there are."""
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat_ws("-", "id", i)), " ")
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = cross_entropy.score(cross_entropy.mark_target(docs, docs)).toPandas()
    for loss in (found.target_loss, found.corpus_loss):
        assert np.allclose(loss, np.log(400_000 - 40 + 400_000), rtol=1e-9)


def test_odd_documents_have_defined_scores(spark):
    rows = [(1, None), (2, ""), (3, "one"), (4, "one two three two one"), (4, "one two"), (None, "two three")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    for target in (docs.where("doc_id = 4"), docs.limit(0)):
        found = cross_entropy.score(cross_entropy.mark_target(docs, target)).collect()
        assert len(found) == len(rows)
        assert all((r["score"] is None) == (r["n_words"] == 0) for r in found)
        assert all(np.isfinite(r["score"]) for r in found if r["n_words"])
    assert cross_entropy.score(cross_entropy.mark_target(docs.limit(0), docs)).count() == 0
