"""The whole pipeline on a folder of tables, with and without odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from filmscope.llm.queries import document_domains

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_stages_keep_columns_and_take_effect(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.dtypes == docs.dtypes
        sizes.append(kept.count())
        docs = kept
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0.5 * sizes[0]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.where("decodes").count() == sizes[-1]


@pytest.mark.parametrize("every", [1, 12])
def test_toxic_documents_go_however_rare_they_are(spark, sf01, every):
    """With every toxic document about 11% are toxic, with each twelfth about 1%."""
    folder = f"{os.path.dirname(sf01)}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    domains = document_domains(labels).where(f"domain <> 'toxic' OR doc_id % {every} = 0")
    kept = corpus_pipeline.mix_domains(spark, docs.join(domains, "doc_id", "left_semi"), folder)
    stay = F.mean(F.col("kept").isNotNull().cast("int"))
    found = domains.join(kept.select("doc_id", F.lit(True).alias("kept")), "doc_id", "left").groupBy("domain").agg(stay)
    found = dict(map(tuple, found.collect()))
    assert found["good"] > 0.98, found
    assert found["toxic"] < 0.25, found
    assert found["poor"] < 0.25, found


def test_result_has_no_empty_document_and_no_second_copy(spark, sf01):
    rows = [r["ids"] for r in corpus_pipeline.run(spark, sf01).collect()]
    assert b"" not in rows and len(set(rows)) == len(rows) > 600
