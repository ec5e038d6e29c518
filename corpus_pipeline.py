"""Turns raw documents into token ids for training, one stage after the other.

Each stage takes the documents that the one before kept and returns a table, which is written
to the session's shared folder and read again.  All but the last return the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmscope.llm import byte_pair, line_dedup, mixing, near_duplicates, quality_rules
from filmscope.llm.queries import domain_shares
from filmscope.llm.tables import corpus_table, saved
from filmscope.llm.text_columns import WHITE_SPACE

#: Parts of each domain's tokens to keep, so that toxic text goes from a corpus that has little of it too.
KEPT_PARTS = {"good": 1.0, "poor": 0.1, "toxic": 0.0}


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and those learned from labels."""
    labels = corpus_table(spark, folder, "labels")
    rules = quality_rules.learn_rules(*quality_rules.labelled_measurements(docs, labels))
    return quality_rules.keep_good(docs, rules)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, repeated rows included, without the lines that an earlier one has; ``n_chars`` follows the text."""
    cut = line_dedup.cut_texts(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    changed = {"text": F.col("text"), "n_chars": length}
    return cut.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; repeated rows of it all stay.

    Documents without a word go: other ones have all their lines, or there never were any.
    """
    docs = docs.where(F.btrim("text", F.lit(WHITE_SPACE)) != "")
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that stay when poor text is brought down to its part and toxic text to none.

    A document stays if a hash of its id, scaled to 0 to 1, lies under its rate.  So the domains' tokens come out as
    fitted, and the choice is the same on each run.  Documents without an id stay.
    """
    rates = mixing.fit_parts(domain_shares(docs, corpus_table(spark, folder, "labels")), KEPT_PARTS)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)
    return docs.join(rates.where(chance >= F.col("rate")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, little-endian unsigned 32-bit, and whether they decode to its text."""
    path = byte_pair.default_tokenizer()
    encoded = docs.select("doc_id", "source", "lang", "text", byte_pair.encode(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id",
        "source",
        "lang",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        (byte_pair.decode(F.col("ids"), path) == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing to target weights", mix_domains),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder`` after all stages."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
