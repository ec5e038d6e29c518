"""The operators applied to whole tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmscope.llm import byte_pair, cross_entropy, dialogues, inner_products, line_dedup, mixing, near_duplicates, quality_rules, sharding, token_rollup, warc
from filmscope.llm.tables import corpus_table, saved
from filmscope.sources.workspace import workspace_path

SHARDS = 8


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard by jump consistent hashing, its place there, and its shard after one is added."""
    placed = sharding.shard_texts(corpus_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of similar wording connect, copies included."""
    return near_duplicates.near_duplicates(corpus_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the learned quality rules keep, with the counts that decide."""
    docs = corpus_table(spark, folder, "documents")
    rules = quality_rules.learn_rules(*quality_rules.labelled_measurements(docs, corpus_table(spark, folder, "labels")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge(docs, rules).select("doc_id", *counts, "base_failed", "kept")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a rollup kept for the folder.

    The first run takes in the whole table, later ones what has changed since.
    """
    place = hashlib.sha256(folder.encode()).hexdigest()[:16]
    rollup = token_rollup.TokenRollup(spark, workspace_path(spark, "corpus", f"token-rollup-{place}"))
    rollup.follow(corpus_table(spark, folder, "documents"), byte_pair.default_tokenizer())
    return rollup.totals()


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant, with that one as the assistant."""
    return dialogues.perspectives(corpus_table(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every 20th embedding by inner product, on vectors of whole numbers."""
    finite = lambda x: F.abs(x) < float("inf")
    whole = F.transform("embedding", lambda x: F.when(finite(x), F.floor(64 * x.cast("double")).cast("double")))
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", whole.alias("vector"))
    return inner_products.top_inner_products(vectors, "vec_id % 20 = 0", 20)


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document looks like good ones than like the corpus, by word models of both."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    good = corpus_table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return cross_entropy.score(cross_entropy.mark_target(docs, good))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses to others, and a digest of what it keeps."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs.withColumn("n_lines", F.size(line_dedup.lines(F.col("text"))).cast("long"))).select(
        "doc_id",
        "n_lines",
        F.col("n_lines_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = byte_pair.default_tokenizer()
    encoded = corpus_table(spark, folder, "documents").select("doc_id", byte_pair.encode(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pair.decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


#: Wanted shares of tokens by domain; good documents keep theirs.
MIXTURE = {"good": 0.94, "poor": 0.03, "toxic": 0.03}


def document_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain of labelled documents: toxic ones first, then poor ones, then good ones."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain")).where("domain IS NOT NULL")


def domain_shares(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's tokens and its shares in the domains of the mixture."""
    return saved(mixing.memberships(docs, document_domains(labels), list(MIXTURE)), "memberships")


def mixed_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's domain shares and the rate at which to sample it for the wanted mixture."""
    return mixing.fit_rates(domain_shares(docs, labels), MIXTURE)


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rates that bring the corpus to the wanted mixture of good, poor and toxic text."""
    rates = mixed_rates(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
    shares = [F.get("shares", F.lit(i)).alias(f"{name}_share") for i, name in enumerate(MIXTURE)]
    return rates.select("doc_id", "n_tokens", *shares, "rate", "miss")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold: sizes and digests of payloads, and which page repeats which."""
    pages = corpus_table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    path = workspace_path(spark, "corpus", f"archives-{uuid.uuid4().hex}")
    warc.write_archives(pages, path)
    page = lambda name: F.regexp_extract(name, r"urn:page:(-?\d+)", 1).try_cast("long")
    size, digest = F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    records = warc.read_archives(spark, path).select(page("record_id").alias("page_id"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), size, digest)
    records = saved(records, "archived-pages")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    originals = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    repeats = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(originals, "refers_to", "left")
    return records.where("record_type = 'response'").select(columns).unionByName(repeats.select(columns))
