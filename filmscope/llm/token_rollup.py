"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Documents that arrive count with sign 1, removed ones with sign -1, and a revised one with both:
its old count goes, its new count comes.  A batch of changes is summed and added to the totals so
far, so reading them costs the same however many batches there were.  ``follow`` finds the changes
itself: it remembers a fingerprint and the count of each document, and counts only new texts.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmscope.llm.byte_pair import codec
from filmscope.llm.tables import saved
from filmscope.sources import versions

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
#: Changes of single documents: ``documents`` is how many rows came (or went, if negative).
COUNTED = "document string, source string, lang string, tokenizer string, documents long, n_tokens long"


def count_tokens(text: Column, path: str) -> Column:
    """The number of tokens of ``text``; 0 for NULL or ''."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        own = codec(path)
        return texts.map(lambda t: len(own.encode(t or ""))).astype("int64")

    return count(text)


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the file's name) and n_tokens of each row; repeated rows count each."""
    return docs.select("doc_id", "source", "lang", version(path).alias("tokenizer"), count_tokens(F.col("text"), path).alias("n_tokens"))


def version(path: str) -> Column:
    return F.lit(os.path.splitext(os.path.basename(path))[0])


def signed(counts: DataFrame, sign: int) -> DataFrame:
    """Changes that add (1) or withdraw (-1) documents with the given token counts."""
    return counts.select(*GROUP, F.lit(sign).alias("documents"), (F.col("n_tokens") * sign).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts ``before`` by those ``after``."""
    return signed(before, -1).unionByName(signed(after, 1))


class TokenRollup:
    """The rollup stored in the folder ``path``, which all executors share.

    Totals, the names of the batches in them and the documents behind them change together in one
    commit.  Files of a commit that was cut short are never read, so it can simply be repeated.  Of
    two writers that commit at once, one fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch of signed changes.  A batch that is already in changes nothing."""
        parts = versions.parts(self.spark, self.path)
        if f"batch {batch}" not in parts:
            self._add(parts | {f"batch {batch}": ("", 0)}, changes)

    def follow(self, docs: DataFrame, tokenizer: str) -> None:
        """Bring the totals to those of ``docs``, by the differences from the documents last followed.

        Takes doc_id, source, lang and text.  Rows that are gone or have other values are withdrawn
        with the count they had; only texts that weren't there before are counted.  Repeated rows
        count each.  With another tokenizer all documents are counted anew.
        """
        parts = versions.parts(self.spark, self.path)
        seen = [folder for name, (folder, _) in parts.items() if name.startswith("documents ")]
        values = F.struct("doc_id", "source", "lang", F.sha2("text", 256).alias("text"), version(tokenizer).alias("tokenizer"))
        docs = docs.select(F.sha2(F.to_json(values), 256).alias("document"), "source", "lang", version(tokenizer).alias("tokenizer"), "text")
        row = ["document", *GROUP]
        if seen:
            known = versions.read_folders(self.spark, seen, COUNTED)
            now = docs.select(*row, F.lit(1).alias("documents"), F.lit(None).cast("long").alias("n_tokens"))
            before = known.withColumn("documents", -F.col("documents"))
            changed = now.unionByName(before).groupBy(*row).agg(F.sum("documents").alias("documents"), F.max("n_tokens").alias("n_tokens"))
            changed = saved(changed.where("documents <> 0"), "changed-documents")
            if changed.isEmpty():
                return
            new = changed.where("n_tokens IS NULL").select("document")
            counted = changed.where("n_tokens IS NOT NULL").unionByName(self._counted(docs.join(new, "document", "left_semi"), row, tokenizer))
        else:
            counted = self._counted(docs, row, tokenizer)
        folder = f"{self.path}/documents-{uuid.uuid4().hex}"
        counted.select(*row, "documents", "n_tokens").write.parquet(folder)
        changes = versions.read_folders(self.spark, [folder], COUNTED)
        self._add(parts | {f"documents {len(seen):012d}": (folder, 0)}, changes.select(*GROUP, "documents", (F.col("n_tokens") * F.col("documents")).alias("tokens")))

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, tokens; groups without documents are left out.

        NULL is a source or language of its own.
        """
        return self._stored(versions.parts(self.spark, self.path)).where("documents <> 0 OR tokens <> 0")

    def _counted(self, docs: DataFrame, row: list[str], tokenizer: str) -> DataFrame:
        tokens = docs.select(*row, count_tokens(F.col("text"), tokenizer).alias("n_tokens"))
        return tokens.groupBy(*row).agg(F.count("*").alias("documents"), F.max("n_tokens").alias("n_tokens"))

    def _stored(self, parts: dict[str, tuple[str, int]]) -> DataFrame:
        return versions.read_folders(self.spark, [parts["totals"][0]] if "totals" in parts else [], TOTALS)

    def _add(self, parts: dict[str, tuple[str, int]], changes: DataFrame) -> None:
        folder = f"{self.path}/totals-{uuid.uuid4().hex}"
        sums = self._stored(parts).unionByName(changes).groupBy(*GROUP).agg(*[F.sum(c).cast("long").alias(c) for c in ("documents", "tokens")])
        sums.write.parquet(folder)
        versions.commit(self.spark, self.path, [(name, *part) for name, part in (parts | {"totals": (folder, 0)}).items()])
