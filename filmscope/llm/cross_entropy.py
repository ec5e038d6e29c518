"""Scores of documents by the difference of two language models' losses.

Two word models of the same make, one of a target collection and one of the whole corpus, share
one vocabulary.  A document's score is its loss per word under the target model minus that under
the corpus model (Moore and Lewis, 2010): the lower, the more it belongs with the target.

Every word and every pair of neighbouring words has a count of its own, under a 64-bit key, and
every word of every document counts.  No task holds a whole model: documents are dealt into
blocks, keys into ranges.  A block sends each range its keys there with their counts, once however
many of its documents have them, and gets back the counts of the whole corpus.  Blocks and ranges
grow in number with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmscope.llm.word_hashes import FACTOR, U, in_portions, scramble, word_hashes

#: Characters of text in a block, about, and the fewest blocks.
BLOCK, LEAST_BLOCKS = 16_000_000, 64
#: Weight of the single-word estimate against the counts of pairs, in words.
PRIOR = 5.0


def mark_target(docs: DataFrame, target: DataFrame) -> DataFrame:
    """The documents and, as rows of their own with ``marks`` set, the ids of those in ``target``.

    ``score`` brings the two together where it gathers documents anyway, so texts move only once.
    """
    ids = target.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    return docs.select(F.col("doc_id").cast("long"), F.lit(False).alias("marks"), "text").unionByName(
        ids.select("doc_id", F.lit(True).alias("marks"), F.lit(None).cast("string").alias("text"))
    )


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest ones first: the higher ones are mostly 0 and compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def distinct(ordered: np.ndarray) -> np.ndarray:
    """The different ones of sorted numbers."""
    return ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]


class Block:
    """The documents of a block, and the keys of their words and pairs.

    ``portions`` has, for some documents at a time, their positions, the keys of each word and of
    its pair with the word before, the text it is in, and whether a word is before it.  Keys of
    words are odd, those of pairs even.
    """

    def __init__(self, rows: pa.Table):
        docs = rows.filter(pc.invert(rows["marks"]))
        self.ids = docs["doc_id"].combine_chunks()
        marked = rows.filter(rows["marks"])["doc_id"].combine_chunks()
        self.in_target = pc.is_in(self.ids, marked, skip_nulls=True).to_numpy(zero_copy_only=False)
        self.portions = []
        for portion in in_portions((i, text.as_py()) for i, text in enumerate(docs["text"])):
            places, texts = zip(*portion)
            hashes, of = word_hashes(texts)
            follows = np.zeros(len(of), bool)
            follows[1:] = of[1:] == of[:-1]
            pairs = scramble(np.roll(hashes, 1) * U(FACTOR) + hashes)
            self.portions.append((np.array(places), hashes | U(1), pairs & ~U(1), of, follows))
        self.keys = distinct(self.occurrences(np.ones(len(docs), bool)))

    def occurrences(self, chosen: np.ndarray) -> np.ndarray:
        """The sorted keys of all words and pairs in the chosen documents."""
        found = [np.empty(0, np.uint64)]
        for places, words, pairs, of, follows in self.portions:
            some = chosen[places][of]
            found += [words[some], pairs[some & follows]]
        found = np.concatenate(found)
        found.sort()
        return found

    def counts(self) -> list[np.ndarray]:
        """How often each key occurs in documents of the target, and in all."""
        every = [self.occurrences(chosen) for chosen in (self.in_target, np.ones(len(self.ids), bool))]
        return [np.searchsorted(x, self.keys, "right") - np.searchsorted(x, self.keys) for x in every]


def send_counts(bits: int) -> Callable[[pa.Table], pa.Table]:
    """Cuts the counts of a block into ranges of keys, by their first ``bits`` bits."""

    def send(rows: pa.Table) -> pa.Table:
        block = Block(rows)
        target, corpus = block.counts()
        cuts = np.searchsorted(block.keys, np.arange(1, 1 << bits, dtype=np.uint64) << U(64 - bits))
        split = lambda x: [pack(some) for some in np.split(x, cuts)]
        steps = [pack(np.diff(some, prepend=U(0))) for some in np.split(block.keys, cuts)]
        return pa.table(
            {
                "range": pa.array(range(1 << bits), pa.int32()),
                "block": pa.array([rows["block"][0].as_py()] * (1 << bits), pa.int32()),
                "keys": pa.array(steps, pa.binary()),
                "target": pa.array(split(target), pa.binary()),
                "corpus": pa.array(split(corpus), pa.binary()),
            }
        )

    return send


def add_counts(rows: pa.Table) -> pa.Table:
    """Adds up the counts of a range and returns to each block those of its keys.

    ``totals`` has the words of the target and of the corpus in the range, and the different ones.
    """
    sent = [np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in rows["keys"]]
    keys = np.concatenate(sent)
    keys.sort()
    keys = distinct(keys)
    places = [np.searchsorted(keys, x).astype(np.int32) for x in sent]
    words = (keys & U(1)).astype(bool)
    back, totals = {}, []
    for name in ("target", "corpus"):
        sums = np.zeros(len(keys), np.uint64)
        for place, counts in zip(places, rows[name]):
            sums[place] += unpack(counts.as_py())
        back[name] = pa.array([pack(sums[place]) for place in places], pa.binary())
        totals.append(int(sums[words].sum()))
    totals = [[*totals, int(words.sum())]] * len(places)
    return pa.table({"range": rows["range"], "block": rows["block"], **back, "totals": pa.array(totals, pa.list_(pa.int64()))})


def losses(single: np.ndarray, pair: np.ndarray, total: np.ndarray, follows: np.ndarray, different: int) -> np.ndarray:
    """Minus log probability of each word, from its count and its pair's, in a language of ``different`` words."""
    alone = (single + 1) / (total + different)
    after = np.where(follows, np.maximum(np.roll(single, 1), pair), 0)
    return -np.log((np.where(follows, pair, 0) + PRIOR * alone) / (after + PRIOR))


def block_scores(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Both losses of each document of a block, from the counts that the ranges returned."""
    block = Block(rows)
    known = known.sort_by("range")
    counts = [np.concatenate([*(unpack(x.as_py()) for x in known[name]), [0.0]]) for name in ("target", "corpus")]
    *totals, different = np.array(known["totals"].to_pylist(), np.float64).sum(0)
    shares = 1.0, min(1.0, (totals[0] + 1) / (totals[1] + 1))
    rounding = np.append((scramble(block.keys) >> U(11)) / 2.0**53, 0)
    n_words = np.zeros(len(block.ids), np.int64)
    means = np.full((2, len(block.ids)), np.nan)
    for places, words, pairs, of, follows in block.portions:
        n = np.bincount(of, minlength=len(places))
        n_words[places] = n
        own = []
        for numbers in (np.searchsorted(block.keys, words), np.where(follows, np.searchsorted(block.keys, pairs), len(block.keys))):
            _, place, often = np.unique(of * len(rounding) + numbers, return_inverse=True, return_counts=True)
            own.append((numbers, often[place]))
        for row, share in enumerate(shares):
            counted = np.ones(len(places)) if row else block.in_target[places].astype(float)
            left = [
                np.floor(np.maximum(counts[row][numbers] - often * counted[of], 0) * share + rounding[numbers])
                for numbers, often in own
            ]
            loss = losses(*left, (totals[row] - (n * counted)[of]) * share, follows, different)
            with np.errstate(invalid="ignore", divide="ignore"):
                means[row, places] = np.bincount(of, loss, len(places)) / n
    target, corpus = (pa.array(x, from_pandas=True) for x in means)
    return pa.table({"doc_id": block.ids, "n_words": n_words, "target_loss": target, "corpus_loss": corpus})


def score(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, target_loss, corpus_loss and ``score``, their difference.

    Takes the rows of ``mark_target``.  Both losses are means over the words, in nats.  A document
    never counts towards the models that score it.  Counts of the corpus are brought down to the
    size of the target and rounded at random, up or down, so that both models know equally many
    words and pairs.  Losses of a document without words are NULL; rows with the same id are scored
    each by its own text.
    """
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, characters // BLOCK)
    bits = (blocks // 2).bit_length()
    place = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    dealt = docs.select("doc_id", "marks", "text", F.pmod(place, F.lit(blocks)).cast("int").alias("block"))
    counts = (
        dealt.groupBy("block")
        .applyInArrow(send_counts(bits), "range int, block int, keys binary, target binary, corpus binary")
        .groupBy("range")
        .applyInArrow(add_counts, "range int, block int, target binary, corpus binary, totals array<long>")
    )
    found = dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        block_scores, "doc_id long, n_words long, target_loss double, corpus_loss double"
    )
    return found.withColumn("score", F.col("target_loss") - F.col("corpus_loss"))
