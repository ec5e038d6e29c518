"""Exact search for the largest inner products, over vectors grouped by length.

Vectors of similar length lie in blocks of bounded size.  A first block gives every query a
score that its k-th best partner must reach.  For each other block that score, divided by the
lengths, is a least cosine: above 1 the block is skipped; close to 1 few vectors agree with the
query in its strongest coordinate, so those are picked by coordinate; lower down, vectors are
dropped by length alone.  Products are then computed for all that is left, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmscope.llm.tables import saved

#: Vectors to a block and queries to a block, on average.
BLOCK, QUERY_BLOCK = 8192, 2048
#: Blocks of either kind that meet in one task.
LOT = 64
#: Vectors whose lengths differ by less than this factor share a length class.
LENGTH_STEP = 1.1
#: Least cosine from which vectors are picked by coordinate.
PICKY_COSINE = 0.9

BLOCK_SCHEMA = "width int, block string, longest double, n int, ids binary, vectors binary"


def grouped_by_length(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of about ``size`` vectors of one dimension and length class, longest first within."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    classes = vectors.select("vec_id", "vector", F.size("vector").alias("width"), length.alias("length")).withColumn(
        "class", F.when(F.col("length") > 0, F.floor(F.log("length") / np.log(LENGTH_STEP))).otherwise(-(2**31))
    )
    parts = classes.groupBy("width", "class").agg(F.ceil(F.count("*") / size).alias("parts"))
    dealt = classes.join(parts, ["width", "class"]).withColumn(
        "block", F.concat_ws("/", "class", F.pmod(F.xxhash64("vec_id"), "parts"))
    )

    def packed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("vec_id", "ascending")])
        return pa.table(
            {
                "width": pa.array([rows["width"][0].as_py()], pa.int32()),
                "block": [rows["block"][0].as_py()],
                "longest": [rows["length"][0].as_py()],
                "n": pa.array([len(rows)], pa.int32()),
                "ids": [rows["vec_id"].to_numpy().tobytes()],
                "vectors": [rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).tobytes()],
            }
        )

    return dealt.select("width", "block", "length", "vec_id", "vector").groupBy("width", "block").applyInArrow(packed, BLOCK_SCHEMA)


def block_pairs(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every row of ``queries`` with every row of ``blocks`` of the same width.

    Both sides are dealt into lots of about ``LOT`` rows and each pair of lots meets under a key of
    its own, so that vectors of one width still spread over tasks.  The table of widths is small: vectors
    of n different widths hold n * n / 2 numbers or more.
    """
    lots = lambda rows, name: rows.groupBy("width").agg(F.ceil(F.count("*") / LOT).alias(name))
    both = lots(queries, "query_lots").join(lots(blocks, "block_lots"), "width")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    lot = lambda name, n: F.pmod(F.xxhash64(name), n).cast("int")
    left = queries.join(F.broadcast(both), "width").withColumns({"query_lot": lot("query_block", "query_lots"), "block_lot": each("block_lots")})
    right = blocks.join(F.broadcast(both), "width").withColumns({"block_lot": lot("block", "block_lots"), "query_lot": each("query_lots")})
    sizes = ["query_lots", "block_lots"]
    return left.drop(*sizes).join(right.drop(*sizes), ["width", "query_lot", "block_lot"]).drop("query_lot", "block_lot")


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), -1)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > k:
        close = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return close[np.lexsort((ids[close], -scores[close]))[:k]]
    return np.lexsort((ids, -scores))


def candidates(q: np.ndarray, least: np.ndarray, v: np.ndarray) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
    """Query, rows of ``v`` and products with them: every row that can score ``least``, and others.

    ``v`` is sorted by length, longest first.
    """
    lengths, own = np.sqrt((v * v).sum(1)), np.sqrt((q * q).sum(1))
    reach = own * lengths.max(initial=0.0)
    least = least - 1e-9 * (1 + reach)  # room for rounding
    cosine = np.divide(least, reach, out=np.where(least > 0, 2.0, 0.0), where=reach > 0)
    for i in np.flatnonzero((cosine >= PICKY_COSINE) & (cosine <= 1)):
        # Within this angle of the query, a vector has at least this share of its length on the axis.
        axis = np.abs(q[i]).argmax()
        share = min(abs(q[i, axis]) / own[i], 1.0)
        on_axis = share * cosine[i] - np.sqrt((1 - share**2) * (1 - cosine[i] ** 2)) - 1e-9
        near = np.flatnonzero(v[:, axis] * np.sign(q[i, axis]) >= on_axis * lengths)
        yield i, near, v[near] @ q[i]
    plain = np.flatnonzero(cosine < PICKY_COSINE)
    for some in np.array_split(plain, len(plain) // 256 + 1):
        need = np.divide(least[some], own[some], out=np.zeros(len(some)), where=own[some] > 0).min(initial=np.inf)
        long_enough = slice(0, int(np.searchsorted(-lengths, -need, "right")) if need > 0 else len(v))
        for i, products in zip(some, q[some] @ v[long_enough].T):
            yield i, long_enough, products


def search(query_ids: np.ndarray, q: np.ndarray, least: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int) -> list[tuple]:
    """(query's position, ids, scores) of each query's ``k`` best partners in ``v`` that score ``least``."""
    found = []
    for i, rows, scores in candidates(q, least, v):
        partners = ids[rows]
        right = np.flatnonzero((scores >= least[i]) & (partners != query_ids[i]))
        right = right[best(partners[right], scores[right], k)]
        found.append((i, partners[right], scores[right]))
    return found


def top_inner_products(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` best partners of each query among all other vectors, by inner product.

    Takes ``vec_id`` and ``vector``, an array of doubles with whole values; ``is_query`` is an SQL
    condition on vec_id.  Returns query_id, rank (from 1), vec_id and score.  Ties go to the
    smaller vec_id.  Vectors that are NULL, hold NULL or a value that is not finite, or have no id
    take no part.  Of rows that share an id the smallest vector counts.  Vectors of different
    dimension aren't compared.  A query with fewer than ``k`` partners gets them all.  Scores are
    exact while they stay below 2^53.
    """
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    vectors = vectors.where(f"vec_id IS NOT NULL AND vector IS NOT NULL AND {finite}")
    vectors = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = saved(grouped_by_length(vectors, BLOCK), "vector-blocks")
    queries = saved(grouped_by_length(vectors.where(is_query), QUERY_BLOCK), "query-blocks").select(
        "width", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )

    def least_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in (r for batch in batches for r in batch.itertuples()):
            own, q = unpack(r.query_ids, r.queries)
            least = np.full(len(own), -np.inf)
            for i, _, scores in search(own, q, least, *unpack(r.ids, r.vectors), k):
                least[i] = scores[-1] if len(scores) == k else -np.inf
            lengths = np.sqrt((q * q).sum(1))
            needed = np.divide(least, lengths, out=np.zeros(len(q)), where=lengths > 0).min()
            yield pd.DataFrame({"width": [r.width], "query_block": [r.query_block], "least": [least.tobytes()], "needed": [needed]})

    # The k-th best score within one block, of the longest vectors, is a lower bound for each query.
    seed = blocks.groupBy("width").agg(F.max_by("block", F.struct(F.col("n") > k, "longest", "block")).alias("block"))
    bounds = saved(
        block_pairs(queries, blocks.join(seed, ["width", "block"])).mapInPandas(
            least_scores, "width int, query_block string, least binary, needed double"
        ),
        "query-bounds",
    )
    # Pairs of blocks are chosen by their lengths; only then do the vectors come in.
    pairs = block_pairs(bounds, blocks.select("width", "block", "longest")).where("longest * (1 + 1e-9) >= needed")
    pairs = pairs.drop("longest", "needed").join(queries, ["width", "query_block"]).join(blocks, ["width", "block"])

    def block_hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in (r for batch in batches for r in batch.itertuples()):
            own, q = unpack(r.query_ids, r.queries)
            found = search(own, q, np.frombuffer(r.least, np.float64), *unpack(r.ids, r.vectors), k)
            for some in (found[i : i + 1000] for i in range(0, len(found), 1000)):
                queries, ids, scores = zip(*some)
                yield pd.DataFrame(
                    {
                        "query_id": np.repeat(own[list(queries)], [len(x) for x in ids]),
                        "vec_id": np.concatenate(ids),
                        "score": np.concatenate(scores).astype(np.int64),
                    }
                )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInPandas(block_hits, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
