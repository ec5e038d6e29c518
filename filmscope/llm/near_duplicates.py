"""Documents linked by the Jaccard similarity of their word 5-grams, found without loss.

A token is the hash of five neighbouring words.  The search keeps a matrix of tokens and groups:
a group holds the union of its members' tokens, and a document can only link with one of them if
the union covers enough of it.  Groups that no outsider can qualify for are never opened.

1. Each distinct set of tokens is a group of its own at first.  A fixed share of all tokens is
   enough to rule out most: whoever has a partner shares most of its tokens with other groups.
2. The sets that are left form larger groups around a centre, by equal smallest hashes, and only
   where the similarity to the centre is high enough to be a link itself.
3. The matrix of those groups shows which sets can still link with one outside.  These are
   opened: compared with the sets of other groups that have one of their rarest tokens.

Components follow from the links, so copies within a group are never paired with one another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmscope.llm.components import connected_components
from filmscope.llm.tables import saved
from filmscope.llm.word_hashes import FACTOR, U, in_portions, scramble, word_hashes

WINDOW = 5
#: Two sets link if 100 times their intersection is at least this many times their union.
LEAST_PERCENT = 80
#: The share of all tokens that the first pass looks at.
FIRST_LOOK = 0.3
#: Pairs of smallest hashes by which sets find a centre.
BANDS = 4
#: Parts that tokens are dealt to, for each shuffle partition.
PARTS = 8
#: Sets with more than this part of all documents count as frequent.
FREQUENT = 1000

Reader = Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]


def token_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct tokens of each text, sorted.  Fewer than five words make one token together."""
    hashes, of = word_hashes(texts)
    weights = [U(pow(FACTOR, k + 2, 2**64)) for k in range(WINDOW)]
    tokens = np.zeros(max(len(hashes) - WINDOW + 1, 0), np.uint64)
    for k, weight in enumerate(weights):
        tokens += hashes[k : k + len(tokens)] * weight
    tokens = scramble(tokens)
    limits = np.searchsorted(of, np.arange(len(texts) + 1))
    for start, end in zip(limits[:-1].tolist(), limits[1:].tolist()):
        if end - start >= WINDOW:
            yield np.unique(tokens[start : end - WINDOW + 1])
        else:
            words = hashes[start:end]
            yield scramble((words * np.array(weights[: len(words)], np.uint64)).sum(keepdims=True) + U(len(words)))[: len(words)]


def looked_at(tokens: np.ndarray) -> np.ndarray:
    return tokens[: np.searchsorted(tokens, U(int(FIRST_LOOK * 2**64)))]


def set_ids(tokens: np.ndarray) -> tuple[int, int]:
    """Two numbers that are equal for equal sets alone."""
    return tuple(int(scramble(tokens ^ U(seed)).sum().view(np.int64)) for seed in (0x5851F42D4C957F2D, 0x14057B7EF767814F))


def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for portion in in_portions(zip(batch["doc_id"], batch["text"])):
            ids, texts = zip(*portion)
            rows = [(i, len(t), len(looked_at(t)), *set_ids(t)) for i, t in zip(ids, token_sets(texts))]
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "n_looked_at", "set_id", "set_check"])


def in_other_groups(groups: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of group and token in order of tokens, and whether another group has the token too."""
    order = np.lexsort((groups, tokens))
    groups, tokens = groups[order], tokens[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (groups[1:] != groups[:-1])
    groups, tokens = groups[new], tokens[new]
    shared, same = np.zeros(len(tokens), bool), tokens[1:] == tokens[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    return groups, tokens, shared


def dealt_out(groups: np.ndarray, tokens: np.ndarray, settled: bool, parts: int) -> pd.DataFrame:
    """Packed pairs of group and token, one row for each part of the tokens."""
    part = (tokens % U(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    used, starts = np.unique(part[order], return_index=True)
    packed = lambda x: [some.tobytes() for some in np.split(x[order], starts[1:])][: len(used)]
    return pd.DataFrame({"part": used, "settled": settled, "groups": packed(groups), "tokens": packed(tokens)})


def unpacked(groups: list[bytes], tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(groups), np.int64), np.frombuffer(b"".join(tokens), np.uint64)


def tokens_in_other_groups(rows: DataFrame, read: Reader, parts: int) -> DataFrame:
    """The token-group matrix without the tokens that one group alone has: ``token`` and ``group``.

    ``read`` turns a batch of ``rows`` into arrays of groups and tokens.  Tokens found in several
    groups of one batch are settled there; a single mark of each, group 0, goes on to the task that
    compares batches.  So a token that a third of all documents have weighs no more than others.
    """

    def from_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups, tokens, shared = in_other_groups(*read(batch))
            yield dealt_out(groups[shared], tokens[shared], True, parts)
            first = np.ones(len(tokens), bool)
            first[1:] = tokens[1:] != tokens[:-1]
            onward = ~shared | first
            yield dealt_out(np.where(shared, 0, groups)[onward], tokens[onward], False, parts)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            groups, tokens = unpacked(*(batch.loc[batch["settled"], c] for c in ("groups", "tokens")))
            yield pd.DataFrame({"token": tokens.view(np.int64), "group": groups})
            held.append(batch.loc[~batch["settled"], ["groups", "tokens"]])
        every = pd.concat([pd.DataFrame({"groups": [], "tokens": []}), *held])
        groups, tokens, shared = in_other_groups(*unpacked(every["groups"], every["tokens"]))
        shared &= groups != 0
        yield pd.DataFrame({"token": tokens[shared].view(np.int64), "group": groups[shared]})

    packed = rows.mapInPandas(from_batches, "part int, settled boolean, groups binary, tokens binary")
    return packed.repartition("part").mapInPandas(compared, "token long, group long").distinct()


def enough(found: Column, size: Column) -> Column:
    """Whether a set of ``size`` with ``found`` tokens in other groups can have a partner there."""
    return found * 100 >= size * LEAST_PERCENT


def links(a: Column, b: Column) -> Column:
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= LEAST_PERCENT * (F.size(a) + F.size(b) - both)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that link."""
    one, other = (sets.select(F.col("item").alias(c), F.col("tokens").alias(f"of_{c}")) for c in "ab")
    return pairs.join(one, "a").join(other, "b").where(links(F.col("of_a"), F.col("of_b"))).select("a", "b")


def centred(sets: DataFrame) -> DataFrame:
    """Pairs of a set and the smallest one with the same pair of least hashes."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seeds = np.random.default_rng(4).integers(1, 2**63, 2 * BANDS, dtype=np.uint64)
        for batch in batches:
            rows = []
            for item, tokens in zip(batch["item"], batch["tokens"]):
                least = [int(scramble(np.asarray(tokens).view(np.uint64) ^ s).min().view(np.int64)) for s in seeds]
                rows += [(item, k, *least[2 * k : 2 * k + 2]) for k in range(BANDS)]
            yield pd.DataFrame(rows, columns=["item", "band", "first", "second"])

    placed = saved(sets.select("item", "tokens").mapInPandas(keys, "item long, band int, first long, second long"), "bands")
    key = ["band", "first", "second"]
    centres = placed.groupBy(*key).agg(F.min("item").alias("b"), F.max("item").alias("last")).where("b < last")
    return placed.join(centres, key).where("item > b").select(F.col("item").alias("a"), "b").distinct()


def rarest_tokens(sets: DataFrame, parts: int) -> DataFrame:
    """The tokens by which sets may link with one in another group: item, group, size, shared, token.

    Two sets that link share one of the rarest tokens of each.  ``shared`` is the number of a set's
    tokens, from this one on in order of rarity, that other groups have.  No overlap exceeds it if
    this is the first token in common.  ``sets`` has item, group and tokens.
    """

    def read(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.concatenate([np.zeros(0, np.int64), *batch["tokens"]])
        return np.repeat(batch["group"].to_numpy(np.int64), batch["tokens"].map(len)), tokens.view(np.uint64)

    matrix = saved(tokens_in_other_groups(sets.select("group", "tokens"), read, parts), "matrix")
    covered = matrix.groupBy("group").agg(F.count("*").alias("found"))
    smallest = sets.groupBy("group").agg(F.min(F.size("tokens")).alias("size"))
    opened = covered.join(smallest, "group").where(enough(F.col("found"), F.col("size"))).select("group")
    matrix = matrix.join(opened, "group")
    wide = matrix.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1")
    members = sets.join(opened, "group").select("item", "group", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    # A set needs most of its tokens in other groups; of those it tries the rarest.
    tried = members.join(wide, "token").groupBy("item", "group", "size").agg(F.sort_array(F.collect_list(F.struct("groups", "token"))).alias("rarest"))
    unshared = F.col("size") - F.size("rarest")
    spare = F.floor(F.col("size") * (100 - LEAST_PERCENT) / 100)
    few = F.slice("rarest", F.lit(1), (spare - unshared + 1).cast("int"))
    tried = tried.where(enough(F.size("rarest"), F.col("size"))).select(
        "item", "group", "size", F.size("rarest").alias("all"), F.posexplode(few).alias("before", "r")
    )
    tried = tried.withColumn("shared", F.col("all") - F.col("before"))
    return saved(tried.select("item", "group", "size", "shared", "r.token"), "rarest-tokens")


def pairs_across(some: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of sets in different groups with a token in common whose shared tokens suffice for a link."""
    columns = ("item", "group", "size", "shared")
    one, other = (x.select("token", *[F.col(c).alias(f"{c}_{s}") for c in columns]) for x, s in ((some, "a"), (others, "b")))
    enough = f"{100 + LEAST_PERCENT} * least(shared_a, shared_b) >= {LEAST_PERCENT} * (size_a + size_b)"
    found = one.join(other, "token").where(f"item_a <> item_b AND group_a <> group_b AND {enough}")
    return found.select(F.greatest("item_a", "item_b").alias("a"), F.least("item_a", "item_b").alias("b")).distinct()


def regrouped(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``sets`` with their ``group``: the item's component in ``groups``, or else the item itself.

    0 marks shared tokens, so groups are numbered from 1 up and from -1 down.
    """
    number = F.coalesce("component", "item")
    others = [c for c in sets.columns if c != "group"]
    found = sets.drop("group").join(groups.withColumnRenamed("node", "item"), "item", "left")
    return found.select(*others, F.when(number >= 0, number + 1).otherwise(number).alias("group"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to.

    Takes doc_id and text.  Words are runs of characters other than ASCII white space, and A to Z
    count as a to z.  Documents without words have no tokens and link with nothing.  Rows with the
    same id are one document as far as links go; each has its own number of tokens.  Rows without
    an id have the component of an equal text that has one, or else NULL.
    """
    spark = docs.sparkSession
    parts = PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    every = saved(docs.mapInPandas(summaries, "doc_id long, n_shingles long, n_looked_at long, set_id long, set_check long"), "summaries")
    key = ["set_id", "set_check"]
    distinct = every.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("item"), F.first("n_shingles").alias("size"), F.first("n_looked_at").alias("seen"), F.count("*").alias("copies")
    ).where("item IS NOT NULL")

    def read(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        some: list[np.ndarray] = []
        ids: list[int] = []
        for portion in in_portions(zip(batch["text"])):
            for tokens in token_sets([t for (t,) in portion]):
                some.append(looked_at(tokens))
                ids.append(set_ids(tokens)[0] or 1)
        return np.repeat(np.array(ids, np.int64), [len(x) for x in some]), np.concatenate([np.zeros(0, np.uint64), *some])

    found = tokens_in_other_groups(docs.select("text"), read, parts).groupBy("group").agg(F.count("*").alias("found"))
    spare = F.floor(F.col("size") * (100 - LEAST_PERCENT) / 100)
    left = (
        distinct.join(found.withColumnRenamed("group", "set_id"), "set_id", "left")
        .where(F.coalesce("found", F.lit(0)) >= F.col("seen") - spare)
        .select("item", "set_id", "set_check")
    )

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for portion in in_portions(zip(batch["item"], batch["set_id"], batch["set_check"], batch["text"])):
                items, a, b, texts = zip(*portion)
                rows = [(i, t.view(np.int64)) for i, *own, t in zip(items, a, b, token_sets(texts)) if set_ids(t) == tuple(own)]
                yield pd.DataFrame(rows, columns=["item", "tokens"])

    texts = docs.join(left, docs["doc_id"] == left["item"]).select("item", "set_id", "set_check", "text")
    sets = saved(texts.mapInPandas(full_sets, "item long, tokens array<long>"), "token-sets")

    close = saved(verified(centred(sets), sets), "links")
    groups = connected_components(close)
    tried = rarest_tokens(saved(regrouped(sets, groups), "grouped-sets"), parts)
    # Each set first meets the one that has the token and fewest tokens of its own.  Sets with a
    # passage in common link through that one if they link at all, so large families join up here.
    own = F.col("size") - F.col("shared")
    least = tried.groupBy("token").agg(F.min_by(F.struct("item", "group", "size", "shared"), F.struct(own, "item")).alias("of"))
    for others in (least.select("token", "of.*"), None):
        tried = saved(regrouped(tried, groups), "rarest-tokens")
        far = saved(verified(pairs_across(tried, tried if others is None else others), sets), "links")
        if not far.isEmpty():
            edges = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(far)
            groups = connected_components(edges)
        # What two sets have of their own counts against a link, and nobody has less than the least.
        bound = least.select("token", (F.col("of.size") - F.col("of.shared")).alias("least_own"))
        possible = (100 - LEAST_PERCENT) * F.col("shared") >= LEAST_PERCENT * (own + F.col("least_own"))
        tried = tried.join(bound, "token").where(possible).drop("least_own")
    groups = groups.select(F.col("node").alias("item"), F.col("component").alias("group"))
    placed = saved(distinct.join(groups, "item", "left").select(*key, "copies", F.coalesce("group", "item").alias("component")), "components")
    return every.select("doc_id", "n_shingles", *key).transform(with_components, placed)


def with_components(every: DataFrame, placed: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of all documents, from the components of the different sets.

    Sets that more than one in ``FREQUENT`` documents has are fewer than ``FREQUENT``, so they go to
    every task; copies of one text needn't meet in one.
    """
    key, often = ["set_id", "set_check"], F.col("copies") > every.count() / FREQUENT
    result = "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    none = every.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    some = every.where("n_shingles > 0").join(F.broadcast(placed.where(often).select(*key, F.col("component").alias("of_many"))), key, "left")
    many = some.where("of_many IS NOT NULL").select("doc_id", "n_shingles", F.col("of_many").alias("component_id"))
    few = some.where("of_many IS NULL").join(placed.where(~often), key, "left").select(*result)
    return none.unionByName(many).unionByName(few)
