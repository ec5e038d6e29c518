"""A manifest of a dataset: one digest that stands for all its rows, and proofs that a row is among them.

Every row has a digest.  Those of a source form a tree, in which three neighbours become one digest, and
the sources' own digests form one more tree above.  The manifest is a store of records, each from a digest
to those below it, five levels at a time.  To prove rows, their requests descend from the root: the digits of
a row's rank name the child to follow, and the others of each three are collected on the way.  The segments
of that path, joined from the last to the first, lead from the row back up to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmscope.llm.tables import saved
from filmscope.llm.text_columns import let
from filmscope.operators.numbering import numbered

#: Digests that become one, levels to a record, and with that the nodes on a record's lowest level.
FAN, LEVELS = 3, 5
WIDTH = FAN**LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(**changed: Column) -> Column:
    """The digest of a document: of each field its length in UTF-8, a colon and the value, or ``-`` for NULL.

    ``changed`` has fields that differ from the columns of their name.
    """

    def told(name: str) -> Column:
        text = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*map(told, FIELDS)))


def parents(level: Column) -> Column:
    """The digests of each three neighbours of ``level``; the last may be fewer."""
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(level, i * FAN + 1, FAN), "")))


def grow(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Trees over ``leaves``, which have group, rank and digest: one for each group.

    Returns the trees' tops (group, digest and ``records``, how many lead from there to a leaf), and for each
    distance from the leaves the records there: digest and ``below``, its levels from the lowest on.
    """
    sizes = saved(leaves.groupBy(F.col("group").alias("_group")).agg(F.count("*").alias("size")), "tree-sizes")
    nodes = leaves.select("group", "rank", "digest").join(sizes, F.col("group").eqNullSafe(F.col("_group")))
    left, tops, records = sizes.agg(F.max("size")).first()[0] or 1, [], []
    while not records or left > 1:
        # As many levels as it takes to come down to one node, and LEVELS at most.
        height = sum(((F.col("size") > FAN**k).cast("int") for k in range(LEVELS)), F.lit(0))
        steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), height)
        members = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        below = F.aggregate(steps, F.array("members"), lambda grown, _: F.concat(grown, F.array(parents(F.element_at(grown, -1)))))
        blocks = nodes.groupBy("group", "size", F.floor(F.col("rank") / WIDTH).alias("rank")).agg(members.alias("members"))
        blocks = blocks.select("group", "rank", F.ceil(F.col("size") / WIDTH).alias("size"), below.alias("below"))
        blocks = saved(blocks.withColumn("digest", F.element_at("below", -1)[0]), "tree-records")
        records.append(blocks.select("digest", "below").dropDuplicates(["digest"]))
        tops.append(blocks.where("size = 1").select("group", "digest", F.lit(len(records)).alias("records")))
        nodes = blocks.where("size > 1").select("group", "size", "rank", "digest")
        left = -(-left // WIDTH)
    every = tops[0]
    for more in tops[1:]:
        every = every.unionByName(more)
    return every, records


def segment(below: Column, place: Column) -> Column:
    """The way up through a record from ``place`` on its lowest level: on each level, what is ``left`` and ``right`` of it."""

    def beside(level: Column, at: Column) -> Column:
        start = at - at % FAN
        joined = lambda first, count: F.array_join(F.slice(level, first + 1, count), "")
        return F.struct(joined(start, at - start).alias("left"), joined(at + 1, start + FAN - 1 - at).alias("right"))

    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), F.size(below) - 1)
    at = lambda k: F.floor(place / F.element_at(F.array(*[F.lit(FAN**i) for i in range(LEVELS)]), k + 1)).cast("int")
    return F.transform(steps, lambda k: let(at(k), lambda x: beside(below[k], x)))


def descend(tops: DataFrame, records: list[DataFrame], asked: DataFrame) -> DataFrame:
    """value, top and ``siblings`` of each leaf in ``asked``, which has group, rank and value.

    ``tops`` has each tree's group, digest, records, top and siblings, the way from there to the root.  Requests that
    go through the same record go together, so it is opened once.
    """
    requests = []
    for _ in records:
        asked = asked.groupBy("group", F.floor(F.col("rank") / WIDTH).alias("rank")).agg(F.collect_list(F.struct("rank", "value")).alias("asked"))
        requests.append(saved(asked, "requests"))
        asked = requests[-1].select("group", "rank", F.lit(None).cast("string").alias("value"))
    columns = ["group", "rank", "digest", "top", "siblings"]
    entered = tops.withColumn("rank", F.lit(0).cast("long"))
    nodes = entered.where(F.col("records") == len(records)).select(columns)
    for distance in range(len(records) - 1, -1, -1):
        wanted = requests[distance].select(F.col("group").alias("_group"), F.col("rank").alias("_rank"), "asked")
        here = F.col("group").eqNullSafe(F.col("_group")) & (F.col("rank") == F.col("_rank"))
        opened = nodes.join(records[distance], "digest").join(wanted, here)
        place = lambda one: (one["rank"] % WIDTH).cast("int")
        step = lambda one: F.struct(
            one["rank"].alias("rank"),
            one["value"].alias("value"),
            F.get(F.col("below")[0], place(one)).alias("digest"),
            F.concat(segment(F.col("below"), place(one)), F.col("siblings")).alias("siblings"),
        )
        nodes = opened.select("group", "top", F.inline(F.transform("asked", step)))
        if distance:
            nodes = nodes.select(columns).unionByName(entered.where(F.col("records") == distance).select(columns))
            nodes = saved(nodes, "paths")
    return nodes.select("value", "top", "siblings")


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a row's digest leads to by way of its siblings."""
    return F.aggregate(siblings, leaf, lambda below, at: digest(F.concat(at["left"], below, at["right"])))


def siblings_digest(siblings: Column) -> Column:
    return digest(F.array_join(F.transform(siblings, lambda at: F.concat(at["left"], at["right"])), ""))


def prove(rows: DataFrame, asked: str = "true") -> DataFrame:
    """``rows`` that meet the condition ``asked``, with the manifest's root and the way up to it.

    ``rows`` has doc_id, source and ``leaf``, the row's digest, and any further columns, which are passed on.  Added
    are ``subroot``, the digest of the row's source, ``root``, and ``siblings`` from the row up: on each level the digests
    ``left`` and ``right`` of it in its three, joined.  ``fold`` leads from a leaf to the root with them.

    The rows of a source stand in the order of doc_id, NULL first, and those with the same id in the order of their
    digests, so repeated rows are leaves of their own.  NULL is a source, and comes first.  An empty table has no root.
    """
    given = [F.col(c) for c in rows.columns]
    told = rows.select(F.col("source").alias("group"), "doc_id", F.col("leaf").alias("digest"), F.struct(*given).alias("value"), F.expr(asked).alias("asked"))
    leaves = numbered(told, "group", ["doc_id", "digest"])
    tops, records = grow(leaves)
    sources = tops.select(F.lit(0).alias("group"), F.col("group").alias("source"), "digest", F.struct("group", "digest", "records").alias("value"))
    sources = numbered(sources, "group", ["source"])
    root, upper = grow(sources)
    root = root.select("group", "digest", "records", F.col("digest").alias("top"), F.array().cast("array<struct<left:string,right:string>>").alias("siblings"))
    paths = descend(root, upper, sources.select("group", "rank", "value"))
    tops = saved(paths.select("value.*", F.struct(F.col("top").alias("root"), F.col("value.digest").alias("subroot")).alias("top"), "siblings"), "sources")
    found = descend(tops, records, leaves.where("asked").select("group", "rank", "value"))
    return found.select("value.*", "top.subroot", "top.root", "siblings")
