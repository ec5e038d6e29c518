"""The trie of conversations that begin alike, built without comparing conversations pairwise.

Conversations are sorted by their turns, so those that share their first turns lie side by side.
Each neighbouring pair is an edge whose depth is the number of turns they share.  A union-find takes
the edges of a range from the deepest on: each merge of two components is a node where conversations
part.  All that is told of a node is a sum over its edges.  So a range hands on only the nodes at its
two ends, which may go on in the next range, and those are added up along with the edges between ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmscope.llm.tables import saved

#: Bytes that stand for a turn in a sort key: a digest of role and text, then the text's code points.
RECORD = 20
#: Turns to a range at most, on average; a range's keys are held in memory.
RANGE_TURNS = 2_000_000
#: Conversations whose ids are handed on together, and rows to a batch.
BATCH = 50_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

#: kind is "whole" for a finished node, "part" for a range's share of one, "ends" for ids that end at such a
#: node, and "range" for the first and last key of a range.  weight sums the code points that neighbours share.
FOREST = (
    "kind string, range int, place int, node binary, parent binary, depth int, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, weight long, above long, ends string, first binary, last binary"
)
COLUMNS = [part.split()[0] for part in FOREST.split(", ")]
ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
ARROW_SCHEMA = pa.schema([(name, ARROW[kind]) for name, kind in map(str.split, FOREST.split(", "))])


def conversation_keys(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """conv_id and ``key``, the records of its turns in order, for each conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    record = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    told = turns.select("conv_id", F.struct(F.col("turn"), record.alias("record")).alias("told"))
    if ids is not None:
        told = told.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    told = told.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    return told.select("conv_id", F.unhex(F.array_join("told.record", "")).alias("key"))


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of turns with which both keys begin."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // RECORD
    differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differ.argmax()) // RECORD


def code_points(key: bytes) -> np.ndarray:
    """Code points in the texts of the first 0, 1, 2, ... turns."""
    texts = np.frombuffer(key, np.uint8).reshape(-1, RECORD)[:, 16:].copy().view(">u4")[:, 0]
    return np.concatenate([[0], np.cumsum(texts, dtype=np.int64)])


def node_names(key: bytes) -> list[bytes]:
    """A name for the node of the first 0, 1, 2, ... turns."""
    digest = hashlib.md5()
    names = [digest.digest()]
    for start in range(0, len(key), RECORD):
        digest.update(key[start : start + RECORD])
        names.append(digest.copy().digest())
    return names


def merged_neighbours(depths: list[int], shared: np.ndarray, ids: list[int]) -> tuple[list[int], ...]:
    """Nodes where the sorted conversations of a range end or part: depth, parent, children, first, last, least id.

    ``shared[i]`` is the number of turns that i has in common with i - 1.  Nodes 0, 1, ... are the
    conversations' own ends, and a copy's is marked by the parent -2.  The last node is the root, with parent -1.
    """
    above, node = list(range(len(ids))), list(range(len(ids)))
    depth, parent, children = list(depths), [-1] * len(ids), [0] * len(ids)
    first, last, least = list(range(len(ids))), list(range(len(ids))), list(ids)

    def component(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    def branch(child: int, at: int) -> int:
        parent[child] = len(depth)
        for column, value in ((depth, at), (parent, -1), (children, 1), (first, first[child]), (last, last[child]), (least, least[child])):
            column.append(value)
        return parent[child]

    for i in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
        a, b, at = component(i - 1), component(i), int(shared[i])
        left, right = node[a], node[b]
        if depth[left] > at:
            left = branch(left, at)
        if depth[right] > at:
            parent[right] = left
            children[left] += 1
        else:
            parent[right] = -2
        last[left], least[left] = last[right], min(least[left], least[right])
        above[b], node[a] = a, left
    peak = node[component(0)]
    if depth[peak] > 0:
        branch(peak, 0)
    return depth, parent, children, first, last, least


def range_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sorted conversations, with its columns range, conv_id and key."""
    filled = [batch for batch in batches if batch.num_rows]
    if filled:
        table = pa.Table.from_batches(filled)
        rows = forest_rows(table["range"][0].as_py(), table["conv_id"].to_pylist(), table["key"].to_pylist())
        yield from in_batches(rows)


def in_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_pylist(held, ARROW_SCHEMA)
            held = []
    yield pa.RecordBatch.from_pylist(held, ARROW_SCHEMA)


def forest_rows(number: int, ids: list[int], keys: list[bytes]) -> Iterator[dict]:
    depths = [len(key) // RECORD for key in keys]
    shared = np.array([0] + [shared_turns(a, b) for a, b in zip(keys, keys[1:])])
    lengths = [code_points(key) for key in keys]
    weights = np.cumsum([0] + [lengths[i][shared[i]] for i in range(1, len(keys))])
    leaves = np.cumsum([0] + [shared[i] < depths[i - 1] for i in range(1, len(keys))])
    depth, parent, children, first, last, least = merged_neighbours(depths, shared, ids)
    names = node_names(keys[0]), node_names(keys[-1])
    ends_range = lambda v: first[v] == 0 or last[v] == len(ids) - 1
    name = lambda v, at: names[first[v] > 0][at]

    yield {"kind": "range", "range": number, "first": keys[0], "last": keys[-1]}
    for v, up in enumerate(parent):
        if up == -2:
            continue
        low, high = first[v], last[v]
        ending = low
        while ending <= high and depths[ending] == depth[v]:
            ending += 1
        told = {
            "conv_id": least[v],
            "n_convs": high - low + 1,
            "n_leaves": int(1 + leaves[high] - leaves[low]),
            "weight": int(weights[high] - weights[low]),
        }
        for at in range(depth[up] + 1 if up >= 0 else 0, depth[v] + 1):
            row = told | {"depth": at, "above": int(lengths[low][max(at - 1, 0)]), "n_children": children[v] if at == depth[v] else 1}
            outer = at - 1 == depth[up] and up >= 0
            if ends_range(v):
                yield row | {"kind": "part", "node": name(v, at), "parent": name(v, at - 1) if at else None}
                continue
            ended = ",".join(map(str, ids[low:ending])) if at == depth[v] else ""
            row |= {"kind": "whole", "ends": hashlib.sha256(ended.encode()).hexdigest()}
            if outer and ends_range(up):
                yield row | {"parent": name(up, at - 1)}
            else:
                yield row | {"parent_conv_id": least[up] if outer else least[v]}
        if ends_range(v):
            for place, start in enumerate(range(low, ending, BATCH)):
                some = ",".join(map(str, ids[start : min(start + BATCH, ending)]))
                yield {"kind": "ends", "range": number, "place": place, "node": name(v, depth[v]), "ends": some}


def seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the edge between two ranges, from key ``before`` to key ``first``, adds to the nodes they share."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            for before, first in zip(batch["before"].to_pylist(), batch["first"].to_pylist()):
                met, names, lengths = shared_turns(before, first), node_names(first), code_points(first)
                for at in range(met + 1):
                    yield {
                        "kind": "part",
                        "node": names[at],
                        "parent": names[at - 1] if at else None,
                        "depth": at,
                        "n_convs": 0,
                        "n_children": -1 if at < met else 0,
                        "n_leaves": -1 if met == len(before) // RECORD else 0,
                        "weight": int(lengths[met]),
                        "above": int(lengths[max(at - 1, 0)]),
                    }

    yield from in_batches(rows())


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and the SHA-256 of its ids, which arrive in order, a piece at a time."""
    schema = pa.schema([("node", pa.binary()), ("ends", pa.string())])
    node, digest = None, None
    for batch in batches:
        done = []
        for name, some in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                done += [] if node is None else [{"node": node, "ends": digest.hexdigest()}]
                node, digest = name, hashlib.sha256()
            digest.update(some.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends": digest.hexdigest()}], schema)


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row for every distinct beginning of conversations, from the root, which has no turn.

    ``turns`` has conv_id, turn, role and text; ``ids`` has the conv_id of conversations that may have no
    turn at all.  A node's members are the conversations that begin with its turns.  Returned are
    ``conv_id``, the smallest member; ``depth``, the number of turns; ``parent_conv_id``, NULL for the root;
    ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes from here down; ``saved_tokens``, the code
    points that copies of shared turns repeat from here down, and ``ends_sha256``, a digest of the ids of
    members that have no further turn, ascending and joined by commas.

    A NULL turn number comes first, turns with equal numbers and repeated rows stay in an order that follows
    from their content, and a NULL role or text is an empty one.  Rows without conv_id and further columns
    play no part.  Without any conversation there is no node.  A conversation's key, of 20 bytes a turn, is one value.
    """
    keys = saved(conversation_keys(turns, ids), "conversation-keys")
    total = keys.agg(F.sum(F.octet_length("key") + 1)).first()[0] or 0
    ranges = max(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // (RANGE_TURNS * RECORD)))
    ordered = keys.repartitionByRange(ranges, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    ordered = ordered.select(F.spark_partition_id().alias("range"), "conv_id", "key")
    forest = saved(ordered.mapInArrow(range_forest, FOREST), "range-forests")

    # One row for each range, so this window stays small.
    before = F.lag("last").over(Window.orderBy("range"))
    borders = forest.where("kind = 'range'").select("first", before.alias("before")).where("before IS NOT NULL")
    parts = forest.where("kind = 'part'").unionByName(borders.mapInArrow(seams, FOREST))
    sums = ["n_convs", "n_children", "n_leaves", "weight"]
    same = ["parent", "depth", "above"]
    merged = parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *[F.max(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in sums])
    merged = saved(merged, "shared-nodes")

    pieces = forest.where("kind = 'ends'").select("node", "range", "place", "ends").repartition("node")
    digests = pieces.sortWithinPartitions("node", "range", "place").mapInArrow(joined_digests, "node binary, ends string")
    shared = merged.join(digests, "node", "left").withColumn("ends", F.coalesce("ends", F.lit(NO_ENDS)))
    whole = forest.where("kind = 'whole'")
    columns = ["conv_id", "depth", *sums, "above", "ends", "parent"]
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    outer = shared.select(columns).unionByName(whole.where("parent IS NOT NULL").select(columns)).join(above, "parent", "left")
    nodes = outer.unionByName(whole.where("parent IS NULL").select(*columns, "parent_conv_id"))
    return nodes.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("weight") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )
