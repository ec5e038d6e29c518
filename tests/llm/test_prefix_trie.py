"""The trie of conversations against a plain grouping of all their beginnings."""

import hashlib
import random
from collections import defaultdict

from filmscope.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """The same columns from a dictionary of every beginning and the conversations that have it."""
    members, below = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, spare, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        spare[node] = sum(spare[x] for x in below[node]) + ((len(ids) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(node), above, len(ids), len(below[node]), leaves[node], spare[node], digest))
    return sorted(rows, key=lambda r: r[:2])


def built(spark, conversations):
    turns = [(i, n, *turn, "x") for i, told in conversations.items() for n, turn in enumerate(told)]
    random.Random(1).shuffle(turns)
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie(turns, ids).collect()), key=lambda r: r[:2])


def test_nodes_that_cross_ranges_add_up(spark):
    """Few different turns, made up, so that copies and common openings go through many ranges."""
    draw = random.Random(5)
    texts = ["", "no", "yes, and é", "漢字 \U0001f600"]
    told = lambda: tuple((draw.choice(["user", "bot"]), draw.choice(texts)) for _ in range(draw.randint(0, 5)))
    some = [told() for _ in range(40)]
    conversations = {i: some[0] if i % 3 == 0 else draw.choice(some) for i in range(400)}
    assert built(spark, conversations) == plain_trie(conversations)


def test_copies_and_continuations_of_one_conversation(spark):
    long = tuple(("user", str(n)) for n in range(300))
    for conversations in ({7: long}, {i: long for i in range(50)}, {i: long[: i * 7] for i in range(40)}, {3: ()}):
        assert built(spark, conversations) == plain_trie(conversations)


def test_missing_values_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Made-up turns: one without a number, which comes first, one without role and text, one without a conversation.
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, None, None), (None, 0, "user", "a")]
    expected = plain_trie({1: (("user", "a"), ("user", "b")), 2: (("user", "a"), ("", ""))})
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, schema)).collect()), key=lambda r: r[:2]) == expected
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
