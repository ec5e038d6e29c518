"""Near-duplicate groups against all pairs, on tables with copies, edits and shared passages."""

import random
import re

import pytest

from filmscope.llm import near_duplicates
from filmscope.llm.components import connected_components


def tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def brute_force(texts):
    sets = {i: tokens(t) for i, t in texts.items()}
    label = {i: i for i in texts}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    holders = {}
    for i, own in sets.items():
        for t in own:
            holders.setdefault(t, []).append(i)
    for a, b in {(x, y) for ids in holders.values() for x in ids for y in ids if x < y}:
        both = len(sets[a] & sets[b])
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            label[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(df).collect()}


def invented_texts():
    """Made-up documents: chains of edits whose ends do not link, short ones, and shared passages."""
    draw = random.Random(6)
    words = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    passages = [words(60) for _ in range(3)]
    texts = {0: None, 1: "", 2: " \n ", 3: "One two", 4: "one  TWO", 5: "two one", 6: "a a a a a a a a", 7: "a a a a a"}
    for start in range(10, 130, 12):
        current = words(draw.choice([12, 40, 120, 400]))
        for i in range(start, start + 12):
            texts[i] = " ".join(current)
            for _ in range(draw.choice([0, 1, max(1, len(current) // 50)])):
                current = list(current)
                current[draw.randrange(len(current))] = f"w{draw.randrange(3000)}"
    for i in range(130, 220):
        parts = [draw.choice(passages) for _ in range(draw.choice([1, 2]))] + [words(draw.choice([3, 10, 25, 60]))]
        texts[i] = " ".join(w for part in parts for w in part)
    return texts


def test_groups_equal_all_pairs(spark, monkeypatch):
    texts = invented_texts()
    rows = [(i, t, "x") for i, t in texts.items()]
    df = spark.createDataFrame([*rows, rows[20]], "doc_id long, text string, item string").repartition(6)
    assert found(df) == brute_force(texts)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_groups_of_whole_tables_equal_all_pairs(spark, folder, request):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    assert found(docs) == brute_force({r["doc_id"]: r["text"] for r in docs.collect()})


def test_no_documents_and_no_ids(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert found(df) == {None: (2, 4), 4: (2, 4)}
    assert found(df.limit(0)) == {}


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (95, 100), (7, 7), (200, 200)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
