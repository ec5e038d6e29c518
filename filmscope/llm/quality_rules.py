"""Quality rules learned from labelled documents, applied as one conditional expression.

Sequential covering grows a conjunction of thresholds that picks out poor documents, prunes it
on labels it has not seen, and goes on with the documents that no rule covers yet.  The rules in
order make a decision list, which Spark evaluates with built-in functions in the pass that
measures the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmscope.llm.text_columns import WHITE_SPACE, let, lines, words

#: Labelled documents that rules are learned from, at most: a fixed choice by hash of the id.
LABELLED_SAMPLE = 10_000

SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20

#: What rules can test, each a function of the measured numbers.
FEATURES = {
    "n_words": lambda m: m["n_words"].cast("double"),
    "word_length": lambda m: m["word_chars"] / F.greatest(m["n_words"], F.lit(1)),
    "symbol_share": lambda m: m["n_symbols"] / F.greatest(m["word_chars"], F.lit(1)),
    "dup_line_share": lambda m: m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    "repeat_share": lambda m: m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)),
    "distinct_share": lambda m: m["n_distinct_words"] / F.greatest(m["n_words"], F.lit(1)),
    "words_per_line": lambda m: m["n_words"] / F.greatest(m["n_lines"], F.lit(1)),
}


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""
    windows = F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
    )

    def covered(placed: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        twice = F.filter(placed, lambda x, i: same(x, F.get(placed, i - 1)) | same(x, F.get(placed, i + 1)))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        reach = lambda s: F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return let(starts, lambda s: F.aggregate(reach(s), F.lit(0), lambda total, n: total + n))

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, covered))

    return let(windows, count)


def measurements(text: Column) -> Column:
    """A struct of counts over the whole ``text``; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    number = lambda c, name: c.cast("long").alias(name)
    filled = F.filter(lines(text), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")

    def of_words(hashes: Column) -> Column:
        return F.struct(
            number(F.size(hashes), "n_words"),
            number(F.length(F.translate(text, WHITE_SPACE, "")), "word_chars"),
            number(F.length(text) - F.length(F.translate(text, SYMBOLS, "")), "n_symbols"),
            number(let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))), "n_dup_lines"),
            number(repeated_words(hashes), "n_repeat_words"),
            number(F.size(F.array_distinct(hashes)), "n_distinct_words"),
            number(F.size(lines(text)), "n_lines"),
        )

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), of_words)


def base_failed(m: Column) -> Column:
    """Too short, or too much of it repeated, whatever the learned rules say."""
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, m: Column) -> Column:
        value = FEATURES[self.feature](m)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: dict[str, np.ndarray], size: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(size, bool), *[c.holds(rows) for c in rule]])


def grow(rows: dict[str, np.ndarray], poor: np.ndarray, most_conditions: int) -> Rule:
    """Add the condition that gains most information about poor documents, until none is left to gain."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while len(rule) < most_conditions and inside.any() and not poor[inside].all():
        share = max(poor[inside].mean(), 1e-9)
        best, gain = None, 1e-6
        for feature in FEATURES:
            for threshold in np.unique(np.quantile(rows[feature][inside], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    hit = inside & condition.holds(rows)
                    found = (hit & poor).sum()
                    if found and found * np.log2(found / hit.sum() / share) > gain:
                        best, gain = condition, found * np.log2(found / hit.sum() / share)
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(rows)
    return rule


def learn_rules(
    rows: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.9, most_rules: int = 8, most_conditions: int = 4
) -> list[Rule]:
    """A decision list for poor documents; empty if no rule is right often enough.

    Every third row prunes.  A rule counts if, of the pruning rows it covers, at least
    ``precision`` are poor, with one good row assumed on top so that few rows prove little.
    """
    rules: list[Rule] = []
    for_pruning = np.arange(len(poor)) % 3 == 2
    left = np.ones(len(poor), bool)

    def right(rule: Rule) -> float:
        hit = covers(rule, rows, len(poor)) & left & for_pruning
        return float((hit & poor).sum() / (hit.sum() + 1))

    while len(rules) < most_rules and (left & poor & ~for_pruning).any():
        growing = left & ~for_pruning
        rule = grow({k: v[growing] for k, v in rows.items()}, poor[growing], most_conditions)
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=right, default=())
        if not rule or right(rule) < precision:
            break
        rules.append(rule)
        left &= ~covers(rule, rows, len(poor))
    return rules


def labelled_measurements(docs: DataFrame, labels: DataFrame, most: int = LABELLED_SAMPLE) -> tuple[dict, np.ndarray]:
    """Features and verdicts (True: poor) of at most ``most`` labelled documents.

    Labels without an id or a quality don't count; repeated rows and documents with two labels count each time.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality"))
        .orderBy(F.xxhash64("_id"), "_id", "_quality")
        .limit(most)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    found = found.select("_id", "_quality", measurements(F.col("text")).alias("_m"))
    features = [f(F.col("_m")).alias(name) for name, f in FEATURES.items()]
    table = np.array(sorted(map(tuple, found.select(F.xxhash64("_id"), "_quality", *features).collect())), float)
    table = table.reshape(-1, 2 + len(features))
    return {name: table[:, 2 + i] for i, name in enumerate(FEATURES)}, table[:, 1] == 0


def verdict(m: Column, rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: whether the document stays."""
    result = F.when(base_failed(m), False)
    for rule in rules:
        holds = [c.column(m) for c in rule]
        result = result.when(F.expr("true") if not holds else _all(holds), False)
    return result.otherwise(True)


def _all(conditions: list[Column]) -> Column:
    first, *rest = conditions
    for c in rest:
        first = first & c
    return first


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The numbers behind each document's verdict, ``base_failed`` and ``kept``, by doc_id.

    A NULL text has no words and fails.  Repeated rows each get a verdict, and other columns are left out.
    """
    measured = docs.select("doc_id", measurements(F.col("text")).alias("_m"))
    m = F.col("_m")
    return measured.select("doc_id", "_m.*", base_failed(m).alias("base_failed"), verdict(m, rules).alias("kept"))


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns, repeated rows included."""
    return docs.where(let(measurements(docs["text"]), lambda m: verdict(m, rules)))
