"""Operators and column functions on small inputs built here, including odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from filmscope.functions.expressions import cut_bins, model_roi, tag_count
from filmscope.functions.parsing import format_tag_list, parse_tag_list, to_iso_date, to_number
from filmscope.operators.aggregates import crosstab_counts, group_stats, qualify_groups
from filmscope.operators.quantiles import (
    approx_quantiles,
    box_outliers,
    box_stats,
    exact_quantiles,
    group_median,
    order_bucket,
)
from filmscope.operators.ranking import arg_max, top_k
from filmscope.operators.statistics import corr_matrix, density_profile
from filmscope.operators.windows import mark_extremes, rolling_mean


def one_col(spark, values, t="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {t}")


def test_to_number(spark):
    got = [r[0] for r in one_col(spark, ["1994.0", "1e2", "Not Rated", "NaN", "7d", " 95.0 ", "90 min", None]).select(to_number("x")).collect()]
    assert got == [1994.0, 100.0, None, None, None, 95.0, None, None]
    ints = [r[0] for r in one_col(spark, ["1994.0", "1994.9", "-3.5"]).select(to_number("x", integer=True)).collect()]
    assert ints == [1994, 1994, -3]


def test_to_iso_date(spark):
    got = [r[0] for r in one_col(spark, ["2019-01-05", "2019-13-45", "0000-00-00", "12/31/1999", "2019-1-5", "TBA"]).select(to_iso_date("x")).collect()]
    assert [str(d) if d else None for d in got] == ["2019-01-05", None, None, None, None, None]


def test_parse_tag_list(spark):
    values = ["""["Kids' Film", 'B']""", "['a, b']", "[]", "['A'", "Drama, Comedy", "[1, 2]", None]
    got = [r[0] for r in one_col(spark, values).select(parse_tag_list("x")).collect()]
    assert got == [["Kids' Film", "B"], ["a, b"], [], None, None, None, None]


def test_tag_list_round_trip(spark):
    values = ["['Drama', 'Crime']", """['Drama', "Kids' Film"]""", "[]"]
    df = one_col(spark, values).select(format_tag_list(parse_tag_list("x")).alias("y"))
    assert [r.y for r in df.collect()] == values


def test_tag_count(spark):
    df = spark.createDataFrame([(["A", "A", "Unknown"],), (None,)], "x array<string>")
    assert [r[0] for r in df.select(tag_count("x", ignore="Unknown")).collect()] == [2, 0]


def test_cut_bins(spark):
    labels = ["negative", "neutral", "positive"]
    df = one_col(spark, [-1.0, -0.1, 0.1, 1.0, 1.5, None], "double")
    got = [r[0] for r in df.select(cut_bins("x", [-1.0, -0.1, 0.1, 1.0], labels)).collect()]
    assert got == [None, "negative", "neutral", "positive", None, None]


def test_model_roi(spark):
    df = spark.createDataFrame([(1000.0, 5000.0), (2000.0, 5000.0), (None, 5000.0), (2000.0, None)], "b double, r double")
    assert [x[0] for x in df.select(model_roi("r", "b")).collect()] == [0.0, 1.5, 0.0, None]


def test_group_stats_single_value(spark):
    df = spark.createDataFrame([("a", 5.0)], "k string, v double")
    r = group_stats(df, ["k"], "v").first()
    assert r.std is None and r.n == 1


def test_corr_matrix_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 3.0), (2.0, 3.0, 3.0), (3.0, 2.0, 3.0), (None, 9.0, 3.0), (9.0, None, 3.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.r for r in corr_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.5)
    assert got[("b", "a")] == pytest.approx(0.5)
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "a")] == 1.0


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([("g", v) for v in [1.0, 2.0, 3.0, 10.0]], "k string, v double")
    box = box_stats(df, ["k"], "v").first()
    assert (box.q1, box.median, box.q3) == pytest.approx((1.75, 2.5, 4.75))
    assert (box.whisker_lo, box.whisker_hi) == pytest.approx((1.0, 4.75))
    assert box.n_outliers == 1
    out = box_outliers(df, box_stats(df, ["k"], "v"), ["k"], "v").collect()
    assert [(r.v, r.side) for r in out] == [(10.0, "high")]


def test_exact_quantiles_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [(k, float(rng.randint(0, 40))) for k in "abc" for _ in range(rng.randint(1, 60))]
    rows += [("d", None)]  # a group with no values yields no row
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", {"q1": 0.25, "med": 0.5, "q9": 0.9}).collect()}
    for k in "abc":
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q9", 0.9)):
            pos = p * (len(vals) - 1)
            lo, hi = vals[math.floor(pos)], vals[math.ceil(pos)]
            assert getattr(got[k], name) == pytest.approx(lo + (pos - math.floor(pos)) * (hi - lo))
    assert "d" not in got


def test_order_bucket_never_reorders(spark):
    # Negative, signed zero, tiny, powers of two, huge and non-finite values.
    values = [
        float("-inf"), -1e300, -1e6, -1024.0, -1.5, -1.0, -1e-300, -0.0, 0.0, 5e-324, 1e-9,
        0.5, 1.0, 1.0000000001, 2.0, 4.0, 8.0, 1024.0, 4096.0, 4097.0, 1e15, 1e300, float("inf"), float("nan"),
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    rows = df.select("v", order_bucket("v").alias("b"), order_bucket("v", 4096 << 10).alias("f")).orderBy("v").collect()
    buckets = [r.b for r in rows]
    assert buckets == sorted(buckets)
    fine = [r.f for r in rows]
    assert fine == sorted(fine)
    # For finite values a fine id shifted right by the fine bits is the coarse id.
    finite = [(r.f, r.b) for r in rows if math.isfinite(r.v)]
    assert [f >> 10 for f, _ in finite] == [b for _, b in finite]


def test_exact_quantiles_continuous_hot_group(spark):
    import random

    rng = random.Random(11)
    rows = [("hot", rng.lognormvariate(0, 2) * rng.choice([-1, 1])) for _ in range(3000)]
    rows += [("hot", 1.0 + i * 1e-12) for i in range(200)]  # near-equal values sharing a bucket
    rows += [("hot", 3.25)] * 300  # one value repeated
    rows += [("cold", float(v)) for v in (5, -2, 7)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "top": 1.0, "bottom": 0.0}
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", probs).collect()}
    for k in ("hot", "cold"):
        vals = sorted(v for kk, v in rows if kk == k)
        assert got[k].n == len(vals)
        for name, p in probs.items():
            pos = p * (len(vals) - 1)
            lo, hi = vals[math.floor(pos)], vals[math.ceil(pos)]
            assert getattr(got[k], name) == pytest.approx(lo + (pos - math.floor(pos)) * (hi - lo), rel=1e-12)


def test_group_median_even_count(spark):
    df = spark.createDataFrame([(1, 1.0, 4.0), (1, 2.0, None), (1, 3.0, 6.0), (1, 10.0, 8.0)], "k int, a double, b double")
    r = group_median(df, ["k"], ["a", "b"]).first()
    assert r.median_a == pytest.approx(2.5) and r.median_b == pytest.approx(6.0)


def test_approx_quantiles_rank_error(spark):
    n = 5000
    df = spark.range(n).select(F.lit("g").alias("k"), (F.col("id") * 7 % n).cast("double").alias("v"))
    r = approx_quantiles(df, ["k"], "v", {"median": 0.5}, rank_error=0.001).first()
    assert r.n == n
    assert abs((r.median + 1) - math.ceil(0.5 * n)) <= 0.01 * n


def test_rolling_mean_rows_not_years(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (2, 2.0), (3, 3.0), (7, 4.0), (8, 5.0), (9, 6.0), (10, None)], "y int, v double"
    )
    got = [r.t for r in rolling_mean(df, "y", "v", 5, name="t").orderBy("y").collect()]
    assert got[:4] == [None] * 4 and got[4] == pytest.approx(3.0) and got[5] == pytest.approx(4.0) and got[6] is None


def test_mark_extremes_overlap(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0)], "g string, m double")
    got = {r.g: r.tier for r in mark_extremes(df, "m", "g", 3).collect()}
    assert sorted(got.values()) == ["bottom", "top", "top", "top"] and got["a"] == "bottom"


def test_arg_max_tie_to_smallest_key(spark):
    df = spark.createDataFrame([(90, 7.0), (100, 7.0), (80, 6.0)], "k int, v double")
    assert arg_max(df, "k", "v").first().k == 90


def test_top_k_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "g string, n int")
    assert [r.g for r in top_k(df, "n", 2, "g").orderBy("n", "g").collect()] == ["a", "b"]


def test_crosstab_zero_fill(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (None, "x")], "r int, c string")
    got = {(row.r, row.c): row.n for row in crosstab_counts(df, "r", "c").collect()}
    assert got == {(1, "x"): 2, (1, "y"): 0, (2, "x"): 0, (2, "y"): 1}


def test_qualify_groups_exact_threshold(spark):
    # Ten values whose mean is exactly 7.5 but whose float sum is not exact.
    vals = [7.1, 7.9, 7.3, 7.7, 7.2, 7.8, 7.4, 7.6, 7.5, 7.5]
    df = spark.createDataFrame([("d", v) for v in vals] + [("e", 7.4)] * 5, "k string, v double").repartition(7)
    got = {r.k for r in qualify_groups(df, ["k"], "v", 5, 7.5).collect()}
    assert got == {"d"}


def test_density_integrates_to_one(spark):
    import random

    rng = random.Random(3)
    df = spark.createDataFrame([("g", rng.gauss(6, 1)) for _ in range(300)], "k string, v double")
    rows = sorted(density_profile(df, "k", "v", points=200).collect(), key=lambda r: r.point)
    step = rows[1].grid_value - rows[0].grid_value
    assert sum(r.density for r in rows) * step == pytest.approx(1.0, abs=0.03)


def test_density_skips_constant_group(spark):
    df = spark.createDataFrame([("g", 5.0), ("g", 5.0), ("h", 1.0)], "k string, v double")
    assert density_profile(df, "k", "v").count() == 0


def test_null_group_key_keeps_its_quantiles_and_box(spark):
    rows = [(None, v) for v in [1.0, 2.0, 3.0, 10.0]] + [("g", v) for v in [4.0, 4.0, 6.0]]
    df = spark.createDataFrame(rows, "k string, v double")
    med = {r.k: r.med for r in exact_quantiles(df, ["k"], "v", {"med": 0.5}).collect()}
    assert med == {None: pytest.approx(2.5), "g": pytest.approx(4.0)}
    box = {r.k: r for r in box_stats(df, ["k"], "v").collect()}
    assert box[None].n == 4 and box[None].n_outliers == 1
    out = box_outliers(df, box_stats(df, ["k"], "v"), ["k"], "v").collect()
    assert [(r.k, r.v, r.side) for r in out] == [(None, 10.0, "high")]


def test_density_moments_match_sample_deviation(spark):
    import statistics

    values = [6.1, 7.3, 7.3, 5.0, 8.8, 6.6, 7.3]
    df = spark.createDataFrame([("g", v) for v in values], "k string, v double")
    rows = sorted(density_profile(df, "k", "v", points=5).collect(), key=lambda r: r.point)
    h = statistics.stdev(values) * len(values) ** -0.2
    assert rows[0].grid_value == pytest.approx(min(values) - 2 * h)
    assert rows[-1].grid_value == pytest.approx(max(values) + 2 * h)


def test_budget_band_edges(spark):
    from filmscope.plans.ratings import budget_band

    values = [None, float("nan"), -5.0, 0.0, 1.0, 9999.99, 1e4, 99_999.0, 1e5, 1e6, 1e7, 1e8, 3e9]
    df = spark.createDataFrame([(v,) for v in values], "budget double")
    got = [r[0] for r in df.select(budget_band("budget")).collect()]
    assert got == [
        None, None, None, None, "under 10K", "under 10K", "10K-100K", "10K-100K",
        "100K-1M", "1M-10M", "10M-100M", "100M+", "100M+",
    ]
