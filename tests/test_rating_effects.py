"""Effects of people on ratings against a plain least-squares solution."""

import numpy as np
import pytest

from filmscope import jobs
from filmscope.plans import inputs
from filmscope.plans.rating_effects import person_rating_effects

ROLES = ("Director", "Star1", "Writer")
LINES = "Director string, Star1 string, Writer string, rating double"


def plain_effects(lines):
    """role and name to (lines, score), by solving all equations at once."""
    names = sorted({(role, r[role]) for r in lines for role in ROLES if r[role] is not None})
    place = {name: i + 1 for i, name in enumerate(names)}
    on = np.zeros((len(lines), len(names) + 1))
    on[:, 0] = 1
    for i, r in enumerate(lines):
        on[i, [place[role, r[role]] for role in ROLES if r[role] is not None]] = 1
    pull = np.diag([0.0] + [5.0] * len(names))
    solved = np.linalg.solve(on.T @ on + pull, on.T @ np.array([float(r["rating"]) for r in lines]))
    found = {name: (int(on[:, i].sum()), solved[0] + solved[i]) for name, i in place.items()}
    return found | {(role, None): (len(lines), solved[0]) for role in ROLES}


def check(found, lines):
    found = {(r["role"], r["name"]): (r["n"], r["score"]) for r in found.collect()}
    expected = plain_effects(lines)
    assert found.keys() == expected.keys()
    assert all(found[k][0] == n and found[k][1] == pytest.approx(score, abs=1e-4) for k, (n, score) in expected.items())


def test_effects_with_a_name_on_a_third_of_all_lines(spark):
    """Made-up films: the busy director gets good stars, who earn the praise; some people work under one name in two roles."""
    draw = np.random.default_rng(2)
    rows = []
    for i in range(600):
        star = int(draw.integers(40))
        director = "busy" if star < 20 and i % 3 else f"d{draw.integers(80)}"
        writer = [None, director, f"w{draw.integers(200)}"][i % 3]
        rows.append((director if i % 11 else None, f"s{star}", writer, 5.0 + 2 * (star < 20) + float(draw.normal())))
    lines = spark.createDataFrame(rows + rows[:50], LINES)
    check(person_rating_effects(lines), lines.collect())


def test_effects_in_the_catalog(spark, odd_dir):
    lines = inputs.popular(jobs.films(spark, odd_dir)).select(*ROLES, "rating").collect()
    check(jobs.person_rating_effects(spark, odd_dir), lines)


def test_lines_without_names_or_no_lines(spark):
    unnamed = spark.createDataFrame([(None, None, None, 4.0), (None, None, None, 7.0)], LINES)
    assert sorted(map(tuple, person_rating_effects(unnamed).collect())) == [(role, None, 2, 5.5) for role in ROLES]
    assert person_rating_effects(unnamed.limit(0)).count() == 0
