"""What each person adds to the ratings of their films, told apart from those they work with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmscope.plans.rating_model import ROLES
from filmscope.sources.workspace import reuse

#: How strongly effects are drawn to 0: a name needs about this many films to count half.
PULL = 5.0
#: No effect is further than this from its exact value.
PRECISION = 1e-5
SCORES = "role string, name string, n long, score double"


def person_rating_effects(popular: DataFrame, pull: float = PULL, precision: float = PRECISION) -> DataFrame:
    """``role, name, n, score``: the rating of a film to expect from one person's part in it.

    A line's rating is taken as a base plus an effect of each of its people.  Base and effects make the squared misses
    over all lines plus ``pull`` times the squared effects as small as they can be.  ``score`` is the base plus the
    person's effect and ``n`` their lines.  A row without a name for each role has the base and all lines.  A missing
    name adds nothing, repeated lines count each, and without lines there are no rows.

    The effects solve linear equations with one unknown for each name.  Conjugate gradients need only sums over pairs of
    people who share films, so each step is one join and one sum over those pairs, and the driver sees nothing but totals.
    """
    teams = popular.groupBy(*ROLES).agg(F.count("*").alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    named = F.filter(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("name")) for r in ROLES]), lambda p: p["name"].isNotNull())
    teams = reuse(teams.select("n", "total", named.alias("people")))
    n_lines, total = teams.agg(F.sum("n"), F.sum("total")).first()
    if not n_lines:
        return popular.sparkSession.createDataFrame([], SCORES)
    mean = total / n_lines
    members = teams.select("n", "total", "people", F.explode("people").alias("person"))
    shared = members.select("n", "person", F.explode("people").alias("other")).where("person <> other")
    shared = reuse(shared.groupBy("person", "other").agg(F.sum("n").alias("together")))

    n, effect, miss, step = (F.col(c) for c in ("n", "effect", "miss", "step"))
    weight = n + pull
    people = members.groupBy("person").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    people = reuse(people.select("person", "n", F.lit(0.0).alias("effect"), (F.col("total") - n * mean).alias("miss")).withColumn("step", miss / weight))
    sums = F.sum(miss * miss / weight), F.sum(miss * miss), F.sum(n * miss / weight)
    left, squares, stepped = people.agg(*sums).first()
    # The equations' least eigenvalue is ``pull`` or more, which bounds the error by what is still missed.
    while squares and squares**0.5 > precision * pull:
        partners = shared.join(people.select(F.col("person").alias("other"), "step"), "other")
        partners = partners.groupBy("person").agg(F.sum(F.col("together") * step).alias("of_partners"))
        change = F.coalesce("of_partners", F.lit(0.0)) + weight * step - n * (stepped / n_lines)
        people = reuse(people.join(partners, "person", "left").select("person", "n", "effect", "miss", "step", change.alias("change")))
        length = left / people.agg(F.sum(step * F.col("change"))).first()[0]
        people = people.select("person", "n", (effect + length * step).alias("effect"), (miss - length * F.col("change")).alias("miss"), "step")
        before = left
        left, squares, fresh = people.agg(*sums).first()
        people = people.withColumn("step", miss / weight + (left / before) * step)
        stepped = fresh + (left / before) * stepped
    base = mean - (people.agg(F.sum(n * effect)).first()[0] or 0.0) / n_lines
    everyone = popular.sparkSession.createDataFrame([(role, None, n_lines, base) for role in ROLES], SCORES)
    return people.select("person.role", "person.name", "n", (effect + base).alias("score")).unionByName(everyone)
