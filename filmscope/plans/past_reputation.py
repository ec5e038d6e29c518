"""Reputation scores that know only the past, for testing rating models on films as they came out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmscope.functions.parsing import to_iso_date
from filmscope.plans.rating_model import REPUTATION_TARGET, ROLES


def past_reputation_scores(rated: DataFrame) -> DataFrame:
    """``id, role, name, n_earlier, score`` for each rated line and role.

    ``n_earlier`` counts the rated lines of the same name and role with an earlier release day, and ``score`` is their
    mean vote average.  Where they have none, it is that of all rated lines released earlier, and NULL without those.
    A line without a valid release date has no score, and is earlier than no other.

    Lines are summed up by name and day first.  So a name's running sums go over the days on which it had releases, of
    which a calendar has a limited number, however many lines the name is on.
    """
    roles = F.inline(F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("name")) for role in ROLES]))
    lines = rated.select("id", to_iso_date("release_date").alias("day"), F.col(REPUTATION_TARGET).alias("vote"), roles)
    sums = [F.count("*").alias("n"), F.sum("vote").alias("total"), F.count("vote").alias("votes")]

    def earlier(days: DataFrame, names: list[str], prefix: str) -> DataFrame:
        before = Window.partitionBy(*names).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        mean = F.sum("total").over(before) / F.nullif(F.sum("votes").over(before), F.lit(0))
        return days.select(*names, "day", F.sum("n").over(before).alias(f"{prefix}_n"), mean.alias(f"{prefix}_mean"))

    dated = lines.where("day IS NOT NULL")
    own = earlier(dated.where("name IS NOT NULL").groupBy("role", "name", "day").agg(*sums), ["role", "name"], "own")
    # One row for each day, so a window over all of them stays small.
    every = earlier(dated.where(F.col("role") == ROLES[0]).groupBy("day").agg(*sums), [], "all")
    found = lines.join(own, ["role", "name", "day"], "left").join(every, "day", "left")
    return found.select(
        "id", "role", "name", F.coalesce("own_n", F.lit(0)).alias("n_earlier"), F.coalesce("own_mean", "all_mean").alias("score")
    )
