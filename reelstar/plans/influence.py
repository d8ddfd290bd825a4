"""People ranked by influence: widely voted titles count, and so do influential colleagues."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.session import checkpoint_folder

FOLLOWED = 0.85  # share of a title's influence that comes from its people; the rest from its votes
TOLERANCE = 1e-5
BUSY = 1000  # people with more than one in so many credits are few, and are sent to all tasks


def _casts(wh, busy: int) -> tuple[DataFrame, DataFrame]:
    """(people, titles): a number for everyone credited on a title with votes, and those titles with their people's numbers."""
    voted = wh.fact_title_performance.filter("numVotes > 0").select("tconst", "numVotes")
    credits = wh.bridge_title_person.select("tconst", "nconst").distinct().join(voted, "tconst").checkpoint()
    people = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles")).withColumn(
        "person", F.monotonically_increasing_id()).checkpoint()
    many = F.col("titles") * busy > credits.count()
    titles = credits.join(people, "nconst").groupBy("tconst", "numVotes").agg(
        F.collect_list(F.when(~many, F.col("person"))).alias("people"), F.collect_list(F.when(many, F.col("person"))).alias("busy"))
    return people, titles.select(F.monotonically_increasing_id().alias("title"), "numVotes", "people", "busy",
                                 (F.size("people") + F.size("busy")).alias("size")).checkpoint()


def _returned(titles: DataFrame, state: DataFrame) -> DataFrame:
    """``title, back``: each person takes equal shares of ``d`` from their titles and gives each title the mean of them."""
    given = titles.join(state.select("title", "d"), "title").withColumn("share", F.col("d") / F.col("size"))
    to_title = given.select("title", "share", F.explode("people").alias("person")).select(
        "title", F.avg("share").over(Window.partitionBy("person")).alias("mean"))
    busy = given.select("share", F.explode("busy").alias("person")).groupBy("person").agg(F.avg("share").alias("mean"))
    from_busy = titles.select("title", F.explode("busy").alias("person")).join(F.broadcast(busy), "person").select("title", "mean")
    return to_title.unionByName(from_busy).groupBy("title").agg(F.sum("mean").alias("back"))


def person_influence(wh, tolerance: float = TOLERANCE, busy: int = BUSY) -> DataFrame:
    """``nconst, primaryName, influence`` of everyone credited on a title with votes; all add up to 1.

    A person gets an equal share of the influence of each of their titles. A title has its share of
    all votes and, for the greater part, equal shares of the influence of its people. These linear
    equations are solved on the titles' lists of people. Since their matrix has real eigenvalues between
    1 - ``FOLLOWED`` and 1, Chebyshev steps need some 25 rounds, where repeated substitution
    needs several times as many. Rounds end when no title would change by more than ``tolerance``.
    """
    checkpoint_folder(wh.fact_title_performance.sparkSession)
    people, titles = _casts(wh, busy)
    votes = titles.agg(F.sum("numVotes")).first()[0] or 1

    centre, radius = (2 - FOLLOWED) / 2, FOLLOWED / 2
    # The solution so far, what the equations still lack, and the next step.
    lacking = (1 - FOLLOWED) * F.col("numVotes") / F.lit(votes)
    state = titles.select("title", F.lit(0.0).alias("x"), lacking.alias("r"), (lacking / centre).alias("d")).checkpoint()
    turn = radius / centre
    for round_ in count(1):
        following = 1 / (2 * centre / radius - turn)
        rest = F.col("r") - F.col("d") + FOLLOWED * F.col("back")
        state = state.join(_returned(titles, state), "title").select(
            "title", (F.col("x") + F.col("d")).alias("x"), rest.alias("r"),
            (following * turn * F.col("d") + 2 * following / radius * rest).alias("d")).checkpoint()
        turn = following
        if round_ % 4 == 0 and not (state.agg(F.max(F.abs(F.col("d") / F.col("x")))).first()[0] or 0) > tolerance:
            break
    found = titles.join(state, "title").select((F.col("x") / F.col("size")).alias("share"), F.explode(
        F.concat("people", "busy")).alias("person")).groupBy("person").agg(F.sum("share").alias("influence"))
    return wh.with_names(found.join(people, "person").select("nconst", "influence")).select("nconst", "primaryName", "influence")
