"""Weighing the members of a network by who links to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.config import stored

DAMPING = 0.85
_STEPS = 3  # passes along the links in one job


def influence(members: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = 5e-4) -> DataFrame:
    """The influence of each of ``members`` (one column, ``member``) in a network; all influences add up to 1.

    ``links`` has ``member``, ``to`` and ``weight``.  A member passes on ``damping`` of its influence along its links, in
    proportion to their weights; what is left over, and the influence of members without links, is spread evenly.

    Spreading evenly gives all members the same amount, so it only scales the result.  The solution is found as a series:
    everyone starts with 1, and what arrives after one, two, three passes along the links is added up.  Only members that
    something has reached take part in the next pass.  Once a pass brings nobody more than ``tolerance``, all later ones
    bring nobody more than that share of the whole, as everyone started with 1.  So the number of passes doesn't depend on
    how many members there are.
    """
    weights = links.groupBy("member").agg(F.sum("weight").alias("all"))
    shares = stored(
        links.join(weights, "member").select("member", "to", (F.lit(damping) * F.col("weight") / F.col("all")).alias("share")), "links")
    wave = shares.groupBy("to").agg(F.sum("share").alias("amount"))
    waves = []

    def passed_on(came: DataFrame) -> DataFrame:
        # Merged, as each pass would otherwise send its amounts through the driver to all tasks.
        reached = shares.join(came.withColumnRenamed("to", "member").hint("merge"), "member")
        return reached.groupBy("to").agg(F.sum(F.col("share") * F.col("amount")).alias("amount"))

    while True:
        passes = [wave]
        for _ in range(_STEPS - 1):
            passes.append(passed_on(passes[-1]))
        tagged = [p.select("to", "amount", F.lit(i).alias("step")) for i, p in enumerate(passes)]
        waves.append(stored(reduce(DataFrame.union, tagged), "influence"))
        last = waves[-1].where(F.col("step") == _STEPS - 1).select("to", "amount")
        if (last.agg(F.max("amount")).first()[0] or 0.0) <= tolerance:
            break
        wave = passed_on(last)
    reached = reduce(DataFrame.union, waves).groupBy(F.col("to").alias("member")).agg(F.sum("amount").alias("amount"))
    amounts = stored(members.join(reached, "member", "left").select("member", (1 + F.coalesce("amount", F.lit(0.0))).alias("amount")), "influence")
    total = amounts.agg(F.sum("amount")).first()[0]
    return amounts.select("member", (F.col("amount") / F.lit(total)).alias("influence"))
