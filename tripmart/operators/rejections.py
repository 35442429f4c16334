"""Rejected trips: which validity rules each breaks, and what each rule costs."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, functions as F

from tripmart.operators.staging import validity_rules

# Names of the rules of ``validity_rules``, in their order.
RULES = ["fare", "total", "distance", "duration", "tip", "month", "pickup_zone", "dropoff_zone"]


def _broken(staged: DataFrame) -> dict[str, Column]:
    """Whether each rule fails, or can't be decided because of a NULL."""
    return {name: ~F.coalesce(rule, F.lit(False)) for name, rule in zip(RULES, validity_rules(staged), strict=True)}


def rejected_trips(staged: DataFrame) -> DataFrame:
    """Every invalid staged row, repeats included, with the names of all rules it breaks."""
    names = F.concat_ws(",", *(F.when(broken, F.lit(name)) for name, broken in _broken(staged).items()))
    return staged.where(~F.col("is_valid")).select(
        "trip_id", "source_month", "pickup_datetime", "fare_amount", "total_amount", names.alias("broken_rules"))


def validity_rule_cost(staged: DataFrame) -> DataFrame:
    """Per file month and rule: rows it rejects, rows only it rejects, and the fares lost with those.

    One aggregation over all staged rows, so months without rejections appear
    with zeros; the rules become rows only after it.
    """
    broken = _broken(staged)
    only_one = reduce(add, (b.cast("int") for b in broken.values())) == 1
    fare = F.when(F.col("fare_amount") > 0, F.col("fare_amount"))
    monthly = staged.groupBy("source_month").agg(*(
        F.struct(F.lit(name).alias("rule"), F.count_if(b).alias("rejected_rows"), F.count_if(b & only_one).alias("sole_rows"),
                 F.coalesce(F.sum(F.when(b & only_one, fare)), F.lit(0.0)).alias("sole_fares")).alias(name)
        for name, b in broken.items()))
    return monthly.select("source_month", F.explode(F.array(*RULES)).alias("cost")).select("source_month", "cost.*")
