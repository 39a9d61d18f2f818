"""What a trip normally costs, learned from trips of the same kind in other years.

Costs are counted in narrow steps per kind and year.  Such counts can be subtracted,
so the median over all other years comes from one small table: no trip sets its own
norm, and the trips are read once to learn and once to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Steps per unit of the logarithm: a norm is exact to about 1 %.
STEPS = 50
#: Trips of other years that a kind needs; with fewer, a wider kind is used.
LEAST_TRIPS = 20


def _kinds() -> list[Column]:
    """Kinds of a trip from narrow to wide: duration, transport and whether it leads abroad; duration; any trip."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("?"))
    abroad = (F.col("dest_city").isNotNull() & F.col("dest_state").isNull()).cast("string")
    return [F.concat_ws("|", text("duration_days"), text("transport_mode"), abroad), F.concat_ws("|", text("duration_days")), F.lit("")]


def cost_norms(fact: DataFrame) -> DataFrame:
    """For each kind of trip and year: the median cost in all other years, and how many trips it rests on.

    A NULL year is a year of its own, written as -1.
    """
    # Close to the logarithm for large costs of either sign, and defined for 0.
    step = F.round(F.asinh("net_cost") * STEPS).cast("int")
    year = F.coalesce("year", F.lit(-1))
    counted = fact.select(F.explode(F.array(*_kinds())).alias("kind"), year.alias("norm_year"), step.alias("step"))
    counted = counted.groupBy("kind", "norm_year", "step").agg(F.count(F.lit(1)).alias("own"))
    overall = counted.groupBy("kind", "step").agg(F.sum("own").alias("n"))
    years = counted.select("kind", "norm_year").distinct()
    others = years.join(overall, "kind").join(counted, ["kind", "norm_year", "step"], "left")
    others = others.withColumn("n", F.col("n") - F.coalesce("own", F.lit(0))).where("n > 0")
    of_kind = Window.partitionBy("kind", "norm_year")
    below, trips = F.sum("n").over(of_kind.orderBy("step")), F.sum("n").over(of_kind)
    placed = others.select("kind", "norm_year", "step", below.alias("below"), trips.alias("trips"))
    norms = placed.where(F.col("below") * 2 >= F.col("trips")).groupBy("kind", "norm_year")
    return norms.agg(F.sinh(F.min("step") / STEPS).alias("norm"), F.first("trips").alias("trips"))


def expected_trip_cost(fact: DataFrame, least_trips: int = LEAST_TRIPS) -> DataFrame:
    """Each fact row's cost against what such a trip costs in other years.

    ``expected_cost`` and ``excess`` are NULL only if no other year has trips.
    """
    norms = cost_norms(fact)
    rows = fact.withColumns({"norm_year": F.coalesce("year", F.lit(-1)), **{f"kind_{i}": kind for i, kind in enumerate(_kinds())}})
    found = []
    widest = len(_kinds()) - 1
    for i in range(widest + 1):
        enough = least_trips if i < widest else 1
        level = norms.where(F.col("trips") >= enough).select(F.col("kind").alias(f"kind_{i}"), "norm_year", F.col("norm").alias(f"norm_{i}"))
        rows = rows.join(level, [f"kind_{i}", "norm_year"], "left")
        found.append(F.col(f"norm_{i}"))
    expected = F.coalesce(*found)
    return rows.select("trip_id", "agency", "year", "net_cost", expected.alias("expected_cost"), (F.col("net_cost") - expected).alias("excess"))
