"""Distinct travelers over any span of years, from one small sketch per agency and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of a sketch's registers; its standard error is about 0.6 %, so 5 % is never reached in practice.
SKETCH_BITS = 15


def yearly_travelers(fact: DataFrame) -> DataFrame:
    """A sketch of the traveler ids and the number of trips per agency and year.

    Trips without a year are left out.  Sketches can be merged, which sums of
    distinct counts can't.
    """
    known = fact.where("year IS NOT NULL").groupBy("agency", "year")
    return known.agg(F.hll_sketch_agg("traveler_id", F.lit(SKETCH_BITS)).alias("travelers"), F.count(F.lit(1)).alias("trips"))


def travelers_by_period(yearly: DataFrame) -> DataFrame:
    """Travelers and trips of each agency for every span between two years in which it has trips.

    Works on the summaries of :func:`yearly_travelers` alone, whose number does not
    grow with the trips.
    """
    spans = F.filter("years", lambda y: y >= F.col("first_year"))
    years = yearly.groupBy("agency").agg(F.collect_set("year").alias("years"))
    ends = years.select("agency", "years", F.explode("years").alias("first_year"))
    ends = ends.select(F.col("agency").alias("of"), "first_year", F.explode(spans).alias("last_year"))
    within = F.col("agency").eqNullSafe(F.col("of")) & F.col("year").between(F.col("first_year"), F.col("last_year"))
    merged = yearly.join(ends, within).groupBy("agency", "first_year", "last_year")
    merged = merged.agg(F.hll_union_agg("travelers").alias("travelers"), F.sum("trips").alias("trips"))
    estimate = F.hll_sketch_estimate("travelers").cast("double").alias("travelers_est")
    return merged.select("agency", "first_year", "last_year", estimate, "trips")
