"""Days away per traveler and year, from date ranges that may overlap, touch or nest.

A range is cut into calendar months, and the days that it covers in a month are the
bits of one number.  The union of ranges is then a bitwise OR, which Spark combines
before each shuffle: no range is sorted, compared with another or spread into days,
and a traveler id that very many trips share needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAVELER = ["traveler_id", "traveler_name"]


def _month_days(fact: DataFrame) -> DataFrame:
    """Traveler, trip, year and the days that each trip id covers in each month."""
    trips = fact.where("traveler_id IS NOT NULL AND start_date <= end_date")
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    parts = trips.select(*TRAVELER, "trip_id", "start_date", "end_date", F.explode(months).alias("month"))
    first = F.greatest(F.datediff("start_date", "month"), F.lit(0))
    last = F.least(F.datediff("end_date", "month"), F.dayofmonth(F.last_day("month")) - 1)
    # Bits first to last: all below last + 1 but those below first.
    power = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), n)
    parts = parts.select(*TRAVELER, "trip_id", "month", (power(last + 1) - power(first)).alias("days"))
    return parts.groupBy(*TRAVELER, "trip_id", "month").agg(F.bit_or("days").alias("days"))


def traveler_days_away(fact: DataFrame) -> DataFrame:
    """Trips, covered days of all trips, distinct days away and days claimed twice, per traveler and year.

    Travelers are told apart by id and name together.  Rows of one trip id cover the
    union of their days.  Rows without a traveler id or a date, and those that end
    before they start, are left out.
    """
    per_trip = _month_days(fact)
    monthly = per_trip.groupBy(*TRAVELER, "month").agg(F.sum(F.bit_count("days")).alias("trip_days"), F.bit_or("days").alias("days"))
    yearly = monthly.groupBy(*TRAVELER, F.year("month").alias("year")).agg(
        F.sum("trip_days").alias("trip_days"), F.sum(F.bit_count("days")).cast("long").alias("days_away")
    )
    trips = per_trip.select(*TRAVELER, F.year("month").alias("year"), "trip_id").distinct().groupBy(*TRAVELER, "year").agg(F.count(F.lit(1)).alias("trips"))
    same = [yearly[c].eqNullSafe(trips[c]) for c in (*TRAVELER, "year")]
    return yearly.join(trips, same).select(
        *(yearly[c] for c in (*TRAVELER, "year")), "trips", "trip_days", "days_away", (F.col("trip_days") - F.col("days_away")).alias("double_days")
    )
