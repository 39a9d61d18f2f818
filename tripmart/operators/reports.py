"""Report queries for the dashboard, each over one published metric table.

They read the small gold tables, never the fact, so a dashboard refresh costs
a scan of a few hundred rows.  Tables carry no order, so every report sorts
again; top-k reports are ``orderBy(...).limit(k)``, which Spark plans as a
single ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Display labels of calendar months 1-12.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
URGENT_LABEL = "Urgent"
REGULAR_LABEL = "Regular"


def overview_kpis(yearly: DataFrame) -> DataFrame:
    """Total spend, total trips and mean cost per trip (0 when there are no trips)."""
    totals = yearly.agg(
        F.coalesce(F.sum("total_spend"), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("total_trips"),
    )
    return totals.withColumn(
        "avg_cost",
        F.when(F.col("total_trips") > 0, F.col("total_spend") / F.col("total_trips")).otherwise(F.lit(0.0)),
    )


def top_by(df: DataFrame, measure: str, key: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the highest ``measure``, NULL measures last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in key]).limit(k)


def top_agencies_by_spend(ranking: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` agencies with the highest spend."""
    return top_by(ranking, "total_spend", ["agency"], k)


def top_agencies_per_traveler(per_traveler: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` agencies with the highest spend per traveler, NULL ratios last."""
    return top_by(per_traveler, "spend_per_traveler", ["agency"], k)


def top_agencies_by_duration(durations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` agencies with the longest mean trip, NULL means last."""
    return top_by(durations, "avg_duration_days", ["agency"], k)


def urgency_report(urgency: DataFrame) -> DataFrame:
    """Urgent / Regular labels; an unknown urgency keeps a NULL label."""
    flag = F.col("is_urgent")
    label = F.when(flag, F.lit(URGENT_LABEL)).when(~flag, F.lit(REGULAR_LABEL))
    return urgency.select(label.alias("label"), "avg_spend", "trips").orderBy(F.col("trips").desc(), "label")


def transport_share(transport: DataFrame) -> DataFrame:
    """Each mode's share of all trips, the NULL mode included.

    The total is an uncorrelated scalar subquery over the same small table,
    so no join or single-partition window is needed.
    """
    total = transport.select(F.sum("trips")).scalar()
    return transport.select(
        "transport_mode", "trips", (F.col("trips") / total).alias("share")
    ).orderBy(F.col("trips").desc(), F.col("transport_mode").asc_nulls_last())


def seasonality_report(seasonality: DataFrame) -> DataFrame:
    """Months in calendar order with labels; a NULL month gets a NULL label."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return seasonality.select(
        "month",
        F.get(labels, F.col("month") - 1).alias("month_label"),
        "total_spend",
        "trips",
    ).orderBy(F.col("month").asc_nulls_first())


def traveler_leaderboard(top_travelers: DataFrame) -> DataFrame:
    """Top travelers by spend, without the masked id."""
    return top_travelers.orderBy(
        F.col("total_spend").desc_nulls_last(), F.col("traveler_name").asc_nulls_last()
    ).select(F.col("traveler_name").alias("traveler"), "total_spend", "trips")


def destination_leaderboard(top_destinations: DataFrame) -> DataFrame:
    """Top destinations renamed for display, most trips first."""
    return top_destinations.select(
        F.col("dest_city").alias("city"), F.col("dest_state").alias("state"), "trips", "total_spend"
    ).orderBy(F.col("trips").desc(), F.col("city").asc_nulls_last(), F.col("state").asc_nulls_last())


def outlier_report(outliers: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` highest signed z-scores, high spenders first."""
    return (
        outliers.orderBy(F.col("z_score").desc(), F.col("trip_id").asc_nulls_last())
        .limit(k)
        .select(
            "trip_id",
            "agency",
            F.col("traveler_name").alias("traveler"),
            "year",
            F.col("net_cost").alias("cost"),
            "z_score",
        )
    )
