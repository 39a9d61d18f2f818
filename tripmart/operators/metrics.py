"""The twelve metric tables, each a pure function of the trip fact.

``total_spend`` is the sum of ``net_cost``, ``trips`` the row count and
``avg_spend`` the mean cost per trip.  A NULL key is a group of its own.
Every grouped metric is a two-phase hash aggregate: partial sums are formed
before the shuffle, so a key holding a large share of the trips costs one
shuffled row per map partition.  Sorted metrics order on their measure and
then on their keys so that ties come out the same way every run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label of the overall row of the mean-cost metric (the exports' own wording).
ALL_AGENCIES = "TODOS OS ÓRGÃOS"
TOP_N = 100
Z_THRESHOLD = 3.0


def total_spend() -> Column:
    """Sum of net cost."""
    return F.sum("net_cost").alias("total_spend")


def trips() -> Column:
    """Row count."""
    return F.count(F.lit(1)).alias("trips")


def avg_spend() -> Column:
    """Mean net cost per trip."""
    return F.avg("net_cost").alias("avg_spend")


# Order of each sorted metric, by short gold name: (column, direction) pairs.
# Tables keep no order, so readers of a published metric sort with these.
ORDER: dict[str, tuple[tuple[str, str], ...]] = {
    "evolucao_anual": (("year", "asc_nulls_first"),),
    "ranking_orgaos": (("total_spend", "desc_nulls_last"), ("agency", "asc_nulls_last")),
    "custo_medio_por_viagem": (("avg_spend", "desc_nulls_last"), ("agency", "asc_nulls_last")),
    "top_viajantes": (
        ("total_spend", "desc_nulls_last"),
        ("traveler_id", "asc_nulls_last"),
        ("traveler_name", "asc_nulls_last"),
    ),
    "sazonalidade_mensal": (("month", "asc_nulls_first"),),
    "meio_transporte": (("total_spend", "desc_nulls_last"), ("transport_mode", "asc_nulls_last")),
    "duracao_media_por_orgao": (("avg_duration_days", "desc_nulls_last"), ("agency", "asc_nulls_last")),
    "top_destinos": (("trips", "desc"), ("dest_city", "asc_nulls_last"), ("dest_state", "asc_nulls_last")),
    "gasto_per_capita_orgao": (("spend_per_traveler", "desc_nulls_last"), ("agency", "asc_nulls_last")),
    "outliers": (("z_score", "desc"), ("trip_id", "asc_nulls_last")),
}


def sort_metric(name: str, df: DataFrame) -> DataFrame:
    """``df`` in the order of metric ``name`` (unchanged for unordered metrics)."""
    cols = [getattr(F.col(c), how)() for c, how in ORDER.get(name, ())]
    return df.orderBy(*cols) if cols else df


def spend_by_agency_year(fact: DataFrame) -> DataFrame:
    """Spend and trips per (agency, year); unordered."""
    return fact.groupBy("agency", "year").agg(total_spend(), trips())


def yearly_trend(fact: DataFrame) -> DataFrame:
    """Spend, trips and mean cost per start year, ascending, NULL year first."""
    return (
        fact.groupBy("year")
        .agg(total_spend(), trips())
        .withColumn("avg_spend", F.col("total_spend") / F.col("trips"))
        .transform(lambda d: sort_metric("evolucao_anual", d))
    )


def agency_ranking(fact: DataFrame) -> DataFrame:
    """All agencies by spend, highest first; no rank column."""
    return (
        fact.groupBy("agency").agg(total_spend(), trips()).transform(lambda d: sort_metric("ranking_orgaos", d))
    )


def avg_cost_with_total(fact: DataFrame, label: str = ALL_AGENCIES) -> DataFrame:
    """Mean cost per agency plus one trip-weighted overall row, by mean descending.

    Both parts come from the per-agency sums and counts.  The overall row is a
    global aggregate, so it exists (with a NULL mean) even for an empty fact;
    a NULL agency stays its own row.
    """
    per_agency = fact.groupBy("agency").agg(F.sum("net_cost").alias("s"), F.count(F.lit(1)).alias("n"))
    rows = per_agency.select("agency", F.try_divide("s", "n").alias("avg_spend"))
    overall = per_agency.agg(F.try_divide(F.sum("s"), F.sum("n")).alias("avg_spend")).select(
        F.lit(label).alias("agency"), "avg_spend"
    )
    return sort_metric("custo_medio_por_viagem", rows.unionByName(overall))


def top_travelers(fact: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` (traveler_id, traveler_name) keys with the highest spend."""
    return (
        fact.groupBy("traveler_id", "traveler_name")
        .agg(total_spend(), trips())
        .transform(lambda d: sort_metric("top_viajantes", d))
        .limit(top_n)
    )


def urgent_vs_regular(fact: DataFrame) -> DataFrame:
    """Mean cost and trips for urgent, regular and unknown urgency; unordered."""
    return fact.groupBy("is_urgent").agg(avg_spend(), trips())


def monthly_seasonality(fact: DataFrame) -> DataFrame:
    """Spend and trips per calendar month pooled over years, NULL month first."""
    return sort_metric("sazonalidade_mensal", fact.groupBy("month").agg(total_spend(), trips()))


def spend_by_transport(fact: DataFrame) -> DataFrame:
    """Whole trip cost credited to the first leg's mode, by spend descending."""
    return (
        fact.groupBy("transport_mode")
        .agg(total_spend(), trips(), avg_spend())
        .transform(lambda d: sort_metric("meio_transporte", d))
    )


def avg_duration_by_agency(fact: DataFrame) -> DataFrame:
    """Mean duration over known durations; trips counts every trip.  Longest first."""
    return (
        fact.groupBy("agency")
        .agg(F.avg("duration_days").alias("avg_duration_days"), trips())
        .transform(lambda d: sort_metric("duracao_media_por_orgao", d))
    )


def top_destinations(fact: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` first-leg destinations by trip count; no legs is (NULL, NULL)."""
    return (
        fact.groupBy("dest_city", "dest_state")
        .agg(trips(), total_spend())
        .transform(lambda d: sort_metric("top_destinos", d))
        .limit(top_n)
    )


def traveler_rates(fact: DataFrame) -> DataFrame:
    """Agency spend ÷ exact number of distinct non-NULL traveler ids; unordered.

    The distinct count is planned as a two-level aggregate (agency, id) then
    agency, so a large agency never gathers its ids in one task.
    """
    return (
        fact.groupBy("agency")
        .agg(total_spend(), F.count_distinct("traveler_id").alias("travelers"))
        .withColumn("spend_per_traveler", F.try_divide("total_spend", "travelers"))
    )


def spend_per_traveler(fact: DataFrame) -> DataFrame:
    """:func:`traveler_rates`, highest first."""
    return sort_metric("gasto_per_capita_orgao", traveler_rates(fact))


def agency_cost_stats(fact: DataFrame) -> DataFrame:
    """Per non-NULL agency: trip count, mean, sample deviation, min and max cost."""
    return (
        fact.where(F.col("agency").isNotNull())
        .groupBy("agency")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("net_cost").alias("mean"),
            F.stddev_samp("net_cost").alias("sd"),
            F.min("net_cost").alias("lo"),
            F.max("net_cost").alias("hi"),
        )
    )


def outlying_trips(fact: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Trips whose cost is more than ``threshold`` sample deviations from their
    agency's mean, either side; unordered.

    NULL agencies, one-trip agencies (no deviation) and agencies whose costs
    are all equal are never flagged.  The per-agency statistics are joined back;
    Spark broadcasts them when they are small.
    """
    stats = agency_cost_stats(fact).where((F.col("lo") < F.col("hi")) & F.col("sd").isNotNull())
    scored = fact.where(F.col("agency").isNotNull()).join(stats, on=["agency"]).withColumn(
        "z_score", (F.col("net_cost") - F.col("mean")) / F.col("sd")
    )
    return (
        scored.where(F.abs("z_score") > F.lit(threshold))
        .select("trip_id", "agency", "traveler_name", "year", "net_cost", "z_score")
    )


def spend_outliers(fact: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """:func:`outlying_trips`, highest signed z first."""
    return sort_metric("outliers", outlying_trips(fact, threshold))


# Short gold table name → metric.  The names are the published table names.
METRICS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "gasto_por_orgao_ano": spend_by_agency_year,
    "evolucao_anual": yearly_trend,
    "ranking_orgaos": agency_ranking,
    "custo_medio_por_viagem": avg_cost_with_total,
    "top_viajantes": top_travelers,
    "urgente_vs_normal": urgent_vs_regular,
    "sazonalidade_mensal": monthly_seasonality,
    "meio_transporte": spend_by_transport,
    "duracao_media_por_orgao": avg_duration_by_agency,
    "top_destinos": top_destinations,
    "gasto_per_capita_orgao": spend_per_traveler,
    "outliers": spend_outliers,
}
FACT_TABLE = "fato_viagem"


# -- the same eight metrics from one summary of the fact ----------------------------------

SUMMARY_KEYS = ("agency", "year", "month", "is_urgent", "transport_mode")


def fact_summary(fact: DataFrame) -> DataFrame:
    """Sums and counts of the fact by (agency, year, month, urgency, mode).

    Eight metrics are groupings of these keys, so they can all be derived
    from this small table instead of each scanning the fact.  Its size is
    bounded by the product of the keys' distinct values, not by trips.
    """
    return fact.groupBy(*SUMMARY_KEYS).agg(
        F.sum("net_cost").alias("spend"),
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_days").alias("duration_sum"),
        F.count("duration_days").alias("duration_n"),
    )


def _rollup(summary: DataFrame, *keys: str) -> DataFrame:
    return summary.groupBy(*keys).agg(
        F.sum("spend").alias("total_spend"),
        F.sum("n").alias("trips"),
        F.sum("duration_sum").alias("duration_sum"),
        F.sum("duration_n").alias("duration_n"),
    )


def _mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def metrics_from_summary(summary: DataFrame) -> dict[str, DataFrame]:
    """The eight summary-derived metrics, same columns as from the fact; unordered."""
    by_agency = _rollup(summary, "agency")
    overall = (
        summary.agg(F.sum("spend").alias("total_spend"), F.sum("n").alias("trips"))
        .select(F.lit(ALL_AGENCIES).alias("agency"), _mean("total_spend", "trips").alias("avg_spend"))
    )
    return {
        "gasto_por_orgao_ano": _rollup(summary, "agency", "year").select("agency", "year", "total_spend", "trips"),
        "evolucao_anual": _rollup(summary, "year").select(
            "year", "total_spend", "trips", _mean("total_spend", "trips").alias("avg_spend")
        ),
        "ranking_orgaos": by_agency.select("agency", "total_spend", "trips"),
        "custo_medio_por_viagem": by_agency.select("agency", _mean("total_spend", "trips").alias("avg_spend")).unionByName(overall),
        "urgente_vs_normal": _rollup(summary, "is_urgent").select(
            "is_urgent", _mean("total_spend", "trips").alias("avg_spend"), "trips"
        ),
        "sazonalidade_mensal": _rollup(summary, "month").select("month", "total_spend", "trips"),
        "meio_transporte": _rollup(summary, "transport_mode").select(
            "transport_mode", "total_spend", "trips", _mean("total_spend", "trips").alias("avg_spend")
        ),
        "duracao_media_por_orgao": by_agency.select("agency", _mean("duration_sum", "duration_n").alias("avg_duration_days"), "trips"),
    }

