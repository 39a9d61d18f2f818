"""Analyses and audits over the clean tables and the trip fact.

All are grouped aggregates, windows over pre-aggregated rows, or joins of
tables that were first reduced to one row per key, so no join multiplies a
hot key; overlapping trips use the interval–point range join, which emits
only real matches.  Percentiles and distinct-count estimates use Spark's
mergeable sketches, which are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.parsing import (
    is_present,
    net_cost,
    parse_amount,
    parse_date,
    parse_flag,
    parse_time,
    year_of_file,
)
from tripmart.operators.cleanse import business_columns, type_table
from tripmart.operators.range_join import interval_point_join
from tripmart.schema import TRIP_ID, TableSpec

REFUND_TYPE = "RESTITUIÇÃO"
AIR_MODE = "Aéreo"
# Sketch accuracy for percentiles: rank error at most 1/accuracy of a group.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _count() -> Column:
    return F.count(F.lit(1))


def _sum_double(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


# -- payments and tickets ------------------------------------------------------


def spend_by_payment_type(payments: DataFrame) -> DataFrame:
    """Payments, total and NULL amounts per (paying agency, payment type)."""
    return payments.groupBy(
        F.col("nome_do_orgao_pagador").alias("payer_agency"), F.col("tipo_de_pagamento").alias("payment_type")
    ).agg(
        _count().alias("payments"),
        F.sum("valor").alias("total_amount"),
        F.count_if(F.col("valor").isNull()).alias("null_amounts"),
    )


def ticket_fee_summary(tickets: DataFrame) -> DataFrame:
    """Fares and fees per (issue year, transport mode), with the fee's share of fares."""
    return (
        tickets.groupBy(
            F.year("data_da_emissao_compra").alias("issue_year"), F.col("meio_de_transporte").alias("transport_mode")
        )
        .agg(
            _count().alias("tickets"),
            F.sum("valor_da_passagem").alias("total_fare"),
            F.sum("taxa_de_servico").alias("total_fee"),
        )
        .withColumn(
            "fee_share",
            F.when(F.col("total_fare") != 0, F.col("total_fee") / F.col("total_fare")),
        )
    )


def _single_version_trips(fact: DataFrame) -> DataFrame:
    """Trip ids with exactly one fact row, with that row's agency, start date and cost."""
    return (
        fact.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            _count().alias("fact_rows"),
            F.first("agency").alias("agency"),
            F.first("start_date").alias("start_date"),
            F.first("net_cost").alias("net_cost"),
        )
        .where(F.col("fact_rows") == 1)
    )


def ticket_lead_time(tickets: DataFrame, fact: DataFrame) -> DataFrame:
    """Days between ticket issue and trip start, per agency of the trip.

    Only trip ids with exactly one fact row count; tickets or trips without a
    date are ignored.  The fact is first reduced to one row per id, so the join
    is one-to-many and a trip with many tickets cannot multiply rows.
    """
    trips = _single_version_trips(fact).where(F.col("start_date").isNotNull())
    t = tickets.where(F.col("data_da_emissao_compra").isNotNull() & F.col(TRIP_ID).isNotNull()).select(
        F.col(TRIP_ID).alias("trip_id"), F.col("data_da_emissao_compra").alias("issue_date")
    )
    lead = F.datediff("start_date", "issue_date")
    return (
        t.join(trips, on="trip_id", how="inner")
        .withColumn("lead_days", lead)
        .groupBy("agency")
        .agg(
            _count().alias("tickets"),
            F.avg("lead_days").alias("avg_lead_days"),
            F.count_if(F.col("lead_days") < 0).alias("issued_after_start"),
            F.count_if(F.col("lead_days") == 0).alias("same_day"),
        )
    )


def payment_reconciliation(payments: DataFrame, fact: DataFrame) -> DataFrame:
    """Paid total per trip id against the trip's recorded net cost.

    Refunds count negative.  Both sides are reduced to one row per id before a
    full outer join, so the join is one-to-one.
    """
    signed = F.when(F.col("tipo_de_pagamento") == F.lit(REFUND_TYPE), -F.col("valor")).otherwise(F.col("valor"))
    paid = (
        payments.where(F.col(TRIP_ID).isNotNull())
        .groupBy(F.col(TRIP_ID).alias("trip_id"))
        .agg(_sum_double(signed).alias("paid_total"))
    )
    recorded = (
        fact.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(_count().alias("fact_rows"), F.first("net_cost").alias("cost"))
        .withColumn("recorded_cost", F.when(F.col("fact_rows") == 1, F.col("cost")))
        .drop("cost")
    )
    joined = paid.join(recorded, on="trip_id", how="full").select(
        "trip_id",
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("paid_total", F.lit(0.0)).alias("paid_total"),
        "recorded_cost",
    )
    return joined.withColumn("difference", F.col("paid_total") - F.col("recorded_cost")).withColumn(
        "matches", F.abs("difference") < F.lit(0.005)
    )


def duplicate_payment_report(raw_payments: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Raw rows, clean rows, removed copies and their amount per payment type.

    Both sides are stacked with a side flag and aggregated once per type.
    """
    raw = raw_payments.select(
        F.col("tipo_de_pagamento").alias("payment_type"), parse_amount("valor").alias("amount"), F.lit(1).alias("raw")
    )
    clean = clean_payments.select(
        F.col("tipo_de_pagamento").alias("payment_type"), F.col("valor").alias("amount"), F.lit(0).alias("raw")
    )
    is_raw = F.col("raw") == 1
    return (
        raw.unionByName(clean)
        .groupBy("payment_type")
        .agg(
            F.count_if(is_raw).alias("raw_rows"),
            F.count_if(~is_raw).alias("clean_rows"),
            _sum_double(F.when(is_raw, F.col("amount"))).alias("raw_amount"),
            _sum_double(F.when(~is_raw, F.col("amount"))).alias("clean_amount"),
        )
        .select(
            "payment_type",
            "raw_rows",
            "clean_rows",
            (F.col("raw_rows") - F.col("clean_rows")).alias("removed"),
            (F.col("raw_amount") - F.col("clean_amount")).alias("removed_amount"),
        )
    )


# -- legs ------------------------------------------------------------------------


def destination_state_visits(legs: DataFrame) -> DataFrame:
    """Legs, distinct trips and allowance days per destination (country, state)."""
    return legs.groupBy(F.col("destino_pais").alias("dest_country"), F.col("destino_uf").alias("dest_state")).agg(
        _count().alias("legs"),
        F.count_distinct(TRIP_ID).alias("trips"),
        F.sum("numero_diarias").alias("allowance_days"),
    )


def route_pairs(legs: DataFrame) -> DataFrame:
    """Legs, distinct trips and air legs per origin → destination city pair."""
    return legs.groupBy(
        F.col("origem_cidade").alias("origin_city"),
        F.col("origem_uf").alias("origin_state"),
        F.col("destino_cidade").alias("dest_city"),
        F.col("destino_uf").alias("dest_state"),
    ).agg(
        _count().alias("legs"),
        F.count_distinct(TRIP_ID).alias("trips"),
        F.count_if(F.col("meio_de_transporte") == F.lit(AIR_MODE)).alias("air_legs"),
    )


def _legs_per_trip(legs: DataFrame) -> DataFrame:
    return legs.where(F.col(TRIP_ID).isNotNull()).groupBy(F.col(TRIP_ID).alias("trip_id")).agg(_count().alias("legs"))


def legs_per_trip_profile(fact: DataFrame, legs: DataFrame) -> DataFrame:
    """Trips and mean cost by number of legs (0 for trips without legs)."""
    counted = fact.join(_legs_per_trip(legs), on="trip_id", how="left").withColumn(
        "legs", F.coalesce("legs", F.lit(0)).cast("bigint")
    )
    return counted.groupBy("legs").agg(_count().alias("trips"), F.avg("net_cost").alias("avg_cost"))


def trips_without_legs(fact: DataFrame, legs: DataFrame) -> DataFrame:
    """Fact rows whose trip id matches no clean leg (a NULL id matches nothing)."""
    leg_ids = legs.where(F.col(TRIP_ID).isNotNull()).select(F.col(TRIP_ID).alias("trip_id")).distinct()
    return fact.join(leg_ids, on="trip_id", how="left_anti").select("trip_id", "agency", "year", "net_cost")


def orphan_legs(legs: DataFrame, trips: DataFrame) -> DataFrame:
    """Legs whose trip id matches no clean trip, grouped by that id."""
    trip_ids = trips.where(F.col(TRIP_ID).isNotNull()).select(TRIP_ID).distinct()
    return (
        legs.join(trip_ids, on=TRIP_ID, how="left_anti")
        .groupBy(F.col(TRIP_ID).alias("trip_id"))
        .agg(
            _count().alias("legs"),
            F.min("origem_data").alias("first_depart"),
            F.count_distinct("destino_cidade").alias("destinations"),
        )
    )


# -- fact time series ---------------------------------------------------------------


def spend_by_agency_month(fact: DataFrame) -> DataFrame:
    """Spend and trips per (agency, year, month); NULL keys are groups."""
    return fact.groupBy("agency", "year", "month").agg(F.sum("net_cost").alias("total_spend"), _count().alias("trips"))


def _agency_years(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("year").isNotNull())
        .groupBy("agency", "year")
        .agg(F.sum("net_cost").alias("total_spend"))
    )


def agency_year_over_year(fact: DataFrame) -> DataFrame:
    """Spend per (agency, year) against the same agency's spend in year − 1.

    The window runs over the pre-aggregated (agency, year) rows, at most one
    per year, so no agency's trips meet in one task.
    """
    w = Window.partitionBy("agency").orderBy("year").rangeBetween(-1, -1)
    prev = F.max("total_spend").over(w)
    return (
        _agency_years(fact)
        .withColumn("prev_spend", prev)
        .withColumn(
            "growth",
            F.when(F.col("prev_spend") != 0, F.col("total_spend") / F.col("prev_spend") - F.lit(1.0)),
        )
    )


def cumulative_agency_spend(fact: DataFrame) -> DataFrame:
    """Running total of each agency's yearly spend."""
    w = Window.partitionBy("agency").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _agency_years(fact).withColumn("cumulative_spend", F.sum("total_spend").over(w))


def urgent_share_by_agency_year(fact: DataFrame) -> DataFrame:
    """Trips, urgent and unknown-urgency trips and the urgent share per (agency, year)."""
    return (
        fact.groupBy("agency", "year")
        .agg(
            _count().alias("trips"),
            F.count_if(F.col("is_urgent")).alias("urgent_trips"),
            F.count_if(F.col("is_urgent").isNull()).alias("unknown"),
        )
        .withColumn("urgent_share", F.col("urgent_trips") / F.col("trips"))
    )


def spend_rollup(fact: DataFrame) -> DataFrame:
    """(agency, year) rows, per-agency subtotals and a grand total in one result.

    The two upper levels are computed from the (agency, year) aggregate, whose
    shuffle Spark reuses for all three.  The total is a global aggregate, so
    it exists even for an empty fact.
    """
    base = fact.groupBy("agency", "year").agg(F.sum("net_cost").alias("total_spend"), _count().alias("trips"))
    agency = base.groupBy("agency").agg(F.sum("total_spend").alias("total_spend"), F.sum("trips").alias("trips"))
    total = base.agg(F.sum("total_spend").alias("total_spend"), F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"))
    return (
        base.select(F.lit("agency_year").alias("level"), "agency", "year", "total_spend", "trips")
        .unionByName(
            agency.select(F.lit("agency").alias("level"), "agency", F.lit(None).cast("int").alias("year"), "total_spend", "trips")
        )
        .unionByName(
            total.select(
                F.lit("total").alias("level"),
                F.lit(None).cast("string").alias("agency"),
                F.lit(None).cast("int").alias("year"),
                "total_spend",
                "trips",
            )
        )
        .withColumn("trips", F.col("trips").cast("bigint"))
    )


def agency_month_pivot(fact: DataFrame) -> DataFrame:
    """One row per agency with spend in each calendar month and their sum."""
    months = list(range(1, 13))
    pivot = (
        fact.where(F.col("month").isNotNull())
        .groupBy("agency")
        .pivot("month", months)
        .agg(F.sum("net_cost"))
    )
    cols = [F.col(str(m)).alias(f"m{m:02d}") for m in months]
    out = pivot.select("agency", *cols)
    total = F.aggregate(
        F.array(*[F.col(f"m{m:02d}") for m in months]),
        F.lit(0.0),
        lambda acc, x: acc + F.coalesce(x, F.lit(0.0)),
    )
    return out.withColumn("total", total)


# -- rankings, percentiles and estimates -----------------------------------------------


def top_travelers_per_agency(fact: DataFrame, k: int = 10) -> DataFrame:
    """Travelers ranked by spend within their agency; every one ranked ``<= k``.

    ``rank`` keeps ties at the cut.  The filter on the rank lets Spark limit
    each agency to its top rows inside every map partition before the window
    shuffle, so a large agency never sends all its travelers to one task.
    """
    per_traveler = fact.groupBy("agency", "traveler_id", "traveler_name").agg(
        F.sum("net_cost").alias("spend"), _count().alias("trips")
    )
    w = Window.partitionBy("agency").orderBy(F.col("spend").desc())
    return per_traveler.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def approx_travelers_per_agency(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct traveler ids per agency estimated with a HyperLogLog++ sketch."""
    return fact.groupBy("agency").agg(
        F.approx_count_distinct("traveler_id", rsd).cast("double").alias("travelers_est"),
        _count().alias("trips"),
    )


def spend_quantiles_by_agency(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of trip cost per agency (sketch-based)."""
    q = F.percentile_approx("net_cost", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.groupBy("agency")
        .agg(_count().alias("trips"), q.alias("q"))
        .select("agency", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def percentile_outliers(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Fact rows above their (non-NULL) agency's 99th percentile of cost."""
    p99 = (
        fact.where(F.col("agency").isNotNull())
        .groupBy("agency")
        .agg(F.percentile_approx("net_cost", 0.99, accuracy).alias("p99"))
    )
    scored = fact.where(F.col("agency").isNotNull()).join(p99, on=["agency"])
    return scored.where(F.col("net_cost") > F.col("p99")).select("trip_id", "agency", "net_cost", "p99")


# -- overlaps ------------------------------------------------------------------------


EPOCH = "0001-01-01"


def overlapping_trips(fact: DataFrame) -> DataFrame:
    """Pairs of trips of one traveler whose inclusive date ranges share a day.

    Of two overlapping ranges, the later one starts inside the earlier one, so
    the pairs are exactly the matches of an interval–point join of each trip's
    range against every other trip's start day on the same traveler id.  The
    join emits only overlapping pairs; a traveler with many trips costs
    ``O(trips · log(longest trip) + overlapping pairs)``.
    """
    ranges = (
        fact.where(
            F.col("traveler_id").isNotNull()
            & F.col("start_date").isNotNull()
            & F.col("end_date").isNotNull()
            & (F.col("start_date") <= F.col("end_date"))
            & F.col("trip_id").isNotNull()
        )
        .select(
            "traveler_id",
            "trip_id",
            F.datediff("start_date", F.lit(EPOCH).cast("date")).alias("lo"),
            F.datediff("end_date", F.lit(EPOCH).cast("date")).alias("hi"),
        )
        .distinct()
    )
    a = ranges.select("traveler_id", F.col("trip_id").alias("a_id"), F.col("lo").alias("a_lo"), F.col("hi").alias("a_hi"))
    b = ranges.select("traveler_id", F.col("trip_id").alias("b_id"), F.col("lo").alias("b_lo"), F.col("hi").alias("b_hi"))
    pairs = interval_point_join(a, b, keys=["traveler_id"], lo="a_lo", hi="a_hi", pos="b_lo").where(
        F.col("a_id") != F.col("b_id")
    )
    shared = F.least("a_hi", "b_hi") - F.col("b_lo") + F.lit(1)
    return (
        pairs.select(
            "traveler_id",
            F.least("a_id", "b_id").alias("trip_a"),
            F.greatest("a_id", "b_id").alias("trip_b"),
            shared.cast("int").alias("days"),
        )
        .groupBy("traveler_id", "trip_a", "trip_b")
        .agg(F.max("days").alias("overlap_days"))
    )


# -- data quality on raw rows -------------------------------------------------------


def invalid_value_report(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per typed column: raw values present and those that fail typing.

    One pass over the raw table computes every column's two counts as a
    single global aggregate (one partial row per map partition); the counts
    are then unpivoted to one row per column.
    """
    columns = [c for c in spec.typed if c in raw.columns]
    counts = _typed_counts(raw, spec, columns)
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__present").alias("present"),
                        F.col(f"{c}__invalid").alias("invalid"),
                    )
                    for c in columns
                ]
            )
        ).alias("s")
    )
    return stacked.select(
        F.lit(spec.name).alias("table_name"),
        "s.column_name",
        "s.present",
        "s.invalid",
        F.when(F.col("s.present") > 0, F.col("s.invalid") / F.col("s.present")).alias("invalid_share"),
    )


def _typed_counts(raw: DataFrame, spec: TableSpec, columns: list[str]) -> DataFrame:
    """One row: ``<col>__present`` and ``<col>__invalid`` for every typed column."""
    renamed = raw.select(*[F.col(c) for c in columns], *[F.col(c).alias(f"__raw_{c}") for c in columns])
    typed = type_table(renamed, spec)
    aggs = []
    for c in columns:
        present = is_present(F.col(f"__raw_{c}"))
        aggs.append(F.count_if(present).alias(f"{c}__present"))
        aggs.append(F.count_if(present & F.col(c).isNull()).alias(f"{c}__invalid"))
    return typed.agg(*aggs)


def late_filed_trips(raw_trips: DataFrame) -> DataFrame:
    """Raw trip rows filed in a yearly file other than their start year."""
    start_year = F.year(parse_date("periodo_data_de_inicio"))
    cost = net_cost(*[parse_amount(c) for c in ("valor_diarias", "valor_passagens", "valor_outros_gastos", "valor_devolucao")])
    rows = raw_trips.select(
        year_of_file("source_path").alias("source_year"), start_year.alias("start_year"), cost.alias("cost")
    )
    return (
        rows.where(F.col("start_year").isNotNull() & (F.col("start_year") != F.col("source_year").try_cast("int")))
        .groupBy("source_year", "start_year")
        .agg(_count().alias("trips"), F.sum("cost").alias("total_spend"))
    )


def conflicting_trip_versions(clean_trips: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Trip ids with two or more distinct clean rows and the columns that differ.

    A cheap count over the id column alone finds the ids with several
    versions; only their rows then go through the wide comparison, joined by
    a broadcast semi-join when the id set is proven small.  A column differs
    across an id's rows when its min and max differ or when it is NULL on
    some rows but not all; min, max and counts are partial aggregates, so an
    id with many versions is combined before the shuffle.  The first and
    last years come from the id's raw rows, repeats included.
    """
    ids = (
        clean_trips.groupBy(F.col(TRIP_ID).alias("trip_id"))
        .agg(_count().alias("versions"))
        .where(F.col("versions") >= 2)
        .select("trip_id")
    )
    versions = clean_trips.withColumnRenamed(TRIP_ID, "trip_id").join(ids, on="trip_id", how="left_semi")
    raw = raw_trips.withColumnRenamed(TRIP_ID, "trip_id").join(ids, on="trip_id", how="left_semi")

    columns = [c for c in business_columns(clean_trips) if c != TRIP_ID]
    aggs = [_count().alias("versions")]
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_nn{i}")]
    per_id = versions.groupBy("trip_id").agg(*aggs)
    changed = F.array_compact(
        F.array(
            *[
                F.when(
                    (F.col(f"_lo{i}") != F.col(f"_hi{i}"))
                    | ((F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("versions"))),
                    F.lit(c),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    years = raw.groupBy("trip_id").agg(
        F.min(year_of_file("source_path")).alias("first_year"),
        F.max(year_of_file("source_path")).alias("last_year"),
    )
    return per_id.select("trip_id", "versions", F.array_sort(changed).alias("changed_columns")).join(
        years, on="trip_id", how="left"
    )


# -- identity audits -------------------------------------------------------------------


def agency_key(c: Column | str) -> Column:
    """Agency name folded for comparison: upper case, white-space runs to one space, trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))


def agency_name_variants(fact: DataFrame) -> DataFrame:
    """Spellings of one agency that differ only in case or white space.

    One row per spelling of every folded name that has two or more
    spellings, with the spelling's trips and spend.  Trips are first
    aggregated per spelling, so the comparison runs over the few distinct
    names, not over trips.
    """
    spellings = (
        fact.where(F.col("agency").isNotNull())
        .groupBy("agency")
        .agg(_count().alias("trips"), F.sum("net_cost").alias("total_spend"))
        .withColumn("agency_key", agency_key("agency"))
    )
    keys = spellings.groupBy("agency_key").agg(_count().alias("spellings")).where(F.col("spellings") >= 2)
    return spellings.join(keys, on="agency_key", how="inner").select(
        "agency_key", F.col("agency").alias("spelling"), "trips", "total_spend", "spellings"
    )


def shared_traveler_ids(fact: DataFrame) -> DataFrame:
    """Masked traveler ids that appear with two or more distinct names.

    One row per (id, name) of such ids, with that name's trips and the id's
    number of names.  Names per id are counted by a partial aggregate, so an
    id shared by very many people never gathers its names in one task.
    """
    pairs = (
        fact.where(F.col("traveler_id").isNotNull())
        .groupBy("traveler_id", "traveler_name")
        .agg(_count().alias("trips"))
    )
    ids = pairs.groupBy("traveler_id").agg(_count().alias("names")).where(F.col("names") >= 2)
    return pairs.join(ids, on="traveler_id", how="inner").select("traveler_id", "traveler_name", "trips", "names")


# -- typing dictionaries ------------------------------------------------------------------


def typing_dictionary(raw_tables: dict[str, DataFrame], specs: list[TableSpec], kind: str) -> DataFrame:
    """What every distinct raw value of one kind of typed column became.

    ``kind`` is ``dates``, ``times``, ``amounts`` or ``flags``.  One row per
    (table, column, raw value) over all raw rows, repeats included, with the
    typed value (NULL when the value fails) and the number of rows carrying
    it.  The typed value is a function of the raw one, so grouping on both
    is exact, and a frequent raw value is combined before the shuffle.
    """
    parsers = {"dates": parse_date, "times": parse_time, "amounts": parse_amount, "flags": parse_flag}
    parse = parsers[kind]
    parts = []
    for spec in specs:
        raw = raw_tables[spec.name]
        for c in getattr(spec, kind):
            if c in raw.columns:
                parts.append(
                    raw.select(
                        F.lit(spec.name).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("raw_value"),
                        parse(c).alias("typed_value"),
                    )
                )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table_name", "column_name", "raw_value", "typed_value").agg(_count().alias("rows"))


def ticket_route_fares(tickets: DataFrame) -> DataFrame:
    """Tickets, fares and fees per ticketed route and transport mode.

    One row per (origin city, origin state, destination city, destination
    state, mode) of the clean tickets, NULL keys as their own groups:
    tickets, total and mean fare (NULL fares ignored), total fee.
    """
    return tickets.groupBy(
        F.col("cidade_origem_ida").alias("origin_city"),
        F.col("uf_origem_ida").alias("origin_state"),
        F.col("cidade_destino_ida").alias("dest_city"),
        F.col("uf_destino_ida").alias("dest_state"),
        F.col("meio_de_transporte").alias("transport_mode"),
    ).agg(
        _count().alias("tickets"),
        F.sum("valor_da_passagem").alias("total_fare"),
        F.avg("valor_da_passagem").alias("avg_fare"),
        F.sum("taxa_de_servico").alias("total_fee"),
    )


def confidential_trip_share(fact: DataFrame) -> DataFrame:
    """Share of trips whose traveler id is withheld, per agency and year.

    Confidential trips carry no traveler id, so they add spend but no
    traveler to the per-traveler metrics; this shows how much of each
    agency's travel that concerns.
    """
    hidden = F.col("traveler_id").isNull()
    return (
        fact.groupBy("agency", "year")
        .agg(
            _count().alias("trips"),
            F.count_if(hidden).alias("confidential_trips"),
            F.sum(F.when(hidden, F.col("net_cost"))).alias("confidential_spend"),
        )
        .withColumn("confidential_share", F.col("confidential_trips") / F.col("trips"))
    )
