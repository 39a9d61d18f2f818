"""Jobs over a folder of raw Parquet tables, one function per published query.

Each function takes a session and the folder that holds ``viagem.parquet``,
``trecho.parquet``, ``pagamento.parquet`` and ``passagem.parquet`` (raw text
columns plus ``source_path``), writes whatever layer tables the query owns
into the session's shared workspace (see
:func:`tripmart.sources.layers.workspace_for`) and returns the query's result
as a DataFrame.  Reports read the published gold tables, not the fact;
analyses read the clean tables and the published fact, which are built on
first use and reused while the source files are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import analyses, case_reports, cost_norms, divisions, header_checks, reports, traveler_sketches, trip_days, trip_versions
from tripmart.operators import fact as fact_ops
from tripmart.operators.metrics import FACT_TABLE, METRICS
from tripmart.plans.marts import (
    check_quality,
    clean_from_source,
    ensure_clean,
    ensure_fact,
    ensure_metric,
    export_marts,
    fact_sources,
    publish_fact,
    publish_marts as publish_all,
    publish_to_schema as publish_all_to_schema,
    read_clean,
)
from tripmart.schema import LEGS, PAYMENTS, TABLES, TICKETS, TRIPS, TableSpec
from tripmart.sources.exports import read_raw, read_source_table
from tripmart.sources.layers import (
    SOURCE_PROPERTY,
    Workspace,
    read_published,
    read_table,
    set_table_property,
    source_fingerprint,
    workspace_for,
    workspace_lock,
    write_table,
)


# -- clean layer -----------------------------------------------------------


def _clean_one(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    ws = workspace_for(spark, source_dir)
    clean_from_source(spark, ws, source_dir, [spec])
    return read_clean(spark, ws, spec)


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the clean trip table."""
    return _clean_one(spark, source_dir, TRIPS)


def clean_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the clean leg table."""
    return _clean_one(spark, source_dir, LEGS)


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the clean payment table."""
    return _clean_one(spark, source_dir, PAYMENTS)


def clean_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the clean ticket table."""
    return _clean_one(spark, source_dir, TICKETS)


def layer_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the stored clean trip table, cleaning the source only if it changed since."""
    return ensure_clean(spark, workspace_for(spark, source_dir), source_dir, TRIPS)


def clean_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four clean tables; rows before, after and removed per table."""
    return clean_from_source(spark, workspace_for(spark, source_dir), source_dir, list(TABLES.values()))


# -- gold layer ------------------------------------------------------------


def _stamp(spark: SparkSession, ws: Workspace, names: list[str], fingerprint: str) -> None:
    """Record the source fingerprint, taken before the build, on published gold tables."""
    for name in names:
        set_table_property(spark, ws.gold_name(name), SOURCE_PROPERTY, fingerprint)


def trip_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the trip fact; return it as read from the catalog."""
    ws = workspace_for(spark, source_dir)
    with workspace_lock(ws):
        fingerprint = source_fingerprint(spark, fact_sources(source_dir))
        publish_fact(spark, ws, ensure_clean(spark, ws, source_dir, TRIPS), ensure_clean(spark, ws, source_dir, LEGS))
        _stamp(spark, ws, [FACT_TABLE], fingerprint)
    return read_published(spark, ws, FACT_TABLE)


def _metric(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return ensure_metric(spark, workspace_for(spark, source_dir), source_dir, name, republish=True)

    return run


spend_by_agency_year = _metric("gasto_por_orgao_ano")
spend_by_agency_year.__doc__ = "Publish and return spend and trips per agency and year."
yearly_trend = _metric("evolucao_anual")
yearly_trend.__doc__ = "Publish and return spend, trips and mean cost per year."
agency_ranking = _metric("ranking_orgaos")
agency_ranking.__doc__ = "Publish and return all agencies by spend, highest first."
avg_cost_with_total = _metric("custo_medio_por_viagem")
avg_cost_with_total.__doc__ = "Publish and return mean cost per agency plus the overall row."
top_travelers = _metric("top_viajantes")
top_travelers.__doc__ = "Publish and return the 100 travelers with the highest spend."
urgent_vs_regular = _metric("urgente_vs_normal")
urgent_vs_regular.__doc__ = "Publish and return mean cost and trips by urgency."
monthly_seasonality = _metric("sazonalidade_mensal")
monthly_seasonality.__doc__ = "Publish and return spend and trips per calendar month."
spend_by_transport = _metric("meio_transporte")
spend_by_transport.__doc__ = "Publish and return spend by the first leg's transport mode."
avg_duration_by_agency = _metric("duracao_media_por_orgao")
avg_duration_by_agency.__doc__ = "Publish and return mean trip duration per agency."
top_destinations = _metric("top_destinos")
top_destinations.__doc__ = "Publish and return the 100 first-leg destinations with most trips."
spend_per_traveler = _metric("gasto_per_capita_orgao")
spend_per_traveler.__doc__ = "Publish and return agency spend per distinct traveler id."
spend_outliers = _metric("outliers")
spend_outliers.__doc__ = "Publish and return trips beyond three deviations of their agency's mean."


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the fact and twelve metrics; one row per table with its row count."""
    ws = workspace_for(spark, source_dir)
    with workspace_lock(ws):
        fingerprint = source_fingerprint(spark, fact_sources(source_dir))
        audit = publish_all(spark, ws, ensure_clean(spark, ws, source_dir, TRIPS), ensure_clean(spark, ws, source_dir, LEGS))
        _stamp(spark, ws, [FACT_TABLE, *METRICS], fingerprint)
    return audit


def mart_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the twelve published metric tables as Parquet folders, publishing
    any that are missing or older than their sources first."""
    ws = workspace_for(spark, source_dir)
    with workspace_lock(ws):
        for name in METRICS:
            ensure_metric(spark, ws, source_dir, name)
        return export_marts(spark, ws, ws.path("export", "marts"))


def catalog_scan(spark: SparkSession, source_dir: str, name: str = "ranking_orgaos") -> DataFrame:
    """Read published gold table ``gold_<name>`` back by its short name."""
    ws = workspace_for(spark, source_dir)
    ensure_metric(spark, ws, source_dir, name)
    return read_published(spark, ws, name)


# -- reports over published tables ---------------------------------------------


def _published(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return ensure_metric(spark, workspace_for(spark, source_dir), source_dir, name)


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total spend, trips and mean cost from the published yearly trend."""
    return reports.overview_kpis(_published(spark, source_dir, "evolucao_anual"))


def top_agencies_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 agencies with the highest spend, from the published ranking."""
    return reports.top_agencies_by_spend(_published(spark, source_dir, "ranking_orgaos"))


def top_agencies_per_traveler(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 agencies with the highest spend per traveler, from the published table."""
    return reports.top_agencies_per_traveler(_published(spark, source_dir, "gasto_per_capita_orgao"))


def top_agencies_by_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 agencies with the longest mean trip, from the published table."""
    return reports.top_agencies_by_duration(_published(spark, source_dir, "duracao_media_por_orgao"))


def urgency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Urgent and regular trips with display labels, from the published table."""
    return reports.urgency_report(_published(spark, source_dir, "urgente_vs_normal"))


def transport_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each first-leg transport mode's share of trips, from the published table."""
    return reports.transport_share(_published(spark, source_dir, "meio_transporte"))


def seasonality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly spend with month labels, from the published table."""
    return reports.seasonality_report(_published(spark, source_dir, "sazonalidade_mensal"))


def traveler_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top travelers by spend without the masked id, from the published table."""
    return reports.traveler_leaderboard(_published(spark, source_dir, "top_viajantes"))


def destination_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top first-leg destinations for display, from the published table."""
    return reports.destination_leaderboard(_published(spark, source_dir, "top_destinos"))


def outlier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 200 highest-scoring spend outliers for display, from the published table."""
    return reports.outlier_report(_published(spark, source_dir, "outliers"))


# -- analyses and audits -----------------------------------------------------------


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published fact, rebuilt first if its sources changed."""
    return ensure_fact(spark, workspace_for(spark, source_dir), source_dir)


def _clean(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """A clean-layer table, rewritten first if its source changed."""
    return ensure_clean(spark, workspace_for(spark, source_dir), source_dir, spec)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid total per trip id against the trip's net cost, with a match flag."""
    return analyses.payment_reconciliation(_clean(spark, source_dir, PAYMENTS), _fact(spark, source_dir))


def spend_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, total and NULL amounts per paying agency and payment type."""
    return analyses.spend_by_payment_type(_clean(spark, source_dir, PAYMENTS))


def ticket_fee_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fares, fees and fee share per issue year and transport mode."""
    return analyses.ticket_fee_summary(_clean(spark, source_dir, TICKETS))


def ticket_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from ticket issue to trip start, per agency of single-version trips."""
    return analyses.ticket_lead_time(_clean(spark, source_dir, TICKETS), _fact(spark, source_dir))


def trips_without_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose trip id has no clean leg."""
    return analyses.trips_without_legs(_fact(spark, source_dir), _clean(spark, source_dir, LEGS))


def spend_by_agency_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend and trips per agency, year and month."""
    return analyses.spend_by_agency_month(_fact(spark, source_dir))


def agency_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each agency's yearly spend against the year before, with growth."""
    return analyses.agency_year_over_year(_fact(spark, source_dir))


def top_travelers_per_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travelers ranked by spend within their agency, rank 10 and ties included."""
    return analyses.top_travelers_per_agency(_fact(spark, source_dir))


def destination_state_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legs, trips and allowance days per destination country and state."""
    return analyses.destination_state_visits(_clean(spark, source_dir, LEGS))


def route_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legs, trips and air legs per origin and destination city pair."""
    return analyses.route_pairs(_clean(spark, source_dir, LEGS))


def legs_per_trip_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean cost by number of clean legs."""
    return analyses.legs_per_trip_profile(_fact(spark, source_dir), _clean(spark, source_dir, LEGS))


def urgent_share_by_agency_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Urgent, unknown and total trips per agency and year, with the urgent share."""
    return analyses.urgent_share_by_agency_year(_fact(spark, source_dir))


def cumulative_agency_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of each agency's yearly spend."""
    return analyses.cumulative_agency_spend(_fact(spark, source_dir))


def spend_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend by agency and year with per-agency subtotals and a grand total."""
    return analyses.spend_rollup(_fact(spark, source_dir))


def agency_month_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per agency with twelve monthly spend columns and their total."""
    return analyses.agency_month_pivot(_fact(spark, source_dir))


def overlapping_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of one traveler's trips whose date ranges overlap, with the shared days."""
    return analyses.overlapping_trips(_fact(spark, source_dir))


def invalid_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present and invalid raw values per typed column of the four tables."""
    parts = [analyses.invalid_value_report(read_raw(spark, source_dir, s.name), s) for s in TABLES.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_trip_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip ids with several clean versions and the columns that differ."""
    return analyses.conflicting_trip_versions(
        _clean(spark, source_dir, TRIPS), read_raw(spark, source_dir, TRIPS.name)
    )


def duplicate_payment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, clean and removed payments and removed amount per payment type."""
    return analyses.duplicate_payment_report(
        read_raw(spark, source_dir, PAYMENTS.name), _clean(spark, source_dir, PAYMENTS)
    )


def late_filed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trip rows filed in a year other than their start year."""
    return analyses.late_filed_trips(read_raw(spark, source_dir, TRIPS.name))


def orphan_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean legs whose trip id matches no clean trip, grouped by that id."""
    return analyses.orphan_legs(_clean(spark, source_dir, LEGS), _clean(spark, source_dir, TRIPS))


def percentile_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips above their agency's 99th percentile of cost."""
    return analyses.percentile_outliers(_fact(spark, source_dir))


def approx_travelers_per_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct traveler ids and exact trips per agency."""
    return analyses.approx_travelers_per_agency(_fact(spark, source_dir))


def spend_quantiles_by_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of trip cost per agency."""
    return analyses.spend_quantiles_by_agency(_fact(spark, source_dir))


# -- header checks -------------------------------------------------------------------


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised column name and validity of every raw header cell."""
    return header_checks.normalize_headers(read_source_table(spark, source_dir, "file_headers"))


def header_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly files whose column list differs from their kind's usual list."""
    return header_checks.header_drift_check(read_source_table(spark, source_dir, "file_headers"))


def agency_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agency spellings that differ only in case or white space."""
    return analyses.agency_name_variants(_fact(spark, source_dir))


def shared_traveler_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked traveler ids used with two or more names."""
    return analyses.shared_traveler_ids(_fact(spark, source_dir))


# -- building blocks as queries over whole tables --------------------------------------


def add_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trip rows with their lineage: file path, year of the file, load time."""
    return read_raw(spark, source_dir, TRIPS.name)


def _typing(kind: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        raw = {name: read_raw(spark, source_dir, name) for name in TABLES}
        return analyses.typing_dictionary(raw, list(TABLES.values()), kind)

    return run


type_dates = _typing("dates")
type_dates.__doc__ = "Every distinct raw date of the four tables and the date it became."
type_times = _typing("times")
type_times.__doc__ = "Every distinct raw time of the four tables and the time it became."
type_amounts = _typing("amounts")
type_amounts.__doc__ = "Every distinct raw amount of the four tables and the number it became."
type_flags = _typing("flags")
type_flags.__doc__ = "Every distinct raw flag of the four tables and the boolean it became."


def net_trip_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net cost of every clean trip row with the four amounts it is made of."""
    return _fact(spark, source_dir).select(
        "trip_id", "per_diem_amount", "ticket_amount", "other_amount", "refund_amount", "net_cost"
    )


def trip_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month and duration of every clean trip row."""
    return _fact(spark, source_dir).select("trip_id", "start_date", "end_date", "year", "month", "duration_days")


def first_leg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip's first leg among the clean legs."""
    return fact_ops.first_legs(_clean(spark, source_dir, LEGS))


def leg_allowances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allowance days per trip over the clean legs."""
    return fact_ops.leg_allowances(_clean(spark, source_dir, LEGS))


def ticket_route_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets and fares per ticketed route and transport mode."""
    return analyses.ticket_route_fares(_clean(spark, source_dir, TICKETS))


def confidential_trip_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of trips with a withheld traveler id, per agency and year."""
    return analyses.confidential_trip_share(_fact(spark, source_dir))


# -- tables and reports built on the clean layer -----------------------------------------


def data_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the clean tables against the quality rules; failing rows go to quarantine tables."""
    clean = {name: _clean(spark, source_dir, spec) for name, spec in TABLES.items()}
    return check_quality(spark, workspace_for(spark, source_dir), clean)


def publish_to_schema(spark: SparkSession, source_dir: str, schema: str = "travel_marts", catalog: str | None = None) -> DataFrame:
    """Publish the fact and the twelve metrics under a schema of the user's choice; rows per table."""
    trips, legs = (_clean(spark, source_dir, spec) for spec in (TRIPS, LEGS))
    return publish_all_to_schema(spark, workspace_for(spark, source_dir), trips, legs, schema, catalog)


def _rewritten(spark: SparkSession, source_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Replace a table that other jobs may read, and return it as stored."""
    ws = workspace_for(spark, source_dir)
    with workspace_lock(ws):
        write_table(rows, ws.path("derived", name), ws.fmt)
    return read_table(spark, ws.path("derived", name), ws.fmt)


def trip_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return every filed version of each trip with its first and last filing year."""
    return _rewritten(spark, source_dir, "trip_history", trip_versions.trip_history(read_raw(spark, source_dir, TRIPS.name)))


def trip_dossier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return one record per trip id with all its versions, legs, tickets and payments."""
    tables = (_clean(spark, source_dir, spec) for spec in (TRIPS, LEGS, TICKETS, PAYMENTS))
    return _rewritten(spark, source_dir, "trip_dossier", case_reports.trip_dossier(*tables))


def find_dossier(spark: SparkSession, source_dir: str, trip_id: str) -> DataFrame:
    """The record of one trip id in the written dossier table."""
    table = read_table(spark, workspace_for(spark, source_dir).path("derived", "trip_dossier"))
    return table.where(table.trip_id == trip_id)


def travelers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated travelers per agency and span of years, from stored yearly sketches."""
    yearly = _rewritten(spark, source_dir, "yearly_travelers", traveler_sketches.yearly_travelers(_fact(spark, source_dir)))
    return traveler_sketches.travelers_by_period(yearly)


def traveler_days_away(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days away, and days covered by more than one trip, per traveler and year."""
    return trip_days.traveler_days_away(_fact(spark, source_dir))


def payment_types_per_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid and recorded amounts of each payment type per trip id."""
    return case_reports.payment_types_per_trip(_clean(spark, source_dir, PAYMENTS), _clean(spark, source_dir, TRIPS))


def unrealized_trip_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money spent on trips that never took place, per agency and year."""
    return case_reports.unrealized_trip_spend(_clean(spark, source_dir, TRIPS))


def spend_by_expense_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per year, split into per diems, tickets, other costs and refunds."""
    return case_reports.spend_by_expense_type(_fact(spark, source_dir))


def spend_by_folded_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agency metrics with spellings that differ only in case or white space merged."""
    return case_reports.spend_by_folded_agency(_fact(spark, source_dir))


def partition_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean trips by start year and agency code; rows read back from each division."""
    ws = workspace_for(spark, source_dir)
    path = ws.path("derived", "divided_trips")
    with workspace_lock(ws):
        divisions.write_divided(_clean(spark, source_dir, TRIPS), path)
    return divisions.division_sizes(divisions.read_divided(spark, path))


def expected_trip_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each trip would normally cost, learned from other years, and how far it lies above that."""
    return cost_norms.expected_trip_cost(_fact(spark, source_dir))
