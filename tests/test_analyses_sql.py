"""Reports and analyses against their DuckDB statements, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest
from conftest import data_dir, duck_views
from support import assert_rows_equal

from tripmart.plans import source_jobs as jobs
from tripmart.plans import source_sql as sql

# (query, statement, compare in order)
CASES = [
    ("overview_kpis", sql.OVERVIEW_KPIS_SQL, False),
    ("top_agencies_by_spend", sql.TOP_AGENCIES_BY_SPEND_SQL, True),
    ("top_agencies_per_traveler", sql.TOP_AGENCIES_PER_TRAVELER_SQL, True),
    ("top_agencies_by_duration", sql.TOP_AGENCIES_BY_DURATION_SQL, True),
    ("urgency_report", sql.URGENCY_REPORT_SQL, False),
    ("transport_share", sql.TRANSPORT_SHARE_SQL, True),
    ("seasonality_report", sql.SEASONALITY_REPORT_SQL, True),
    ("traveler_leaderboard", sql.TRAVELER_LEADERBOARD_SQL, False),
    ("destination_leaderboard", sql.DESTINATION_LEADERBOARD_SQL, True),
    ("outlier_report", sql.OUTLIER_REPORT_SQL, True),
    ("catalog_scan", sql.CATALOG_SCAN_SQL, False),
    ("payment_reconciliation", sql.PAYMENT_RECONCILIATION_SQL, False),
    ("spend_by_payment_type", sql.SPEND_BY_PAYMENT_TYPE_SQL, False),
    ("ticket_fee_summary", sql.TICKET_FEE_SUMMARY_SQL, False),
    ("ticket_lead_time", sql.TICKET_LEAD_TIME_SQL, False),
    ("trips_without_legs", sql.TRIPS_WITHOUT_LEGS_SQL, False),
    ("spend_by_agency_month", sql.SPEND_BY_AGENCY_MONTH_SQL, False),
    ("agency_year_over_year", sql.AGENCY_YEAR_OVER_YEAR_SQL, False),
    ("cumulative_agency_spend", sql.CUMULATIVE_AGENCY_SPEND_SQL, False),
    ("top_travelers_per_agency", sql.TOP_TRAVELERS_PER_AGENCY_SQL, False),
    ("destination_state_visits", sql.DESTINATION_STATE_VISITS_SQL, False),
    ("route_pairs", sql.ROUTE_PAIRS_SQL, False),
    ("legs_per_trip_profile", sql.LEGS_PER_TRIP_PROFILE_SQL, False),
    ("urgent_share_by_agency_year", sql.URGENT_SHARE_BY_AGENCY_YEAR_SQL, False),
    ("spend_rollup", sql.SPEND_ROLLUP_SQL, False),
    ("agency_month_pivot", sql.AGENCY_MONTH_PIVOT_SQL, False),
    ("overlapping_trips", sql.OVERLAPPING_TRIPS_SQL, False),
    ("invalid_value_report", sql.INVALID_VALUE_REPORT_SQL, False),
    ("conflicting_trip_versions", sql.CONFLICTING_TRIP_VERSIONS_SQL, False),
    ("duplicate_payment_report", sql.DUPLICATE_PAYMENT_REPORT_SQL, False),
    ("late_filed_trips", sql.LATE_FILED_TRIPS_SQL, False),
    ("orphan_legs", sql.ORPHAN_LEGS_SQL, False),
    ("agency_name_variants", sql.AGENCY_NAME_VARIANTS_SQL, False),
    ("shared_traveler_ids", sql.SHARED_TRAVELER_IDS_SQL, False),
    ("type_dates", sql.TYPE_DATES_SQL, False),
    ("type_times", sql.TYPE_TIMES_SQL, False),
    ("type_amounts", sql.TYPE_AMOUNTS_SQL, False),
    ("type_flags", sql.TYPE_FLAGS_SQL, False),
    ("net_trip_cost", sql.NET_TRIP_COST_SQL, False),
    ("trip_calendar", sql.TRIP_CALENDAR_SQL, False),
    ("first_leg", sql.FIRST_LEG_SQL, False),
    ("leg_allowances", sql.LEG_ALLOWANCES_SQL, False),
    ("ticket_route_fares", sql.TICKET_ROUTE_FARES_SQL, False),
    ("confidential_trip_share", sql.CONFIDENTIAL_TRIP_SHARE_SQL, False),
    ("data_quality_gate", sql.DATA_QUALITY_GATE_SQL, False),
    ("traveler_days_away", sql.TRAVELER_DAYS_AWAY_SQL, False),
    ("trip_history", sql.TRIP_HISTORY_SQL, False),
    ("payment_types_per_trip", sql.PAYMENT_TYPES_PER_TRIP_SQL, False),
    ("unrealized_trip_spend", sql.UNREALIZED_TRIP_SPEND_SQL, False),
    ("spend_by_expense_type", sql.SPEND_BY_EXPENSE_TYPE_SQL, False),
    ("spend_by_folded_agency", sql.SPEND_BY_FOLDED_AGENCY_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, statement, ordered):
    got = getattr(jobs, name)(spark, data_dir(scale)).collect()
    want = duck_views(scale).execute(statement).fetchall()
    assert_rows_equal(got, want, ordered=ordered)
