"""Every fact-based metric against its DuckDB statement at two scales and on odd rows."""

from __future__ import annotations

import pytest
from conftest import data_dir, duck_views
from support import assert_rows_equal

from tripmart.plans import source_jobs as jobs
from tripmart.plans import source_sql as sql

CASES = [
    ("trip_fact", sql.TRIP_FACT_SQL, False),
    ("spend_by_agency_year", sql.SPEND_BY_AGENCY_YEAR_SQL, False),
    ("yearly_trend", sql.YEARLY_TREND_SQL, True),
    ("agency_ranking", sql.AGENCY_RANKING_SQL, True),
    ("avg_cost_with_total", sql.AVG_COST_WITH_TOTAL_SQL, True),
    ("top_travelers", sql.TOP_TRAVELERS_SQL, True),
    ("urgent_vs_regular", sql.URGENT_VS_REGULAR_SQL, False),
    ("monthly_seasonality", sql.MONTHLY_SEASONALITY_SQL, True),
    ("spend_by_transport", sql.SPEND_BY_TRANSPORT_SQL, True),
    ("avg_duration_by_agency", sql.AVG_DURATION_BY_AGENCY_SQL, True),
    ("top_destinations", sql.TOP_DESTINATIONS_SQL, True),
    ("spend_per_traveler", sql.SPEND_PER_TRAVELER_SQL, True),
    ("spend_outliers", sql.SPEND_OUTLIERS_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_metric_matches_sql(spark, scale, name, statement, ordered):
    got = getattr(jobs, name)(spark, data_dir(scale)).collect()
    want = duck_views(scale).execute(statement).fetchall()
    assert_rows_equal(got, want, ordered=ordered)
