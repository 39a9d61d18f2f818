"""Header normalisation and drift checks on made-up header tables and the test tables."""

from __future__ import annotations

import pytest
from conftest import data_dir, duck_views
from support import assert_rows_equal

from tripmart.operators.header_checks import header_drift_check, normalize_headers
from tripmart.plans import source_jobs as jobs
from tripmart.plans import source_sql as sql

SCHEMA = "file_kind string, file_year int, column_position int, header_text string"


def test_validity_flags(spark):
    # Made-up headers: a compatibility character, an empty name, a repeated name.
    rows = [
        ("Viagem", 2020, 1, "Nº"),
        ("Viagem", 2020, 2, "???"),
        ("Viagem", 2020, 3, "Valor"),
        ("Viagem", 2020, 4, "Valor ($)"),
        ("Viagem", 2021, 1, "VALOR"),
    ]
    got = normalize_headers(spark.createDataFrame(rows, SCHEMA)).select("column_name", "is_valid").collect()
    assert_rows_equal(got, [("no", True), ("", False), ("valor", False), ("valor", False), ("valor", True)])


def test_drift(spark):
    usual = ["Id", "Data", "Valor"]
    rows = []
    for year in (2010, 2011, 2012):
        rows += [("K", year, i + 1, h) for i, h in enumerate(usual)]
    rows += [("K", 2013, 1, "Id"), ("K", 2013, 2, "Valor"), ("K", 2013, 3, "Data")]  # swapped
    rows += [("K", 2014, 1, "Id"), ("K", 2014, 2, "Valor"), ("K", 2014, 3, "Extra")]  # one lost, one new
    got = header_drift_check(spark.createDataFrame(rows, SCHEMA)).collect()
    assert_rows_equal(got, [("K", 2013, [], [], True), ("K", 2014, ["data"], ["extra"], False)])


def test_drift_tie_goes_to_latest_year(spark):
    rows = [("K", 2010, 1, "A"), ("K", 2011, 1, "B")]
    got = header_drift_check(spark.createDataFrame(rows, SCHEMA)).collect()
    assert_rows_equal(got, [("K", 2010, ["b"], ["a"], False)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,statement",
    [("normalize_headers", sql.NORMALIZE_HEADERS_SQL), ("header_drift_check", sql.HEADER_DRIFT_CHECK_SQL)],
)
def test_matches_sql(spark, scale, name, statement):
    got = getattr(jobs, name)(spark, data_dir(scale)).collect()
    assert_rows_equal(got, duck_views(scale).execute(statement).fetchall())
