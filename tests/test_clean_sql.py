"""Clean tables and lineage against DuckDB, leaving out the load timestamp."""

from __future__ import annotations

import pytest
from conftest import data_dir, duck_views
from support import assert_rows_equal

from tripmart.plans import source_jobs as jobs
from tripmart.plans.source_sql import typed_select
from tripmart.schema import LEGS, LINEAGE, PAYMENTS, TICKETS, TRIPS

CASES = [("clean_trips", TRIPS), ("clean_legs", LEGS), ("clean_payments", PAYMENTS), ("clean_tickets", TICKETS)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,spec", CASES, ids=[c[0] for c in CASES])
def test_clean_rows(spark, scale, name, spec):
    got = getattr(jobs, name)(spark, data_dir(scale))
    assert got.columns == [*spec.columns, *LINEAGE]
    assert got.select("ingested_at").distinct().count() == 1
    want = duck_views(scale).execute(f"SELECT DISTINCT {typed_select(spec)} FROM {spec.name}").fetchall()
    assert_rows_equal(got.drop(*LINEAGE).collect(), want)
    # The surviving lineage is one of the record's own raw rows.
    lineage = duck_views(scale).execute(
        f"SELECT DISTINCT {typed_select(spec)}, source_path, "
        f"regexp_extract(source_path, '/(\\d{{4}})_[^/]+$', 1) FROM {spec.name}"
    ).fetchall()
    allowed = {tuple(str(v) for v in r) for r in lineage}
    kept = {tuple(str(v) for v in r) for r in got.drop("ingested_at").collect()}
    assert kept <= allowed


def test_add_lineage(spark):
    got = jobs.add_lineage(spark, data_dir("sf0.01")).drop("ingested_at").collect()
    want = duck_views("sf0.01").execute(
        "SELECT *, regexp_extract(source_path, '/(\\d{4})_[^/]+$', 1) AS source_year FROM viagem"
    ).fetchall()
    assert_rows_equal(got, want)
