"""Jobs that write layer tables: publishing, export, catalog reads and clean audits."""

from __future__ import annotations

import pytest
from conftest import data_dir
from support import assert_rows_equal

from tripmart.operators.cleanse import drop_repeats
from tripmart.operators.metrics import METRICS
from tripmart.plans import source_jobs as jobs
from tripmart.schema import TABLES
from tripmart.sources.layers import read_published, read_table, workspace_for

GOLD = ["gold_fato_viagem"] + [f"gold_{n}" for n in METRICS]


def test_publish_marts(spark):
    src = data_dir("sf0.001")
    audit = {r.table_name: r.rows for r in jobs.publish_marts(spark, src).collect()}
    assert sorted(audit) == sorted(GOLD)
    ws = workspace_for(spark, src)
    for name, rows in audit.items():
        assert read_published(spark, ws, name.removeprefix("gold_")).count() == rows
    trips = spark.read.parquet(f"{src}/viagem.parquet")
    assert audit["gold_fato_viagem"] == jobs.clean_trips(spark, src).count() <= trips.count()
    # A rerun republishes every table with the same rows.
    again = {r.table_name: r.rows for r in jobs.publish_marts(spark, src).collect()}
    assert again == audit


def test_mart_export_reads_back(spark):
    src = data_dir("sf0.001")
    audit = {r.table_name: r.rows for r in jobs.mart_export(spark, src).collect()}
    assert sorted(audit) == sorted(METRICS)
    ws = workspace_for(spark, src)
    for name in METRICS:
        exported = spark.read.parquet(ws.path("export", f"marts/{name}"))
        published = read_published(spark, ws, name)
        assert exported.columns == published.columns
        assert_rows_equal(exported.collect(), published.collect())
        assert audit[name] == exported.count()


def test_catalog_scan(spark):
    src = data_dir("sf0.001")
    got = jobs.catalog_scan(spark, src).collect()
    assert_rows_equal(got, jobs.agency_ranking(spark, src).collect())
    with pytest.raises(Exception):
        jobs.catalog_scan(spark, src, "no_such_table")


def test_clean_all_law(spark):
    src = data_dir("odd")
    audit = {r.table_name: r for r in jobs.clean_all(spark, src).collect()}
    assert sorted(audit) == sorted(TABLES)
    ws = workspace_for(spark, src)
    for name, r in audit.items():
        assert r.removed == r.rows_before - r.rows_after >= 0
        clean = read_table(spark, ws.path("clean", name), ws.fmt)
        assert drop_repeats(clean).count() == clean.count() == r.rows_after


def test_partitioned_layers(spark):
    import tempfile

    from tripmart.plans.marts import clean_from_source
    from tripmart.sources.layers import Workspace

    ws = Workspace(root=tempfile.mkdtemp(prefix="tripmart-parts-"), database="tripmart_parts_test",
                   partition_by=("source_year",))
    src = data_dir("sf0.001")
    audit = {r.table_name: r.rows_after for r in clean_from_source(spark, ws, src, [TABLES["viagem"]]).collect()}
    table = read_table(spark, ws.path("clean", "viagem"), ws.fmt)
    assert table.count() == audit["viagem"]
    one_year = table.where("source_year = '2015'")
    assert "PartitionFilters: [isnotnull(source_year" in one_year._jdf.queryExecution().executedPlan().toString()
