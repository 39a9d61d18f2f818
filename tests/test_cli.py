"""The command line, run in-process on the test session."""

from __future__ import annotations

import tempfile

import pytest
from conftest import data_dir

from tripmart.__main__ import main
from tripmart.plans import source_jobs


def test_list(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "yearly_trend" in names and "stream_payment_dedup" in names
    assert "payment_dedup_writer" not in names


def test_query_to_parquet(spark):
    out = tempfile.mkdtemp(prefix="tripmart-cli-") + "/yearly"
    assert main(["query", "yearly_trend", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["year", "total_spend", "trips", "avg_spend"]


def test_published_table_by_name(spark):
    out = tempfile.mkdtemp(prefix="tripmart-cli-") + "/trend"
    assert main(["query", "catalog_scan", data_dir("sf0.001"), "--table", "evolucao_anual", "--out", out]) == 0
    trend = source_jobs.yearly_trend(spark, data_dir("sf0.001"))
    found = spark.read.parquet(out)
    assert sorted(found.collect()) == sorted(trend.select(found.columns).collect())


def test_table_name_needs_catalog_scan():
    with pytest.raises(SystemExit):
        main(["query", "yearly_trend", "unused", "--table", "evolucao_anual"])
