"""Physical-plan properties: built-in expressions only, one scan of each input,
top-k planned as a single ordered take, no nested-loop or cartesian joins."""

from __future__ import annotations

import pytest
from conftest import data_dir

from tripmart.operators import analyses, metrics
from tripmart.plans import source_jobs as jobs
from tripmart.plans.marts import clean_frame, fact_frame, metric_frames
from tripmart.schema import TABLES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def fact(spark):
    return fact_frame(spark, data_dir("sf0.01"))


def test_fact_scans_each_input_once(fact):
    text = plan(fact)
    assert text.count("trecho.parquet") == 1
    assert text.count("viagem.parquet") == 1
    assert not any(n in text for n in PYTHON_NODES)


@pytest.mark.parametrize("name", [n for n in metrics.METRICS if n != "outliers"])
def test_metrics_stay_in_the_jvm(fact, name):
    text = plan(metrics.METRICS[name](fact))
    assert not any(n in text for n in PYTHON_NODES + PAIR_NODES)


@pytest.mark.parametrize("fn", [metrics.top_travelers, metrics.top_destinations])
def test_top_k_is_one_ordered_take(fact, fn):
    assert "TakeOrderedAndProject" in plan(fn(fact))


def test_top_per_group_limits_before_the_shuffle(fact):
    text = plan(analyses.top_travelers_per_agency(fact))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize(
    "name",
    [
        "overlapping_trips",
        "payment_reconciliation",
        "ticket_lead_time",
        "spend_rollup",
        "agency_month_pivot",
        "percentile_outliers",
        "conflicting_trip_versions",
        "orphan_legs",
        "trips_without_legs",
        "transport_share",
        "avg_cost_with_total",
        "spend_outliers",
    ],
)
def test_no_pairs_within_groups(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(n in text for n in PAIR_NODES + PYTHON_NODES)


def test_trip_id_filter_reaches_the_leg_scan(fact):
    assert "PushedFilters: [IsNotNull(identificador_do_processo_de_viagem)]" in plan(fact)


def test_clean_layer_reads_only_used_columns(spark):
    text = plan(jobs.route_pairs(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("numero_diarias" not in s and "origem_data" not in s for s in schemas)
    assert any("origem_cidade" in s and "meio_de_transporte" in s for s in schemas)


@pytest.mark.parametrize("spec", list(TABLES.values()), ids=list(TABLES))
def test_repeats_are_dropped_by_hash_not_by_sorting(spark, spec):
    text = plan(clean_frame(spark, data_dir("sf0.01"), spec))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_stored_metrics_are_not_sorted(fact):
    for name, frame in metric_frames(fact).items():
        assert "rangepartitioning" not in plan(frame), name
