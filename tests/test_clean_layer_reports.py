"""Quality gate, days away, dossiers, traveler sketches and named schemas on hand-written rows.

The trips and people are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from collections import Counter, defaultdict
from statistics import median

import pytest
from conftest import data_dir
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tripmart.operators import cost_norms, divisions
from tripmart.operators.case_reports import payment_types_per_trip, spend_by_folded_agency
from tripmart.operators.trip_days import traveler_days_away
from tripmart.operators.trip_versions import trip_history
from tripmart.plans import marts, source_jobs as jobs
from tripmart.schema import LEGS, PAYMENTS, TABLES, TICKETS, TRIPS
from tripmart.sources.layers import Workspace, read_table, workspace_for
from tripmart.streaming import source_streams as streams

NEW_YEAR = dt.date(2019, 12, 30)


def _clean_schema(spec) -> str:
    kinds = {c: "date" for c in spec.dates} | {c: "double" for c in spec.amounts} | {c: "boolean" for c in spec.flags} | {c: "timestamp_ntz" for c in spec.times}
    return ", ".join(f"{c} {kinds.get(c, 'string')}" for c in spec.columns)


def _table(spark, spec, rows):
    """Clean rows that have only the columns given, in column order, and NULL elsewhere."""
    return spark.createDataFrame([tuple(row.get(c) for c in spec.columns) for row in rows], _clean_schema(spec))


def test_each_failing_row_is_set_aside_once_with_all_its_rules(spark):
    day, key = dt.date(2020, 1, 2), TRIPS.columns[0]
    trip = {"periodo_data_de_inicio": day, "periodo_data_de_fim": day}
    clean = {
        "viagem": _table(spark, TRIPS, [
            {key: "1", **trip}, {key: "2", **trip, "motivo": "a"}, {key: "2", "periodo_data_de_fim": day}, {key: "3", **trip, "periodo_data_de_inicio": dt.date(2020, 1, 3)},
        ]),
        "trecho": _table(spark, LEGS, [{key: "1", "destino_data": day}, {key: "01", "origem_data": day, "destino_data": dt.date(2020, 1, 1)}, {key: None}]),
        "pagamento": _table(spark, PAYMENTS, []),
        "passagem": _table(spark, TICKETS, [{key: "1", "valor_da_passagem": 0.0}, {key: "9"}]),
    }
    ws = Workspace(root=tempfile.mkdtemp(prefix="tripmart-gate-"), database="tripmart_gate")
    found = {(r.table_name, r.rule): (r.checked, r.failed, r.passed) for r in marts.check_quality(spark, ws, clean).collect()}
    assert found == {
        ("viagem", "unique_id"): (4, 2, False),
        ("viagem", "dates_present"): (4, 1, False),
        ("viagem", "date_order"): (4, 1, False),
        ("trecho", "date_order"): (3, 1, False),
        ("trecho", "known_trip"): (3, 2, False),
        ("pagamento", "amount_present"): (0, 0, True),
        ("pagamento", "known_trip"): (0, 0, True),
        ("passagem", "amount_present"): (2, 1, False),
        ("passagem", "known_trip"): (2, 1, False),
    }
    aside = {name: sorted((str(r[0]), r.failed_rules) for r in read_table(spark, ws.path("quarantine", name)).collect()) for name in clean}
    assert aside == {
        "viagem": [("2", ["unique_id"]), ("2", ["unique_id", "dates_present"]), ("3", ["date_order"])],
        "trecho": [("01", ["date_order", "known_trip"]), ("None", ["known_trip"])],
        "pagamento": [],
        "passagem": [("9", ["amount_present", "known_trip"])],
    }


def _days(rows):
    """Day by day, the plain way."""
    days = defaultdict(set)
    for who, name, trip, start, end in rows:
        if who and start and end:
            for n in range((end - start).days + 1):
                day = start + dt.timedelta(n)
                days[who, name, day.year].add((trip, day))
    return {
        k: (len({t for t, _ in v}), len(v), len({d for _, d in v}), len(v) - len({d for _, d in v})) for k, v in days.items()
    }


RANGES = st.tuples(
    st.sampled_from(["*1", "*2", None]),
    st.sampled_from(["Ana", None]),
    st.sampled_from("abcd"),
    st.one_of(st.none(), st.integers(0, 70).map(lambda n: NEW_YEAR - dt.timedelta(30) + dt.timedelta(n))),
    st.one_of(st.none(), st.integers(0, 70).map(lambda n: NEW_YEAR - dt.timedelta(30) + dt.timedelta(n))),
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RANGES, max_size=25))
def test_days_away_equal_a_count_day_by_day(spark, rows):
    # Nested, touching, equal and year-crossing ranges, and two years in one range.
    rows = rows + [("*9", "Eva", "x", NEW_YEAR, dt.date(2022, 1, 1)), ("*9", "Eva", "x", NEW_YEAR, NEW_YEAR), ("*9", "Eva", "y", dt.date(2020, 2, 29), dt.date(2020, 3, 1))]
    fact = spark.createDataFrame(rows, "traveler_id string, traveler_name string, trip_id string, start_date date, end_date date")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in traveler_days_away(fact).collect()}
    assert found == _days(rows)


def test_versions_know_their_first_and_last_filing(spark):
    rows = [
        ("1", "10,00", "x/2015_Viagem.csv", "2015"), ("1", "10,0", "x/2017_Viagem.csv", "2017"), ("1", "12,00", "x/2016_Viagem.csv", "2016"),
        ("1", "13,00", "x/2017_Viagem.csv", "2017"), ("2", "junk", "x/Viagem.csv", ""), ("2", None, "x/Viagem.csv", ""),
    ]
    raw = [(*(r[0] if c == TRIPS.columns[0] else r[1] if c == "valor_diarias" else None for c in TRIPS.columns), r[2], r[3]) for r in rows]
    table = spark.createDataFrame(raw, ", ".join(f"{c} string" for c in (*TRIPS.columns, "source_path", "source_year")))
    found = sorted((r.trip_id, r.net_cost, r.first_year, r.last_year, r.versions, r.is_current) for r in trip_history(table).collect())
    assert found == [
        ("1", 10.0, "2015", "2017", 3, True),
        ("1", 12.0, "2016", "2016", 3, False),
        ("1", 13.0, "2017", "2017", 3, True),
        ("2", 0.0, "", "", 1, True),
    ]


def test_payments_without_trip_and_trips_without_payment(spark):
    key = TRIPS.columns[0]
    trips = _table(spark, TRIPS, [{key: "1", "valor_diarias": 5.0}, {key: "2"}, {key: "2", "valor_diarias": 1.0}])
    paid = [("1", "DIÁRIAS", 4.0), ("1", "diárias", 1.0), ("1", None, 2.0), ("3", "RESTITUIÇÃO", None)]
    payments = _table(spark, PAYMENTS, [{key: i, "tipo_de_pagamento": t, "valor": v} for i, t, v in paid])
    found = {r.trip_id: (r.trip_rows, r.paid_per_diem, r.recorded_per_diem, r.paid_unmatched, r.mismatched_types) for r in payment_types_per_trip(payments, trips).collect()}
    assert found == {"1": (1, 4.0, 5.0, 3.0, ["DIÁRIAS"]), "2": (2, 0.0, None, 0.0, None), "3": (0, 0.0, None, 0.0, None)}


def test_folded_names_keep_accents_and_merge_spaces(spark):
    names = ["Saúde", " SAÚDE ", "saúde", "Saude", "a  b", "A B", None, " ", ""]
    rows = [(n, 1.0, None, "t") for n in names]
    fact = spark.createDataFrame(rows, "agency string, net_cost double, duration_days int, traveler_id string")
    found = {r.agency: (r.spellings, r.trips, r.travelers) for r in spend_by_folded_agency(fact).collect()}
    assert found == {"SAÚDE": (3, 3, 1), "SAUDE": (1, 1, 1), "A B": (2, 2, 1), None: (0, 1, 1), "": (2, 2, 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_travelers_of_every_period_within_five_percent(spark, scale):
    folder = data_dir(scale)
    seen, trips = defaultdict(set), defaultdict(int)
    for r in jobs.trip_fact(spark, folder).where("year IS NOT NULL").select("agency", "year", "traveler_id").collect():
        seen[r.agency, r.year] |= {r.traveler_id} - {None}
        trips[r.agency, r.year] += 1
    found = jobs.travelers_by_period(spark, folder).collect()
    assert len(found) == sum(a == b and x <= y for a, x in seen for b, y in seen)
    for r in found:
        years = [k for k in seen if k[0] == r.agency and r.first_year <= k[1] <= r.last_year]
        exact = len(set().union(*(seen[k] for k in years)))
        assert r.trips == sum(trips[k] for k in years) and abs(r.travelers_est - exact) <= 0.05 * exact


def test_a_dossier_holds_every_clean_row_once(spark):
    folder = data_dir("odd")
    rows = jobs.trip_dossier(spark, folder).collect()
    sizes = {r.table_name: r.rows_after for r in jobs.clean_all(spark, folder).collect()}
    assert len({r.trip_id for r in rows}) == len(rows)
    for name, table in zip(("trips", "legs", "tickets", "payments"), ("viagem", "trecho", "passagem", "pagamento")):
        assert sum(len(r[name]) for r in rows) == sizes[table]
        for r in rows:
            order = [[(v is not None, v) if v is not None else (False,) for v in entry] for entry in r[name]]
            assert order == sorted(order)
    assert jobs.find_dossier(spark, folder, rows[0].trip_id).collect() == [rows[0]]


def test_marts_in_schemas_of_their_own(spark):
    folder = data_dir("sf0.001")
    counts = {r.table_name: r.rows for r in jobs.publish_marts(spark, folder).collect()}
    one = {f"gold_{r.short_name}": r.rows for r in jobs.publish_to_schema(spark, folder, "marts_one").collect()}
    assert one == counts
    before = marts.read_mart(spark, "ranking_orgaos", "marts_one").collect()
    jobs.publish_to_schema(spark, data_dir("odd"), "marts_two")
    assert marts.read_mart(spark, "ranking_orgaos", "marts_one").collect() == before
    jobs.publish_to_schema(spark, data_dir("odd"), "marts_one")
    newer = marts.read_mart(spark, "ranking_orgaos", "marts_one").collect()
    assert sorted(map(str, newer)) == sorted(map(str, marts.read_mart(spark, "ranking_orgaos", "marts_two").collect())) != sorted(map(str, before))
    with pytest.raises(KeyError):
        marts.read_mart(spark, "ranking", "marts_one")
    with pytest.raises(AnalysisException):
        jobs.publish_to_schema(spark, folder, "marts_one", catalog="no_such_catalog")


def test_streams_start_anew_when_a_known_file_is_replaced(spark):
    folder = tempfile.mkdtemp(prefix="tripmart-stream-")
    for scale in ("sf0.001", "odd"):
        for name in TABLES:
            shutil.copyfile(f"{data_dir(scale)}/{name}.parquet", f"{folder}/{name}.parquet")
        assert streams.stream_payment_dedup(spark, folder).count() == jobs.clean_payments(spark, folder).count()
        spend = {(r.agency, r.year): (round(r.total_spend, 2), r.trips) for r in streams.stream_agency_year_spend(spark, folder).collect()}
        assert spend == {(r.agency, r.year): (round(r.total_spend, 2), r.trips) for r in jobs.spend_by_agency_year(spark, folder).collect()}
        assert sum(r.tickets for r in streams.stream_ticket_daily_spend(spark, folder).collect()) == jobs.clean_tickets(spark, folder).count()
    run = streams.run_folder(spark, folder, "payment_dedup", PAYMENTS)
    assert run == streams.run_folder(spark, folder, "payment_dedup", PAYMENTS) and run.startswith(workspace_for(spark, folder).root)


def test_one_division_is_read_and_replaced_alone(spark):
    key, path = TRIPS.columns[0], tempfile.mkdtemp(prefix="tripmart-divisions-")
    codes = ["012", "12", "", None, " 12 ", "a/b=c%", "A", "a"]
    day = [dt.date(2020, 5, 1), None]
    rows = [{key: f"{i}", "periodo_data_de_inicio": day[i % 2], "codigo_do_orgao_superior": code} for i, code in enumerate(codes * 2 + codes[:1])]
    trips = _table(spark, TRIPS, rows)
    divisions.write_divided(trips, path)
    divided = divisions.read_divided(spark, path)
    assert sorted(map(str, divided.drop(*divisions.DIVISION).collect())) == sorted(map(str, trips.collect()))
    want = Counter((r["periodo_data_de_inicio"] and 2020, r["codigo_do_orgao_superior"]) for r in rows)
    assert {tuple(r)[:2]: r.rows for r in divisions.division_sizes(divided).collect()} == want
    for year, code in want:
        found = divisions.read_division(spark, path, year, code)
        assert found.count() == want[year, code] and found.dtypes == trips.dtypes

    newer = _table(spark, TRIPS, [{**rows[0], key: "new"}, {**rows[1], key: "other"}])
    others = [d for d in want if d != (2020, "012")]
    before = {d: divisions.read_division(spark, path, *d).collect() for d in others}
    divisions.replace_division(spark, path, newer, 2020, "012")
    assert [r[0] for r in divisions.read_division(spark, path, 2020, "012").collect()] == ["new"]
    assert {d: divisions.read_division(spark, path, *d).collect() for d in others} == before


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expected_costs_come_close(spark, scale):
    rows = jobs.expected_trip_cost(spark, data_dir(scale)).collect()
    assert len(rows) == jobs.trip_fact(spark, data_dir(scale)).count()
    middle = median(r.net_cost for r in rows)
    assert median(abs(r.excess) for r in rows) <= 0.8 * median(abs(r.net_cost - middle) for r in rows)


def test_no_trip_sets_its_own_norm(spark):
    schema = "trip_id string, agency string, year int, net_cost double, duration_days int, transport_mode string, dest_city string, dest_state string"
    rows = [(f"{year}-{i}", "A", year, 100.0 * (i + 1), 2, "bus", "X", "Y") for year in (2015, 2016, None) for i in range(5)]
    alone = [("z", "A", 2017, -40.0, None, None, None, None)]

    def expected(trips):
        return {r.trip_id: r.expected_cost for r in cost_norms.expected_trip_cost(spark.createDataFrame(trips, schema), 3).collect()}

    before = expected(rows + alone)
    assert before["2015-0"] == pytest.approx(300, rel=0.02) and before["z"] == pytest.approx(300, rel=0.02)
    changed = expected([(*r[:3], 1e6, *r[4:]) if r[2] == 2015 else r for r in rows] + alone)
    assert all(changed[r[0]] == before[r[0]] for r in rows if r[2] == 2015) and changed["2016-0"] != before["2016-0"]
    assert expected(rows[:5]) == {f"2015-{i}": None for i in range(5)}
