"""A small hand-checked case from raw rows through the clean tables, the fact
and every metric.

The rows are made up for the test: seven trip rows (one repeat that is equal
only after typing), nine legs (a repeat, a tie for first leg, an orphan, and
leg numbers 2 and 10), three payments and two tickets.
"""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from support import assert_rows_equal

from tripmart.operators import metrics, reports
from tripmart.operators.cleanse import clean_table, drop_repeats
from tripmart.operators.fact import build_trip_fact
from tripmart.plans.marts import fact_frame
from tripmart.schema import LEGS, PAYMENTS, TICKETS, TRIPS, TableSpec
from tripmart.sources.exports import read_raw

TRIP_ROWS = [
    # id, agency, traveler id, name, urgent, start, end, per diem, tickets, refund, other, file
    ("001", "Saúde", "***111**", "ANA", "SIM", "10/01/2023", "12/01/2023", "1.000,00", "500,50", "100,00", "0,00", "2023"),
    ("002", "Saúde", "***111**", "ANA", "não", "05/03/2023", "05/03/2023", "200,00", "", None, "", "2023"),
    ("003", "Educação", "***222**", "JOÃO", "NAO", "30/12/2023", "02/01/2024", "300,00", "700,00", "0,00", "50,00", "2023"),
    ("003", "Educação", "***222**", "JOÃO", "NAO", "30/12/2023", "02/01/2024", "300,0", "700,00", "0,00", "50,00", "2024"),
    ("004", "Educação", "***222**", "LUÍS", " sim ", "15/03/2024", "14/03/2024", "0,00", "0,00", "80,00", "0,00", "2024"),
    ("005", "Defesa", None, "SIGILOSO", "talvez", "31/02/2024", "01/03/2024", "abc", "400,00", "0,00", "0,00", "2024"),
    ("006", None, "***333**", "RUI", "NÃO", "01/07/2024", "08/07/2024", "2.000,00", "0,00", "0,00", "0,00", "2024"),
]
LEG_ROWS = [
    # id, seq, depart, arrive, state, city, mode, allowance
    ("001", "1", "10/01/2023", "10/01/2023", "DF", "Brasília", "Aéreo", "2,00"),
    ("001", "2", "12/01/2023", "12/01/2023", "SP", "São Paulo", "Aéreo", "0,50"),
    ("002", "2", "05/03/2023", "05/03/2023", "PA", "Belém", "Fluvial", "0,50"),
    ("002", "10", "05/03/2023", "05/03/2023", "AM", "Manaus", "Aéreo", None),
    ("003", "1", "30/12/2023", "30/12/2023", "DF", "Brasília", "Rodoviário", "3,00"),
    ("003", "1", "30/12/2023", "30/12/2023", "DF", "Brasília", "Rodoviário", "3,00"),
    ("004", "1", "15/03/2024", "15/03/2024", "BA", "Salvador", "Aéreo", "1,00"),
    ("004", "1", "15/03/2024", "15/03/2024", "RJ", "Rio de Janeiro", "Aéreo", "1,00"),
    ("999", "1", "01/01/2023", "01/01/2023", "CE", "Fortaleza", "Aéreo", "1,00"),
]


def _frame(spark, spec: TableSpec, named: list[str], rows: list[tuple], years: list[str]):
    """Raw frame with every spec column (NULL where the rows give none) and lineage."""
    data = []
    for row, year in zip(rows, years):
        values = dict(zip(named, row))
        data.append(
            tuple(values.get(c) for c in spec.columns)
            + (f"extraidos/{year}/{year}_{spec.file_kind}.csv", year, dt.datetime(2025, 1, 1))
        )
    schema = ", ".join(f"{c} string" for c in spec.columns) + ", source_path string, source_year string, ingested_at timestamp"
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def raw(spark):
    trip_cols = [
        "identificador_do_processo_de_viagem", "nome_do_orgao_superior", "cpf_viajante", "nome", "viagem_urgente",
        "periodo_data_de_inicio", "periodo_data_de_fim", "valor_diarias", "valor_passagens", "valor_devolucao",
        "valor_outros_gastos",
    ]
    leg_cols = [
        "identificador_do_processo_de_viagem", "sequencia_trecho", "origem_data", "destino_data", "destino_uf",
        "destino_cidade", "meio_de_transporte", "numero_diarias",
    ]
    return {
        "trips": _frame(spark, TRIPS, trip_cols, [r[:-1] for r in TRIP_ROWS], [r[-1] for r in TRIP_ROWS]),
        "legs": _frame(spark, LEGS, leg_cols, LEG_ROWS, ["2023"] * len(LEG_ROWS)),
        "payments": _frame(
            spark, PAYMENTS, ["identificador_do_processo_de_viagem", "valor"],
            [("001", "1.000,00"), ("001", "1000,0"), ("002", "200,00")], ["2023"] * 3,
        ),
        "tickets": _frame(
            spark, TICKETS,
            ["identificador_do_processo_de_viagem", "valor_da_passagem", "taxa_de_servico", "data_da_emissao_compra", "hora_da_emissao_compra"],
            [("001", "500,50", "0,00", "02/01/2023", "09:05"), ("003", "700,00", None, None, "24:00")], ["2023"] * 2,
        ),
    }


@pytest.fixture(scope="module")
def fact(raw):
    return build_trip_fact(clean_table(raw["trips"], TRIPS), clean_table(raw["legs"], LEGS)).cache()


def test_clean_counts(raw):
    specs = {"trips": TRIPS, "legs": LEGS, "payments": PAYMENTS, "tickets": TICKETS}
    counts = {k: clean_table(raw[k], specs[k]).count() for k in specs}
    assert counts == {"trips": 6, "legs": 8, "payments": 2, "tickets": 2}
    kept = clean_table(raw["trips"], TRIPS).where("identificador_do_processo_de_viagem = '003'").collect()
    assert len(kept) == 1 and kept[0].valor_diarias == 300.0


def test_second_pass_removes_nothing(raw):
    once = clean_table(raw["trips"], TRIPS)
    twice = drop_repeats(once)
    assert_rows_equal(twice.drop("source_path", "source_year", "ingested_at").collect(),
                      once.drop("source_path", "source_year", "ingested_at").collect())


def test_fact(fact):
    got = fact.select(
        "trip_id", "net_cost", "year", "month", "duration_days", "is_urgent", "dest_city", "transport_mode", "total_allowance_days"
    ).collect()
    want = [
        ("001", 1400.50, 2023, 1, 2, True, "Brasília", "Aéreo", 2.50),
        ("002", 200.00, 2023, 3, 0, False, "Manaus", "Aéreo", 0.50),
        ("003", 1050.00, 2023, 12, 3, False, "Brasília", "Rodoviário", 3.00),
        ("004", -80.00, 2024, 3, -1, True, "Rio de Janeiro", "Aéreo", 2.00),
        ("005", 400.00, None, None, None, None, None, None, None),
        ("006", 2000.00, 2024, 7, 7, False, None, None, None),
    ]
    assert_rows_equal(got, want)


ALL = "TODOS OS ÓRGÃOS"
EXPECTED = {
    "gasto_por_orgao_ano": [("Defesa", None, 400.0, 1), ("Educação", 2023, 1050.0, 1), ("Educação", 2024, -80.0, 1),
                            ("Saúde", 2023, 1600.5, 2), (None, 2024, 2000.0, 1)],
    "evolucao_anual": [(None, 400.0, 1, 400.0), (2023, 2650.5, 3, 883.5), (2024, 1920.0, 2, 960.0)],
    "ranking_orgaos": [(None, 2000.0, 1), ("Saúde", 1600.5, 2), ("Educação", 970.0, 2), ("Defesa", 400.0, 1)],
    "custo_medio_por_viagem": [(None, 2000.0), (ALL, 4970.5 / 6), ("Saúde", 800.25), ("Educação", 485.0), ("Defesa", 400.0)],
    "top_viajantes": [("***333**", "RUI", 2000.0, 1), ("***111**", "ANA", 1600.5, 2), ("***222**", "JOÃO", 1050.0, 1),
                      (None, "SIGILOSO", 400.0, 1), ("***222**", "LUÍS", -80.0, 1)],
    "urgente_vs_normal": [(False, 3250.0 / 3, 3), (True, 660.25, 2), (None, 400.0, 1)],
    "sazonalidade_mensal": [(None, 400.0, 1), (1, 1400.5, 1), (3, 120.0, 2), (7, 2000.0, 1), (12, 1050.0, 1)],
    "meio_transporte": [(None, 2400.0, 2, 1200.0), ("Aéreo", 1520.5, 3, 1520.5 / 3), ("Rodoviário", 1050.0, 1, 1050.0)],
    "duracao_media_por_orgao": [(None, 7.0, 1), ("Educação", 1.0, 2), ("Saúde", 1.0, 2), ("Defesa", None, 1)],
    "top_destinos": [("Brasília", "DF", 2, 2450.5), (None, None, 2, 2400.0), ("Manaus", "AM", 1, 200.0),
                     ("Rio de Janeiro", "RJ", 1, -80.0)],
    "gasto_per_capita_orgao": [(None, 2000.0, 1, 2000.0), ("Saúde", 1600.5, 1, 1600.5), ("Educação", 970.0, 1, 970.0),
                               ("Defesa", 400.0, 0, None)],
    "outliers": [],
}
ORDERED = {"evolucao_anual", "ranking_orgaos", "custo_medio_por_viagem", "top_viajantes", "sazonalidade_mensal",
           "meio_transporte", "duracao_media_por_orgao", "gasto_per_capita_orgao"}


@pytest.mark.parametrize("name", list(EXPECTED))
def test_metric(fact, name):
    assert_rows_equal(metrics.METRICS[name](fact).collect(), EXPECTED[name], ordered=name in ORDERED)


def test_overview(fact):
    got = reports.overview_kpis(metrics.yearly_trend(fact)).collect()
    assert_rows_equal(got, [(4970.5, 6, 4970.5 / 6)])


def test_empty_fact_keeps_overall_row(fact):
    empty = fact.limit(0)
    assert metrics.avg_cost_with_total(empty).collect() == [(ALL, None)]
    assert reports.overview_kpis(metrics.yearly_trend(empty)).collect() == [(0.0, 0, 0.0)]


def test_metrics_add_up_to_the_fact_total(spark):
    source = data_dir("sf0.01")
    fact = fact_frame(spark, source)
    total = fact.agg(F.sum("net_cost")).first()[0]
    for fn in (
        metrics.spend_by_agency_year,
        metrics.yearly_trend,
        metrics.agency_ranking,
        metrics.monthly_seasonality,
        metrics.spend_by_transport,
    ):
        assert fn(fact).agg(F.sum("total_spend")).first()[0] == pytest.approx(total, rel=1e-12)
    assert fact.count() == clean_table(read_raw(spark, source, "viagem"), TRIPS).count()


@pytest.mark.parametrize("empty", [False, True], ids=["rows", "empty"])
def test_summary_metrics_equal_fact_metrics(spark, fact, empty):
    source = fact.limit(0) if empty else fact
    from_summary = metrics.metrics_from_summary(metrics.fact_summary(source))
    for name, frame in from_summary.items():
        assert frame.columns == metrics.METRICS[name](source).columns, name
        assert_rows_equal(metrics.sort_metric(name, frame).collect(), metrics.METRICS[name](source).collect(), ordered=name in ORDERED)


def test_summary_metrics_at_scale(spark):
    fact = fact_frame(spark, data_dir("sf0.01"))
    from_summary = metrics.metrics_from_summary(metrics.fact_summary(fact))
    for name, frame in from_summary.items():
        assert_rows_equal(metrics.sort_metric(name, frame).collect(), metrics.METRICS[name](fact).collect(), ordered=name in ORDERED)
