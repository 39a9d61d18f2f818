"""Edge cases of the typing rules and header normalisation, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.functions.headers import HeaderError, check_header, normalize_header
from tripmart.functions.parsing import parse_amount, parse_date, parse_flag, parse_time, year_of_file


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_dates(session):
    values = ["29/02/2020", "31/02/2020", "1/2/2020", "01/02/20", "2020-02-01", "01/02/2020 10:00", "", " 01/02/2020", None]
    assert _apply(session, parse_date, values) == [dt.date(2020, 2, 29)] + [None] * 8


def test_times(session):
    values = ["09:05", "00:00", "23:59", "9:05", "24:00", "09:05:30", "25:61", "", None]
    want = [dt.datetime(1970, 1, 1, 9, 5), dt.datetime(1970, 1, 1, 0, 0), dt.datetime(1970, 1, 1, 23, 59)] + [None] * 6
    assert _apply(session, parse_time, values) == want


def test_amounts(session):
    values = ["1.234,56", "-0,50", ",50", "12.5", "1,005", "1e3", " 300,0 ", "1,2,3", "R$ 1,00", "NaN", "Infinity", "1e999", "-", "", " ", "1d", None]
    got = _apply(session, parse_amount, values)
    assert got[:7] == [1234.56, -0.5, 0.5, 125.0, 1.005, 1000.0, 300.0]
    assert got[7:] == [None] * 10


def test_flags(session):
    values = ["SIM", " sim ", "Sim", "NAO", "NÃO", "não", "S", "talvez", "", None]
    assert _apply(session, parse_flag, values) == [True, True, True, False, False, False, None, None, None, None]


def test_year_of_file(spark):
    values = ["extraidos/2014/2015_Viagem.csv", "file:/x/2014/old_Viagem.csv", "2019_Trecho.csv"]
    assert _apply(spark, year_of_file, values) == ["2015", "", "2019"]


@pytest.mark.parametrize(
    "header,name",
    [
        ("Número da Proposta (PCDP)", "numero_da_proposta_pcdp"),
        ("Período - Data de início", "periodo_data_de_inicio"),
        ("PERÍODO - DATA DE INÍCIO", "periodo_data_de_inicio"),
        ("IDENTIFICADOR  DO  PROCESSO  DE  VIAGEM", "identificador_do_processo_de_viagem"),
        (" VALOR", "valor"),
        ("Nº", "no"),
        ("_a__b_", "a_b"),
        ("???", ""),
    ],
)
def test_normalize_header(header, name):
    assert normalize_header(header) == name


def test_header_errors():
    with pytest.raises(HeaderError):
        check_header(["ok", ""], ["Ok", "???"], "f")
    with pytest.raises(HeaderError):
        check_header(["valor", "valor"], ["Valor", "Valor ($)"], "f")
    check_header(["a", "b"], ["A", "B"], "f")


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_normalize_is_idempotent(text):
    once = normalize_header(text)
    assert normalize_header(once) == once


@settings(max_examples=60, deadline=None)
@given(st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False))
def test_format_then_parse_is_identity(spark, value):
    # Format as the exports do: dot thousands, comma decimals.
    text = f"{value:,.2f}".replace(",", "_").replace(".", ",").replace("_", ".")
    got = spark.createDataFrame([(text,)], "s string").select(parse_amount("s")).first()[0]
    assert got == pytest.approx(float(value), abs=1e-9)
