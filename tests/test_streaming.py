"""Streaming jobs fed in two waves with a restart in between, against batch results."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import data_dir, duck_views
from pyspark.sql import functions as F
from support import assert_rows_equal

from tripmart.functions.parsing import net_cost
from tripmart.operators.cleanse import business_columns, clean_table, type_table
from tripmart.plans import source_sql as sql
from tripmart.schema import PAYMENTS, TICKETS, TRIPS
from tripmart.streaming import source_streams as streams


def _land(spark, name: str, folder: str, wave: int) -> None:
    """Append one wave of raw rows: files up to 2018 first, then the rest plus
    repeats of the first wave's 2011 rows (copies arriving after a restart)."""
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    year = F.substring(F.regexp_extract("source_path", r"/(\d{4})_", 1), 1, 4).cast("int")
    part = rows.where(year <= 2018) if wave == 1 else rows.where(year > 2018).unionByName(rows.where(year == 2011))
    part.write.mode("append").parquet(f"{folder}/{name}.parquet")


def _raw_all(spark, name: str):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    return rows


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="tripmart-stream-src-")
    for name in ("pagamento", "viagem", "passagem"):
        _land(spark, name, folder, 1)
    first = {
        "dedup": streams.stream_payment_dedup(spark, folder).count(),
        "spend": streams.stream_agency_year_spend(spark, folder).count(),
        "daily": streams.stream_ticket_daily_spend(spark, folder).count(),
    }
    for name in ("pagamento", "viagem", "passagem"):
        _land(spark, name, folder, 2)
    return folder, first


def test_payment_dedup_survives_restart(spark, source):
    folder, first = source
    got = streams.stream_payment_dedup(spark, folder)
    want = clean_table(_raw_all(spark, "pagamento"), PAYMENTS).select(
        *[F.col(s).alias(d) for s, d in streams.PAYMENT_RENAMES.items()]
    )
    assert 0 < first["dedup"] < got.count()
    assert_rows_equal(got.collect(), want.collect())


def test_agency_year_spend(spark, source):
    folder, _ = source
    got = streams.stream_agency_year_spend(spark, folder).collect()
    trips = clean_table(_raw_all(spark, "viagem"), TRIPS)
    want = trips.groupBy(
        F.col("nome_do_orgao_superior").alias("agency"), F.year("periodo_data_de_inicio").alias("year")
    ).agg(
        F.sum(net_cost("valor_diarias", "valor_passagens", "valor_outros_gastos", "valor_devolucao")),
        F.count(F.lit(1)),
    )
    assert_rows_equal(got, want.collect())


def test_ticket_daily_spend(spark, source):
    folder, _ = source
    got = streams.stream_ticket_daily_spend(spark, folder).collect()
    tickets = clean_table(_raw_all(spark, "passagem"), TICKETS)
    want = tickets.groupBy("data_da_emissao_compra").agg(
        F.count(F.lit(1)), F.sum("valor_da_passagem"), F.sum("taxa_de_servico")
    )
    assert_rows_equal(got, want.collect())


def test_hourly_windows(spark, source):
    folder, _ = source
    out = streams.stream_ticket_windows_watermarked(spark, folder)
    rows = out.collect()
    assert rows, "no window was closed"
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in rows)
    assert len({r.window_start for r in rows}) == len(rows)
    landed = spark.read.parquet(f"{folder}/passagem.parquet")
    timed = streams.issue_time(type_table(landed, TICKETS)).where(F.col("issued_at").isNotNull())
    assert 0 < sum(r.tickets for r in rows) <= timed.count()


def test_windows_of_one_batch_match_brute_force(spark):
    """Landed as one file, the table arrives in one micro-batch: no row is late,
    and exactly the windows ending before the final watermark are written."""
    folder = tempfile.mkdtemp(prefix="tripmart-windows-")
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/passagem.parquet")
    raw.coalesce(1).write.parquet(f"{folder}/passagem.parquet")
    got = streams.stream_ticket_windows_watermarked(spark, folder, window="1 hour", lateness="1 day").collect()
    tickets = type_table(raw, TICKETS)
    tickets = tickets.dropDuplicates(business_columns(tickets))
    timed = streams.issue_time(tickets).where(F.col("issued_at").isNotNull())
    watermark = timed.agg(F.max("issued_at")).first()[0] - dt.timedelta(days=1)
    want = (
        timed.groupBy(F.window("issued_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)), F.sum("valor_da_passagem"), F.sum("taxa_de_servico"))
        .where(F.col("w.end") <= F.lit(watermark))
        .select("w.start", "w.end", "*")
        .drop("w")
    )
    assert_rows_equal(got, want.collect())


@pytest.mark.parametrize(
    "name,statement",
    [
        ("stream_payment_dedup", "STREAM_PAYMENT_DEDUP_SQL"),
        ("stream_agency_year_spend", "STREAM_AGENCY_YEAR_SPEND_SQL"),
        ("stream_ticket_daily_spend", "STREAM_TICKET_DAILY_SPEND_SQL"),
    ],
)
def test_streams_on_odd_rows(spark, name, statement):
    got = getattr(streams, name)(spark, data_dir("odd")).collect()
    want = duck_views("odd").execute(getattr(sql, statement)).fetchall()
    assert_rows_equal(got, want)


def test_continuous_trigger(spark):
    folder = tempfile.mkdtemp(prefix="tripmart-continuous-")
    _land(spark, "pagamento", folder, 1)
    run = tempfile.mkdtemp(prefix="tripmart-continuous-run-")
    query = streams.start(streams.payment_dedup_writer(spark, folder, run), processing_time="1 second")
    try:
        query.processAllAvailable()
        _land(spark, "pagamento", folder, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(f"{run}/out")
    want = clean_table(_raw_all(spark, "pagamento"), PAYMENTS)
    assert got.count() == want.count()
