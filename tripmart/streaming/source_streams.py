"""Streaming versions of the clean and metric jobs over raw tables.

Each job reads a raw table folder as a file stream, types rows with the clean
layer's rules and keeps its result current per micro-batch.  State and
progress live in a checkpoint under the workspace, so a restart resumes
where the last committed batch ended.  Each ``*_writer`` builds a stream;
:func:`start` runs it continuously with a processing-time trigger, or with
``availableNow`` (process what has landed, then stop) for scheduled runs,
which is what the ``stream_*`` queries do before reading the result.

Deduplication state holds one entry per distinct record, so it grows with
the data; on a cluster, run these jobs with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk instead of executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart.functions.parsing import net_cost
from tripmart.operators.cleanse import business_columns, type_table
from tripmart.schema import PAYMENTS, TICKETS, TRIP_ID, TRIPS, TableSpec
from tripmart.sources.exports import table_path
from tripmart.sources.layers import current_version, read_table, workspace_for, write_table

# Clean payment column → streamed output column.
PAYMENT_RENAMES = {
    TRIP_ID: "trip_id",
    "numero_da_proposta_pcdp": "proposal_number",
    "codigo_do_orgao_superior": "agency_code",
    "nome_do_orgao_superior": "agency",
    "codigo_do_orgao_pagador": "payer_code",
    "nome_do_orgao_pagador": "payer_agency",
    "codigo_da_unidade_gestora_pagadora": "payer_unit_code",
    "nome_da_unidade_gestora_pagadora": "payer_unit",
    "tipo_de_pagamento": "payment_type",
    "valor": "amount",
}


def read_table_stream(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Stream the files of raw table ``spec.name`` of a Parquet folder.

    A table stored as a single ``<name>.parquet`` file is streamed from its
    folder with a file-name filter; a table stored as a folder is streamed
    from the folder itself.  All files that have landed form one batch, so
    results don't depend on how many files hold the rows.
    """
    path = table_path(source_dir, spec.name)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{spec.name}.parquet"):
        return reader.option("pathGlobFilter", f"{spec.name}.parquet").parquet(source_dir)
    return reader.parquet(path)


def _distinct_typed(stream: DataFrame, spec: TableSpec) -> DataFrame:
    typed = type_table(stream, spec)
    return typed.dropDuplicates(business_columns(typed))


def start(writer: DataStreamWriter, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream: every ``processing_time`` if given (a continuous
    deployment), else process what has landed and stop (``availableNow``)."""
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def _files(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    listing = spark.read.format("binaryFile").load(table_path(source_dir, spec.name))
    return listing.select("path", F.unix_millis("modificationTime").alias("modified"), "length")


def run_folder(spark: SparkSession, source_dir: str, name: str, spec: TableSpec) -> str:
    """Folder holding one stream's checkpoint (``checkpoint``) and result (``out``).

    A file stream knows its files by path and never reads one again.  So the files
    are noted before each run, and if one of an earlier run has changed or is gone
    since, the stream starts anew in a fresh folder.  Files that were only added are
    taken up where the last run ended.
    """
    base = f"{workspace_for(spark, source_dir).root}/streams/{name}"
    noted = f"{base}/known-files"
    if current_version(spark, noted):
        known, files = read_table(spark, noted), _files(spark, source_dir, spec)
        run = known.first().run
        if not known.join(files, ["path", "modified", "length"], "left_anti").isEmpty():
            run = None
    else:
        run = None
    run = run or f"{base}/{uuid.uuid4().hex[:12]}"
    write_table(_files(spark, source_dir, spec).withColumn("run", F.lit(run)), noted)
    return run


def _versioned_sink(out: str):
    """Store the whole result of each batch as a new version, so that readers never see half of one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out)

    return write


def payment_dedup_writer(spark: SparkSession, source_dir: str, run: str) -> DataStreamWriter:
    """Append each payment the first time its typed record is seen."""
    rows = _distinct_typed(read_table_stream(spark, source_dir, PAYMENTS), PAYMENTS).select(
        *[F.col(src).alias(dst) for src, dst in PAYMENT_RENAMES.items()]
    )
    return (
        rows.writeStream.format("parquet")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/checkpoint")
        .outputMode("append")
    )


def agency_year_spend_writer(spark: SparkSession, source_dir: str, run: str) -> DataStreamWriter:
    """Spend and trips per (agency, year), the whole result rewritten per batch."""
    trips = _distinct_typed(read_table_stream(spark, source_dir, TRIPS), TRIPS)
    totals = trips.groupBy(
        F.col("nome_do_orgao_superior").alias("agency"), F.year("periodo_data_de_inicio").alias("year")
    ).agg(
        F.sum(net_cost("valor_diarias", "valor_passagens", "valor_outros_gastos", "valor_devolucao")).alias(
            "total_spend"
        ),
        F.count(F.lit(1)).alias("trips"),
    )
    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_versioned_sink(f"{run}/out"))
        .option("checkpointLocation", f"{run}/checkpoint")
    )


def ticket_daily_spend_writer(spark: SparkSession, source_dir: str, run: str) -> DataStreamWriter:
    """Tickets, fares and fees per issue date, the whole result rewritten per batch."""
    tickets = _distinct_typed(read_table_stream(spark, source_dir, TICKETS), TICKETS)
    daily = tickets.groupBy(F.col("data_da_emissao_compra").alias("issue_date")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("valor_da_passagem").alias("total_fare"),
        F.sum("taxa_de_servico").alias("total_fee"),
    )
    return (
        daily.writeStream.outputMode("complete")
        .foreachBatch(_versioned_sink(f"{run}/out"))
        .option("checkpointLocation", f"{run}/checkpoint")
    )


def issue_time(tickets: DataFrame) -> DataFrame:
    """Add ``issued_at``: issue date plus issue time, as an instant."""
    seconds = (
        F.unix_date("data_da_emissao_compra").cast("long") * F.lit(86400)
        + F.hour("hora_da_emissao_compra") * F.lit(3600)
        + F.minute("hora_da_emissao_compra") * F.lit(60)
    )
    return tickets.withColumn("issued_at", F.timestamp_seconds(seconds))


def ticket_windows_writer(
    spark: SparkSession, source_dir: str, run: str, window: str = "1 hour", lateness: str = "1 day"
) -> DataStreamWriter:
    """Hourly ticket spend by issue time, each window appended once closed.

    A window is closed once the watermark (latest issue time seen minus
    ``lateness``) passes its end; rows arriving for a closed window are
    dropped.  Repeated tickets count once.  Tickets without an issue date or
    time have no place in time and are left out.
    """
    tickets = issue_time(type_table(read_table_stream(spark, source_dir, TICKETS), TICKETS)).where(
        F.col("issued_at").isNotNull()
    )
    tickets = tickets.withWatermark("issued_at", lateness).dropDuplicates([*business_columns(tickets)])
    hourly = (
        tickets.groupBy(F.window("issued_at", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.sum("valor_da_passagem").alias("total_fare"),
            F.sum("taxa_de_servico").alias("total_fee"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tickets", "total_fare", "total_fee")
    )
    return (
        hourly.writeStream.format("parquet")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/checkpoint")
        .outputMode("append")
    )


# -- queries: process what has landed, then read the result ---------------------------------


def _run_to_end(spark: SparkSession, writer: DataStreamWriter, run: str) -> DataFrame:
    start(writer).awaitTermination()
    return read_table(spark, f"{run}/out")


def stream_payment_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct typed payments of everything landed so far, first copy kept."""
    run = run_folder(spark, source_dir, "payment_dedup", PAYMENTS)
    return _run_to_end(spark, payment_dedup_writer(spark, source_dir, run), run)


def stream_agency_year_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend and trips per (agency, year) over everything landed so far."""
    run = run_folder(spark, source_dir, "agency_year_spend", TRIPS)
    return _run_to_end(spark, agency_year_spend_writer(spark, source_dir, run), run)


def stream_ticket_daily_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket spend per issue date over everything landed so far."""
    run = run_folder(spark, source_dir, "ticket_daily_spend", TICKETS)
    return _run_to_end(spark, ticket_daily_spend_writer(spark, source_dir, run), run)


def stream_ticket_windows_watermarked(
    spark: SparkSession, source_dir: str, window: str = "1 hour", lateness: str = "1 day"
) -> DataFrame:
    """Closed hourly ticket windows so far; see :func:`ticket_windows_writer`."""
    run = run_folder(spark, source_dir, "ticket_windows", TICKETS)
    return _run_to_end(spark, ticket_windows_writer(spark, source_dir, run, window, lateness), run)
