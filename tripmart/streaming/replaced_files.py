"""Spend per agency and year from trip files that are replaced while they stream in.

Spark's file stream knows a file by its path and never reads it again.  So a run
first stores new and changed files as loads of the raw layer, whose files are always
new.  The stream then reads those: it keeps the few columns that the result needs,
with a key for each distinct record.  The record of the raw layer says which load
holds the present rows of a file, so the rows of earlier versions drop out, and
a record counts for as long as one file holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.parsing import net_cost
from tripmart.operators.cleanse import business_columns, type_table
from tripmart.plans.ingest import load_changed_files
from tripmart.schema import SOURCE_PATH, TRIPS
from tripmart.sources.layers import Workspace, read_table, workspace_lock, write_table
from tripmart.sources.loads import RECORD_SCHEMA, loaded_files

KEY = ["key_a", "key_b"]


def _narrow(rows: DataFrame) -> DataFrame:
    """File, load and key of each distinct record, with its agency, year and cost."""
    typed = type_table(rows, TRIPS)
    # Adding 0 turns -0 into 0.  NULLs are left out, so a column that a later year adds changes no earlier key.
    names = sorted(business_columns(rows.drop("load")))
    record = F.to_json(F.struct(*[(F.col(c) + 0 if c in TRIPS.amounts else F.col(c)).alias(c) for c in names]))
    return typed.select(
        F.substring_index(SOURCE_PATH, "/", -2).alias("file"),
        "load",
        F.xxhash64(record).alias("key_a"),
        F.xxhash64(F.lit("second half"), record).alias("key_b"),
        F.col("nome_do_orgao_superior").alias("agency"),
        F.year("periodo_data_de_inicio").alias("year"),
        net_cost("valor_diarias", "valor_passagens", "valor_outros_gastos", "valor_devolucao").alias("net_cost"),
    ).dropDuplicates(["file", "load", *KEY])


def _present_spend(spark: SparkSession, ws: Workspace, kept: str) -> DataFrame:
    """The result over the records that the present version of some file holds."""
    record = spark.createDataFrame([tuple(row) for row in loaded_files(spark, ws, TRIPS)], RECORD_SCHEMA)
    present = record.select("file", F.element_at(F.split("load", "/"), -1).alias("load"))
    rows = spark.read.parquet(kept).join(F.broadcast(present), ["file", "load"], "left_semi").dropDuplicates(KEY)
    return rows.groupBy("agency", "year").agg(F.sum("net_cost").alias("total_spend"), F.count(F.lit(1)).alias("trips"))


def follow_trip_files(spark: SparkSession, landing_dir: str, ws: Workspace) -> DataFrame:
    """Take in the trip files that landed or were replaced since the last run; return the result.

    Run it on a schedule.  Progress lies in a checkpoint, each batch has a folder of
    its own that a repeated batch overwrites, and the result is switched whole, so a
    stop at any point loses and doubles nothing.
    """
    run = ws.path("streams", "replaced_trip_files")
    with workspace_lock(ws):
        load_changed_files(spark, landing_dir, ws, TRIPS)
        loads = ws.path("raw*", TRIPS.name)
        schema = spark.read.option("mergeSchema", "true").parquet(f"{loads}/v*").schema

        def keep(batch: DataFrame, batch_id: int) -> None:
            _narrow(batch).write.mode("overwrite").parquet(f"{run}/kept/batch={batch_id}")

        arrived = spark.readStream.schema(schema).parquet(f"{loads}/v*")
        arrived = arrived.withColumn("load", F.regexp_extract("_metadata.file_path", r"/(v\d+-[0-9a-f]+)/", 1))
        writer = arrived.writeStream.foreachBatch(keep).option("checkpointLocation", f"{run}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
        write_table(_present_spend(spark, ws, f"{run}/kept"), f"{run}/out")
        return read_table(spark, f"{run}/out")
