"""Continuous raw load: yearly files are loaded as they land.

A file stream lists new paths only (its ``binaryFile`` reader never reads
file contents here), and each micro-batch loads its new files with the
batch raw reader, header checked per file.  Spark's file source records the
files of every batch in its checkpoint, so a restart resumes with the files
not yet loaded.  Each batch writes its rows to its own folder, replaced
whole, so a batch that is re-run after a failure overwrites its own partial
output: every file is loaded exactly once.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.ingest import now
from tripmart.schema import SOURCE_YEAR, TABLES
from tripmart.sources.raw_files import BINARY_FILE_SCHEMA, EXPORT_DIALECT, CsvDialect, read_kind_files

log = logging.getLogger(__name__)

COUNTS_SCHEMA = "table_name string, source_year string, rows bigint"


def _kind_of(path: str) -> str | None:
    name = path.rsplit("/", 1)[-1]
    for spec in TABLES.values():
        if name.endswith(f"_{spec.file_kind}.csv"):
            return spec.name
    return None


def load_batch(batch: DataFrame, batch_id: int, out_dir: str, dialect: CsvDialect = EXPORT_DIALECT) -> None:
    """Load the files listed in one micro-batch into per-batch raw folders."""
    spark = batch.sparkSession
    paths = [r.path for r in batch.collect()]
    by_table: dict[str, list[str]] = {}
    for p in paths:
        kind = _kind_of(p)
        if kind is None:
            log.warning("ignoring %s: not a known export file", p)
            continue
        by_table.setdefault(kind, []).append(p)
    stamp = now()
    for name, files in by_table.items():
        rows = read_kind_files(spark, sorted(files), TABLES[name], stamp, dialect)
        rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/tables/{name}/batch={batch_id}")


def run_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    dialect: CsvDialect = EXPORT_DIALECT,
    max_files_per_trigger: int = 64,
) -> None:
    """Load every file under ``landing_dir/<year>/`` not yet loaded, then stop.

    Run it on a schedule (or with a processing-time trigger instead of
    ``availableNow``) to follow a landing folder continuously.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(f"{landing_dir.rstrip('/')}/*/*.csv")
        .select("path")
    )
    query = (
        files.writeStream.foreachBatch(lambda df, bid: load_batch(df, bid, out_dir, dialect))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def loaded_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """All rows loaded so far into raw table ``name``, or None before its first file.

    Batches are read with schema merging: a file with a column no earlier
    file had adds that column, NULL on older rows.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(f"{out_dir}/tables/{name}").drop("batch")
    except AnalysisException:
        return None


def loaded_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows loaded per (table, source year)."""
    parts = []
    for name in TABLES:
        df = loaded_table(spark, out_dir, name)
        if df is not None:
            parts.append(
                df.groupBy(SOURCE_YEAR).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table_name"), SOURCE_YEAR, "rows"
                )
            )
    if not parts:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
