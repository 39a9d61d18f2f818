"""Raw tables kept as Parquet, one ``<name>.parquet`` per export kind.

Such a folder holds the raw layer without its load-time columns: every source
column as text plus ``source_path``.  Reading it adds ``source_year`` (from
the file name in ``source_path``) and ``ingested_at`` where they are missing,
which gives exactly the raw layer the clean jobs take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.parsing import year_of_file
from tripmart.schema import INGESTED_AT, SOURCE_PATH, SOURCE_YEAR


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, as stored."""
    return spark.read.parquet(table_path(source_dir, name))


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ``source_year`` and ``ingested_at`` if the frame lacks them."""
    add = {}
    if SOURCE_YEAR not in df.columns:
        add[SOURCE_YEAR] = year_of_file(SOURCE_PATH)
    if INGESTED_AT not in df.columns:
        add[INGESTED_AT] = F.current_timestamp()
    return df.withColumns(add) if add else df


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Raw layer of table ``name``: its rows with lineage columns."""
    return with_lineage(read_source_table(spark, source_dir, name))
