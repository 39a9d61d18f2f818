"""The clean trips stored in divisions by start year and agency code.

Each division is a folder of its own, so that one can be read or replaced without
touching the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.layers import current_version, write_table

DIVISION = ("start_year", "agency_division")
AGENCY_CODE = "codigo_do_orgao_superior"


def _agency_division(code: Column) -> Column:
    """Folder names can't tell an empty code from a missing one, so every code gets a letter in front."""
    return F.concat(F.lit("c"), code)


def with_division(clean_trips: DataFrame) -> DataFrame:
    year = F.year("periodo_data_de_inicio")
    return clean_trips.withColumns(dict(zip(DIVISION, (year, _agency_division(F.col(AGENCY_CODE))), strict=True)))


def _in_division(year: int | None, code: str | None) -> Column:
    return F.col(DIVISION[0]).eqNullSafe(F.lit(year).cast("int")) & F.col(DIVISION[1]).eqNullSafe(_agency_division(F.lit(code).cast("string")))


def write_divided(clean_trips: DataFrame, path: str) -> None:
    """Store all trips as a new version of the divided table, each division in few files.

    Rows are dealt out by division and a little salt, so that a large agency is
    written by several tasks.
    """
    salt = F.pmod(F.xxhash64("identificador_do_processo_de_viagem"), F.lit(8))
    write_table(with_division(clean_trips).repartition(*DIVISION, salt), path, partition_by=DIVISION)


def read_divided(spark: SparkSession, path: str) -> DataFrame:
    """All divisions, with the two columns that name them."""
    stored = spark.read.parquet(current_version(spark, path))
    return stored.withColumns({DIVISION[0]: F.col(DIVISION[0]).cast("int"), DIVISION[1]: F.col(DIVISION[1]).cast("string")})


def read_division(spark: SparkSession, path: str, year: int | None, code: str | None) -> DataFrame:
    """The clean trips of one division; Spark opens only its folder."""
    return read_divided(spark, path).where(_in_division(year, code)).drop(*DIVISION)


def replace_division(spark: SparkSession, path: str, newer_trips: DataFrame, year: int | None, code: str | None) -> None:
    """Put the trips of one division in ``newer_trips`` in place of the stored ones.

    If there are none, nothing changes.  A run that is stopped midway is run again.
    """
    rows = with_division(newer_trips).where(_in_division(year, code))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DIVISION)
    writer.parquet(current_version(spark, path))


def division_sizes(divided: DataFrame) -> DataFrame:
    """Rows of each division, by start year and agency code."""
    counted = divided.groupBy(*DIVISION).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("start_year", F.expr("substring(agency_division, 2)").alias("agency_code"), "rows")
