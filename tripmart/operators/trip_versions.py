"""Every filed version of each trip, with the years of its first and last filing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.parsing import net_cost
from tripmart.operators.cleanse import business_columns, type_table
from tripmart.schema import SOURCE_YEAR, TRIP_ID, TRIPS


def trip_history(raw_trips: DataFrame) -> DataFrame:
    """One row for each distinct typed trip record, told whether a later file replaced it.

    A version is current if it was still filed in the latest year that holds its trip
    id, so several can be.  Rows from a file without a year in its name count as
    earliest, with ``''`` as year.
    """
    typed = type_table(raw_trips, TRIPS)
    # Years as numbers keep the large aggregate on whole records a hash aggregate.
    year = F.coalesce(F.col(SOURCE_YEAR).try_cast("int"), F.lit(-1))
    versions = typed.groupBy(*business_columns(typed)).agg(F.min(year).alias("first"), F.max(year).alias("last"))
    versions = versions.select(
        F.col(TRIP_ID).alias("trip_id"),
        F.col("nome_do_orgao_superior").alias("agency"),
        F.col("periodo_data_de_inicio").alias("start_date"),
        net_cost("valor_diarias", "valor_passagens", "valor_outros_gastos", "valor_devolucao").alias("net_cost"),
        "first",
        "last",
    )
    trips = versions.groupBy(F.col("trip_id").alias("id")).agg(F.count(F.lit(1)).alias("versions"), F.max("last").alias("latest"))
    text = lambda c: F.when(F.col(c) < 0, "").otherwise(F.lpad(F.col(c).cast("string"), 4, "0"))
    return versions.join(trips, F.col("trip_id").eqNullSafe(F.col("id"))).select(
        "trip_id",
        "agency",
        "start_date",
        "net_cost",
        text("first").alias("first_year"),
        text("last").alias("last_year"),
        "versions",
        (F.col("last") == F.col("latest")).alias("is_current"),
    )
