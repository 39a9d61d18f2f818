"""Checks on the raw files' header lines before they are loaded.

Input is a table of header cells: (file_kind, file_year, column_position,
header_text), one row per column of each yearly file.  Both checks group by
file, and a file's header is a few dozen cells, so every group is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.headers import normalized_name


def normalize_headers(headers: DataFrame) -> DataFrame:
    """Each header cell with its normalised column name and a validity flag.

    A name is invalid when it is empty or when another cell of the same file
    normalises to the same name.
    """
    named = headers.withColumn("column_name", normalized_name("header_text"))
    same_name = Window.partitionBy("file_kind", "file_year", "column_name")
    return named.select(
        "file_kind",
        "file_year",
        "column_position",
        "header_text",
        "column_name",
        ((F.col("column_name") != F.lit("")) & (F.count(F.lit(1)).over(same_name) == 1)).alias("is_valid"),
    )


def file_columns(headers: DataFrame) -> DataFrame:
    """One row per file: its normalised column names in header order."""
    named = headers.withColumn("column_name", normalized_name("header_text"))
    ordered = F.array_sort(F.collect_list(F.struct("column_position", "column_name")))
    return named.groupBy("file_kind", "file_year").agg(
        F.transform(ordered, lambda s: s["column_name"]).alias("columns")
    )


def header_drift_check(headers: DataFrame) -> DataFrame:
    """Files whose normalised column list differs from their kind's usual list.

    The usual list of a kind is the one shared by the most files; a tie goes
    to the list of the latest year.  For each differing file: usual names it
    lacks (in the usual order), its names the usual list lacks (file order),
    and whether the names both share appear in another relative order.
    """
    files = file_columns(headers)
    usual = (
        files.groupBy("file_kind", "columns")
        .agg(F.count(F.lit(1)).alias("files"), F.max("file_year").alias("latest"))
        .groupBy("file_kind")
        .agg(F.max_by("columns", F.struct("files", "latest")).alias("usual"))
    )
    cols, ref = F.col("columns"), F.col("usual")
    return (
        files.join(usual, on="file_kind", how="inner")
        .where(cols != ref)
        .select(
            "file_kind",
            "file_year",
            F.filter(ref, lambda x: ~F.array_contains(cols, x)).alias("missing_columns"),
            F.filter(cols, lambda x: ~F.array_contains(ref, x)).alias("extra_columns"),
            (
                F.filter(cols, lambda x: F.array_contains(ref, x))
                != F.filter(ref, lambda x: F.array_contains(cols, x))
            ).alias("reordered"),
        )
    )
