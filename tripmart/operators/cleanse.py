"""Clean layer: type the raw text columns and drop repeated records.

A record is repeated when every column except the lineage columns is equal
after typing, NULLs equal.  Typing first means ``1.234,50`` and ``1234,5`` are
one value, as are two unreadable amounts.  The raw tables are the input; the
clean tables keep the raw column names and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.parsing import parse_amount, parse_date, parse_flag, parse_time
from tripmart.schema import LINEAGE, TableSpec


def typed_columns(spec: TableSpec, df: DataFrame) -> dict[str, Column]:
    """Typed expression of every typed column the frame carries."""
    out: dict[str, Column] = {}
    for c in spec.dates:
        out[c] = parse_date(c)
    for c in spec.amounts:
        out[c] = parse_amount(c)
    for c in spec.flags:
        out[c] = parse_flag(c)
    for c in spec.times:
        out[c] = parse_time(c)
    return {c: e for c, e in out.items() if c in df.columns}


def type_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace the spec's typed columns in place; every other column stays text."""
    return df.withColumns(typed_columns(spec, df))


def business_columns(df: DataFrame) -> list[str]:
    """Every column outside the lineage columns."""
    return [c for c in df.columns if c not in LINEAGE]


def _lineage_number(columns: list[str]) -> Column:
    """A fixed-width number for one combination of lineage values."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def drop_repeats(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Keep one row per distinct combination of the business columns.

    Planned as a two-phase hash aggregate on all business columns: repeats inside a
    map partition collapse before the shuffle, so even a record copied millions of
    times costs one shuffled row per partition.  A row's lineage goes along as a
    number, since text there would make Spark sort all rows; the numbers are turned
    back through the few distinct lineages (one per file and load) of ``source``,
    which is ``df`` if not given.  Which copy's lineage survives is not specified.
    """
    lineage = [c for c in df.columns if c in LINEAGE]
    if not lineage:
        return df.distinct()
    number = _lineage_number(lineage).alias("lineage")
    kept = df.groupBy(*business_columns(df)).agg(F.min(number).alias("lineage"))
    known = (df if source is None else source).select(*lineage).distinct().select(*lineage, number)
    return kept.join(known, "lineage").select(*df.columns)


def clean_table(raw: DataFrame, spec: TableSpec, source: DataFrame | None = None) -> DataFrame:
    """Typed, deduplicated table in the raw column order.

    ``source`` holds the same rows as ``raw``, for the case that reading those twice
    would count them twice.
    """
    return drop_repeats(type_table(raw, spec), source)
