"""Data-quality rules over the clean tables, all checked in one pass per table.

A row gets the names of all rules that it fails, so it can be set aside once with
every reason for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schema import LEGS, PAYMENTS, TICKETS, TRIP_ID, TRIPS, TableSpec

#: Rules of each table; a rule's expression is true for rows that fail it.
RULES: dict[str, dict[str, Column | str]] = {
    TRIPS.name: {
        "unique_id": "same_id > 1",
        "dates_present": "periodo_data_de_inicio IS NULL OR periodo_data_de_fim IS NULL",
        "date_order": "periodo_data_de_fim < periodo_data_de_inicio",
    },
    LEGS.name: {"date_order": "destino_data < origem_data", "known_trip": "same_id IS NULL"},
    PAYMENTS.name: {"amount_present": "valor IS NULL", "known_trip": "same_id IS NULL"},
    TICKETS.name: {"amount_present": "valor_da_passagem IS NULL", "known_trip": "same_id IS NULL"},
}
FAILED = "failed_rules"


def with_failed_rules(rows: DataFrame, clean_trips: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` of the clean table of ``spec`` with ``failed_rules``, an empty list if all hold.

    Ids compare as exact text; a row without an id belongs to no trip.  A rule on
    the order of two dates holds where one is missing.
    """
    # One row for each trip id, however many rows share it.
    ids = clean_trips.groupBy(TRIP_ID).agg(F.count(F.lit(1)).alias("same_id"))
    known = rows.join(ids, TRIP_ID, "left")
    failed = [F.when(F.expr(fails), F.lit(rule)) for rule, fails in RULES[spec.name].items()]
    return known.select(*rows.columns, F.array_compact(F.array(*failed)).alias(FAILED))


def rule_counts(spec: TableSpec) -> list[Column]:
    """Aggregates over :func:`with_failed_rules`: rows checked, and rows failing each rule."""
    return [F.count(F.lit(1)).alias("checked"), *(F.count_if(F.array_contains(FAILED, rule)).alias(rule) for rule in RULES[spec.name])]
