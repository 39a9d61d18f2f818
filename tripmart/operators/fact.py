"""The trip fact: every clean trip row with its net cost, calendar fields and
a summary of its legs.

Legs are summarised in one aggregate keyed on the trip id, which yields both
the first leg and the allowance total from a single scan and a single shuffle
of the legs.  The first leg is the ``min`` of a struct whose leading fields
encode the order (leg number as text, NULL numbers first) and whose trailing
fields break ties deterministically, so no window sort of all legs is needed
and the partial aggregate collapses each trip's legs before the shuffle.  The
summary has one row per trip id and is left-joined to the trips; AQE's skew
handling splits a trip id that carries many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.parsing import net_cost
from tripmart.schema import TRIP_ID

# Clean trip column → fact column.
TRIP_RENAMES = {
    TRIP_ID: "trip_id",
    "numero_da_proposta_pcdp": "proposal_number",
    "codigo_do_orgao_superior": "agency_code",
    "nome_do_orgao_superior": "agency",
    "cpf_viajante": "traveler_id",
    "nome": "traveler_name",
    "viagem_urgente": "is_urgent",
    "periodo_data_de_inicio": "start_date",
    "periodo_data_de_fim": "end_date",
    "valor_diarias": "per_diem_amount",
    "valor_passagens": "ticket_amount",
    "valor_devolucao": "refund_amount",
    "valor_outros_gastos": "other_amount",
}

FACT_COLUMNS = (
    "trip_id",
    "proposal_number",
    "agency_code",
    "agency",
    "traveler_id",
    "traveler_name",
    "is_urgent",
    "start_date",
    "end_date",
    "per_diem_amount",
    "ticket_amount",
    "refund_amount",
    "other_amount",
    "net_cost",
    "year",
    "month",
    "duration_days",
    "dest_city",
    "dest_state",
    "transport_mode",
    "total_allowance_days",
)


def first_leg_choice() -> Column:
    """Aggregate picking a trip's first leg as a struct.

    The leg whose ``sequencia_trecho`` sorts lowest as text wins (``'10'``
    before ``'2'``), NULL numbers first; ties go to the smallest (city,
    state, mode), NULLs first.  The leading ``has_seq`` field encodes the
    NULL order, so a plain ``min`` does the choosing.
    """
    seq = F.col("sequencia_trecho")
    return F.min(
        F.struct(
            seq.isNotNull().alias("has_seq"),
            seq.alias("leg_seq"),
            F.col("destino_cidade").alias("dest_city"),
            F.col("destino_uf").alias("dest_state"),
            F.col("meio_de_transporte").alias("transport_mode"),
        )
    )


def _by_trip(clean_legs: DataFrame):
    """Clean legs with a trip id, grouped by it (a NULL id matches no trip)."""
    return clean_legs.where(F.col(TRIP_ID).isNotNull()).groupBy(F.col(TRIP_ID).alias("trip_id"))


def leg_summary(clean_legs: DataFrame) -> DataFrame:
    """One row per non-NULL trip id: first leg's destination and mode, allowance total."""
    return (
        _by_trip(clean_legs)
        .agg(first_leg_choice().alias("first_leg"), F.sum("numero_diarias").alias("total_allowance_days"))
        .select(
            "trip_id",
            F.col("first_leg.dest_city").alias("dest_city"),
            F.col("first_leg.dest_state").alias("dest_state"),
            F.col("first_leg.transport_mode").alias("transport_mode"),
            "total_allowance_days",
        )
    )


def trip_measures(clean_trips: DataFrame) -> DataFrame:
    """Renamed trip columns plus net cost, year, month and duration."""
    renamed = [F.col(src).alias(dst) for src, dst in TRIP_RENAMES.items()]
    return clean_trips.select(*renamed).withColumns(
        {
            "net_cost": net_cost("per_diem_amount", "ticket_amount", "other_amount", "refund_amount"),
            "year": F.year("start_date"),
            "month": F.month("start_date"),
            "duration_days": F.datediff("end_date", "start_date"),
        }
    )


def build_trip_fact(clean_trips: DataFrame, clean_legs: DataFrame) -> DataFrame:
    """Trips left-joined to their leg summary: one fact row per clean trip row.

    Trips without legs keep NULL leg fields; legs without a trip vanish; a
    NULL trip id matches no leg.
    """
    trips = trip_measures(clean_trips)
    return trips.join(leg_summary(clean_legs), on="trip_id", how="left").select(*FACT_COLUMNS)


def first_legs(clean_legs: DataFrame) -> DataFrame:
    """Each trip's first leg: trip id, leg number, destination and mode."""
    return (
        _by_trip(clean_legs)
        .agg(first_leg_choice().alias("f"))
        .select("trip_id", "f.leg_seq", "f.dest_city", "f.dest_state", "f.transport_mode")
    )


def leg_allowances(clean_legs: DataFrame) -> DataFrame:
    """Allowance days summed over each trip's legs (NULL when all are NULL)."""
    return _by_trip(clean_legs).agg(F.sum("numero_diarias").alias("total_allowance_days"))
