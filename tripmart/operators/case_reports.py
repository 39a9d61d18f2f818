"""Reports that set a trip's own amounts against what was filed or paid about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.fact import TRIP_RENAMES
from tripmart.schema import TRIP_ID

#: Payment types of the export, and the trip's own amount that each should equal.
PAYMENT_TYPES = {
    "DIÁRIAS": ("per_diem", "valor_diarias"),
    "PASSAGEM": ("ticket", "valor_passagens"),
    "OUTROS GASTOS": ("other", "valor_outros_gastos"),
    "RESTITUIÇÃO": ("refund", "valor_devolucao"),
}
#: Amounts this far apart differ.
CENT_TOLERANCE = 0.005
UNREALIZED = "Não realizada"
#: White space of all kinds, no-break spaces included.
ANY_SPACE = r"(?U)\s+"


def _sum_where(condition: Column, amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))


def payment_types_per_trip(clean_payments: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Paid and recorded amount of each type per trip id, and the types where they differ.

    Recorded amounts are NULL unless the id has exactly one trip row.
    """
    kind = F.col("tipo_de_pagamento")
    named = F.coalesce(kind.isin(*PAYMENT_TYPES), F.lit(False))
    paid = clean_payments.groupBy(F.col(TRIP_ID).alias("trip_id")).agg(
        *(_sum_where(kind == text, F.col("valor")).alias(f"paid_{name}") for text, (name, _) in PAYMENT_TYPES.items()),
        _sum_where(~named, F.col("valor")).alias("paid_unmatched"),
    )
    recorded = clean_trips.groupBy(F.col(TRIP_ID).alias("trip_id")).agg(
        F.count(F.lit(1)).alias("trip_rows"), *(F.max(F.coalesce(c, F.lit(0.0))).alias(f"recorded_{name}") for name, c in PAYMENT_TYPES.values())
    )
    names = [name for name, _ in PAYMENT_TYPES.values()]
    single = F.col("trip_rows") == 1
    both = recorded.join(paid, "trip_id", "full").fillna(0)
    both = both.withColumns({f"recorded_{n}": F.when(single, F.col(f"recorded_{n}")) for n in names})
    differing = [F.when(F.abs(F.col(f"paid_{n}") - F.col(f"recorded_{n}")) >= CENT_TOLERANCE, F.lit(text)) for text, (n, _) in PAYMENT_TYPES.items()]
    pairs = [f"{side}_{n}" for n in names for side in ("paid", "recorded")]
    mismatched = F.when(single, F.array_compact(F.array(*differing))).alias("mismatched_types")
    return both.select("trip_id", "trip_rows", *pairs, "paid_unmatched", mismatched)


def unrealized_trip_spend(clean_trips: DataFrame) -> DataFrame:
    """What was spent on trips that never took place, and what came back, per agency and year."""
    unrealized = F.col("situacao").eqNullSafe(F.lit(UNREALIZED))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    totals = clean_trips.groupBy(F.col("nome_do_orgao_superior").alias("agency"), F.year("periodo_data_de_inicio").alias("year")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(unrealized).alias("unrealized_trips"),
        _sum_where(unrealized, zero("valor_diarias") + zero("valor_passagens") + zero("valor_outros_gastos")).alias("spent"),
        _sum_where(unrealized, zero("valor_devolucao")).alias("refunded"),
    )
    return totals.withColumn("lost", F.col("spent") - F.col("refunded"))


def spend_by_expense_type(fact: DataFrame) -> DataFrame:
    """Amount and trips per year and expense type; refunds lower the spend."""
    types = ("per_diem", "ticket", "other", "refund")
    amount = lambda name: F.coalesce(F.sum(f"{name}_amount"), F.lit(0.0))
    yearly = fact.groupBy("year").agg(
        *((F.lit(0.0) - amount(n) if n == "refund" else amount(n)).alias(n) for n in types),
        *(F.count_if(F.col(f"{n}_amount") != 0).alias(f"{n}_trips") for n in types),
    )
    rows = F.array(*(F.struct(F.lit(n).alias("expense_type"), F.col(n).alias("amount"), F.col(f"{n}_trips").alias("trips")) for n in types))
    return yearly.select("year", F.inline(rows))


def folded_name(name: Column | str) -> Column:
    """Upper case, white-space runs of any kind as one space, none at the ends."""
    return F.trim(F.regexp_replace(F.upper(name), ANY_SPACE, " "))


def spend_by_folded_agency(fact: DataFrame) -> DataFrame:
    """The agency metrics with spellings merged that differ only in case or white space."""
    folded = fact.withColumn("spelling", F.col("agency")).withColumn("agency", folded_name("agency"))
    totals = folded.groupBy("agency").agg(
        F.count_distinct("spelling").alias("spellings"),
        F.sum("net_cost").alias("total_spend"),
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration_days").alias("avg_duration_days"),
        F.count_distinct("traveler_id").alias("travelers"),
    )
    return totals.select(
        "agency",
        "spellings",
        "total_spend",
        "trips",
        (F.col("total_spend") / F.col("trips")).alias("avg_spend"),
        "avg_duration_days",
        "travelers",
        F.try_divide("total_spend", "travelers").alias("spend_per_traveler"),
    )


#: Fields of each list of a dossier: clean column and name, in the order that the list is sorted by.
DOSSIER = {
    "trips": {
        c: TRIP_RENAMES[c]
        for c in (
            "periodo_data_de_inicio",
            "periodo_data_de_fim",
            "nome_do_orgao_superior",
            "nome",
            "valor_diarias",
            "valor_passagens",
            "valor_devolucao",
            "valor_outros_gastos",
        )
    },
    "legs": {
        "origem_data": "depart_date",
        "sequencia_trecho": "leg_number",
        "origem_cidade": "origin_city",
        "destino_cidade": "dest_city",
        "meio_de_transporte": "transport_mode",
    },
    "tickets": {"data_da_emissao_compra": "issue_date", "valor_da_passagem": "fare", "taxa_de_servico": "service_fee"},
    "payments": {"tipo_de_pagamento": "payment_type", "valor": "amount"},
}


def trip_dossier(clean_trips: DataFrame, clean_legs: DataFrame, clean_tickets: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Everything filed about each trip id as one row with four sorted lists.

    All tables go through one shuffle on the trip id, each row as an entry of its own
    list, so that nothing is multiplied by a join.
    """
    tables = dict(zip(DOSSIER, (clean_trips, clean_legs, clean_tickets, clean_payments), strict=True))
    entries = None
    for name, fields in DOSSIER.items():
        entry = F.struct(*(F.col(c).alias(field) for c, field in fields.items()))
        rows = tables[name].select(F.col(TRIP_ID).alias("trip_id"), entry.alias(name))
        entries = rows if entries is None else entries.unionByName(rows, allowMissingColumns=True)
    return entries.groupBy("trip_id").agg(*(F.sort_array(F.collect_list(name)).alias(name) for name in DOSSIER))
