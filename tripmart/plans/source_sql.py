"""DuckDB SQL stating what the source jobs return, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names (``viagem``, ``trecho``, ``pagamento``, ``passagem``).
The clean tables and the trip fact are written once as common table
expressions and shared by every constant; the typing rules are spelled out
again in SQL so the tests compare two independent statements of them.
"""

from __future__ import annotations

from tripmart.schema import LEGS, PAYMENTS, TICKETS, TRIPS, TableSpec


def _amount(c: str) -> str:
    t = f"translate(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ',.', '.')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"


def _flag(c: str) -> str:
    u = f"upper(trim({c}))"
    return f"CASE WHEN {u} = 'SIM' THEN true WHEN {u} IN ('NAO', 'NÃO') THEN false END"


def _time(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '([01]\\d|2[0-3]):[0-5]\\d') THEN "
        f"make_timestamp(1970, 1, 1, CAST(substr({c}, 1, 2) AS INT), CAST(substr({c}, 4, 2) AS INT), 0) END"
    )


def typed_select(spec: TableSpec) -> str:
    """Select list typing the spec's columns in raw column order."""
    out = []
    for c in spec.columns:
        if c in spec.amounts:
            out.append(f"{_amount(c)} AS {c}")
        elif c in spec.dates:
            out.append(f"{_date(c)} AS {c}")
        elif c in spec.flags:
            out.append(f"{_flag(c)} AS {c}")
        elif c in spec.times:
            out.append(f"{_time(c)} AS {c}")
        else:
            out.append(c)
    return ",\n    ".join(out)


def typed_cte(spec: TableSpec, alias: str) -> str:
    """Every raw row typed, repeats kept, lineage ``source_path`` and ``source_year`` kept."""
    return (
        f"{alias} AS (\n  SELECT\n    {typed_select(spec)},\n    source_path,\n"
        f"    regexp_extract(source_path, '/(\\d{{4}})_[^/]+$', 1) AS source_year\n  FROM {spec.name})"
    )


def clean_cte(spec: TableSpec, alias: str) -> str:
    """Typed rows, repeats (equal outside lineage) kept once, lineage dropped."""
    return f"{alias} AS (\n  SELECT DISTINCT\n    {typed_select(spec)}\n  FROM {spec.name})"


CLEAN_CTES = ",\n".join(
    [
        clean_cte(TRIPS, "clean_trips"),
        clean_cte(LEGS, "clean_legs"),
        clean_cte(PAYMENTS, "clean_payments"),
        clean_cte(TICKETS, "clean_tickets"),
    ]
)

FACT_CTES = (
    CLEAN_CTES
    + """,
first_legs AS (
  SELECT identificador_do_processo_de_viagem AS trip_id, destino_cidade, destino_uf, meio_de_transporte,
         row_number() OVER (
           PARTITION BY identificador_do_processo_de_viagem
           ORDER BY sequencia_trecho IS NOT NULL, sequencia_trecho,
                    destino_cidade NULLS FIRST, destino_uf NULLS FIRST, meio_de_transporte NULLS FIRST) AS rn
  FROM clean_legs WHERE identificador_do_processo_de_viagem IS NOT NULL),
leg_totals AS (
  SELECT identificador_do_processo_de_viagem AS trip_id, sum(numero_diarias) AS total_allowance_days
  FROM clean_legs WHERE identificador_do_processo_de_viagem IS NOT NULL GROUP BY 1),
leg_summary AS (
  SELECT f.trip_id, f.destino_cidade AS dest_city, f.destino_uf AS dest_state,
         f.meio_de_transporte AS transport_mode, t.total_allowance_days
  FROM first_legs f JOIN leg_totals t ON f.trip_id = t.trip_id WHERE f.rn = 1),
fact AS (
  SELECT t.identificador_do_processo_de_viagem AS trip_id,
         t.numero_da_proposta_pcdp AS proposal_number,
         t.codigo_do_orgao_superior AS agency_code,
         t.nome_do_orgao_superior AS agency,
         t.cpf_viajante AS traveler_id,
         t.nome AS traveler_name,
         t.viagem_urgente AS is_urgent,
         t.periodo_data_de_inicio AS start_date,
         t.periodo_data_de_fim AS end_date,
         t.valor_diarias AS per_diem_amount,
         t.valor_passagens AS ticket_amount,
         t.valor_devolucao AS refund_amount,
         t.valor_outros_gastos AS other_amount,
         coalesce(t.valor_diarias, 0) + coalesce(t.valor_passagens, 0)
           + coalesce(t.valor_outros_gastos, 0) - coalesce(t.valor_devolucao, 0) AS net_cost,
         CAST(year(t.periodo_data_de_inicio) AS INT) AS year,
         CAST(month(t.periodo_data_de_inicio) AS INT) AS month,
         CAST(datediff('day', t.periodo_data_de_inicio, t.periodo_data_de_fim) AS INT) AS duration_days,
         s.dest_city, s.dest_state, s.transport_mode, s.total_allowance_days
  FROM clean_trips t LEFT JOIN leg_summary s ON t.identificador_do_processo_de_viagem = s.trip_id)
"""
)


def with_fact(body: str, ctes: str = "") -> str:
    """``body`` over the fact CTEs plus any further ``ctes``."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {FACT_CTES}{extra}\n{body}"


def with_clean(body: str, ctes: str = "") -> str:
    """``body`` over the clean-table CTEs plus any further ``ctes``."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {CLEAN_CTES}{extra}\n{body}"


TRIP_FACT_SQL = with_fact("SELECT * FROM fact")

SPEND_BY_AGENCY_YEAR_SQL = with_fact(
    "SELECT agency, year, sum(net_cost) AS total_spend, CAST(count(*) AS BIGINT) AS trips FROM fact GROUP BY agency, year"
)

YEARLY_TREND_SQL = with_fact(
    """SELECT year, sum(net_cost) AS total_spend, CAST(count(*) AS BIGINT) AS trips,
       sum(net_cost) / count(*) AS avg_spend
FROM fact GROUP BY year ORDER BY year NULLS FIRST"""
)

AGENCY_RANKING_SQL = with_fact(
    """SELECT agency, sum(net_cost) AS total_spend, CAST(count(*) AS BIGINT) AS trips
FROM fact GROUP BY agency ORDER BY total_spend DESC, agency NULLS LAST"""
)

AVG_COST_WITH_TOTAL_SQL = with_fact(
    """SELECT agency, avg_spend FROM (
  SELECT agency, avg(net_cost) AS avg_spend FROM fact GROUP BY agency
  UNION ALL
  SELECT 'TODOS OS ÓRGÃOS', avg(net_cost) FROM fact)
ORDER BY avg_spend DESC NULLS LAST, agency NULLS LAST"""
)

TOP_TRAVELERS_SQL = with_fact(
    """SELECT traveler_id, traveler_name, sum(net_cost) AS total_spend, CAST(count(*) AS BIGINT) AS trips
FROM fact GROUP BY traveler_id, traveler_name
ORDER BY total_spend DESC, traveler_id NULLS LAST, traveler_name NULLS LAST LIMIT 100"""
)

URGENT_VS_REGULAR_SQL = with_fact(
    "SELECT is_urgent, avg(net_cost) AS avg_spend, CAST(count(*) AS BIGINT) AS trips FROM fact GROUP BY is_urgent"
)

MONTHLY_SEASONALITY_SQL = with_fact(
    """SELECT month, sum(net_cost) AS total_spend, CAST(count(*) AS BIGINT) AS trips
FROM fact GROUP BY month ORDER BY month NULLS FIRST"""
)

SPEND_BY_TRANSPORT_SQL = with_fact(
    """SELECT transport_mode, sum(net_cost) AS total_spend, CAST(count(*) AS BIGINT) AS trips,
       avg(net_cost) AS avg_spend
FROM fact GROUP BY transport_mode ORDER BY total_spend DESC, transport_mode NULLS LAST"""
)

AVG_DURATION_BY_AGENCY_SQL = with_fact(
    """SELECT agency, avg(duration_days) AS avg_duration_days, CAST(count(*) AS BIGINT) AS trips
FROM fact GROUP BY agency ORDER BY avg_duration_days DESC NULLS LAST, agency NULLS LAST"""
)

TOP_DESTINATIONS_SQL = with_fact(
    """SELECT dest_city, dest_state, CAST(count(*) AS BIGINT) AS trips, sum(net_cost) AS total_spend
FROM fact GROUP BY dest_city, dest_state
ORDER BY trips DESC, dest_city NULLS LAST, dest_state NULLS LAST LIMIT 100"""
)

SPEND_PER_TRAVELER_SQL = with_fact(
    """SELECT agency, sum(net_cost) AS total_spend, CAST(count(DISTINCT traveler_id) AS BIGINT) AS travelers,
       CASE WHEN count(DISTINCT traveler_id) > 0 THEN sum(net_cost) / count(DISTINCT traveler_id) END AS spend_per_traveler
FROM fact GROUP BY agency ORDER BY spend_per_traveler DESC NULLS LAST, agency NULLS LAST"""
)

SPEND_OUTLIERS_SQL = with_fact(
    """SELECT f.trip_id, f.agency, f.traveler_name, f.year, f.net_cost, (f.net_cost - s.mean) / s.sd AS z_score
FROM fact f JOIN stats s ON f.agency = s.agency
WHERE abs((f.net_cost - s.mean) / s.sd) > 3
ORDER BY z_score DESC, trip_id NULLS LAST""",
    """stats AS (
  SELECT agency, avg(net_cost) AS mean, stddev_samp(net_cost) AS sd
  FROM fact WHERE agency IS NOT NULL GROUP BY agency
  HAVING min(net_cost) < max(net_cost) AND stddev_samp(net_cost) IS NOT NULL)""",
)

# -- reports over the metrics -------------------------------------------------------

OVERVIEW_KPIS_SQL = with_fact(
    """SELECT coalesce(sum(total_spend), 0) AS total_spend,
       CAST(coalesce(sum(trips), 0) AS BIGINT) AS total_trips,
       CASE WHEN coalesce(sum(trips), 0) > 0 THEN sum(total_spend) / sum(trips) ELSE 0 END AS avg_cost
FROM yearly""",
    "yearly AS (SELECT year, sum(net_cost) AS total_spend, count(*) AS trips FROM fact GROUP BY year)",
)

TOP_AGENCIES_BY_SPEND_SQL = AGENCY_RANKING_SQL + " LIMIT 20"
TOP_AGENCIES_PER_TRAVELER_SQL = SPEND_PER_TRAVELER_SQL + " LIMIT 20"
TOP_AGENCIES_BY_DURATION_SQL = AVG_DURATION_BY_AGENCY_SQL + " LIMIT 20"

URGENCY_REPORT_SQL = with_fact(
    """SELECT CASE WHEN is_urgent THEN 'Urgent' WHEN NOT is_urgent THEN 'Regular' END AS label,
       avg(net_cost) AS avg_spend, CAST(count(*) AS BIGINT) AS trips
FROM fact GROUP BY is_urgent"""
)

TRANSPORT_SHARE_SQL = with_fact(
    """SELECT transport_mode, trips, trips / sum(trips) OVER () AS share FROM (
  SELECT transport_mode, CAST(count(*) AS BIGINT) AS trips FROM fact GROUP BY transport_mode)
ORDER BY trips DESC, transport_mode NULLS LAST"""
)

SEASONALITY_REPORT_SQL = with_fact(
    """SELECT month,
       ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month] AS month_label,
       sum(net_cost) AS total_spend, CAST(count(*) AS BIGINT) AS trips
FROM fact GROUP BY month ORDER BY month NULLS FIRST"""
)

TRAVELER_LEADERBOARD_SQL = f"""SELECT traveler_name AS traveler, total_spend, trips FROM ({TOP_TRAVELERS_SQL})
ORDER BY total_spend DESC, traveler NULLS LAST"""

DESTINATION_LEADERBOARD_SQL = f"""SELECT dest_city AS city, dest_state AS state, trips, total_spend FROM ({TOP_DESTINATIONS_SQL})
ORDER BY trips DESC, city NULLS LAST, state NULLS LAST"""

OUTLIER_REPORT_SQL = f"""SELECT trip_id, agency, traveler_name AS traveler, year, net_cost AS cost, z_score
FROM ({SPEND_OUTLIERS_SQL}) ORDER BY z_score DESC, trip_id NULLS LAST LIMIT 200"""

CATALOG_SCAN_SQL = AGENCY_RANKING_SQL

# -- analyses ---------------------------------------------------------------------------

PAYMENT_RECONCILIATION_SQL = with_fact(
    """SELECT coalesce(p.trip_id, r.trip_id) AS trip_id,
       CAST(coalesce(r.fact_rows, 0) AS BIGINT) AS fact_rows,
       coalesce(p.paid_total, 0) AS paid_total,
       r.recorded_cost,
       coalesce(p.paid_total, 0) - r.recorded_cost AS difference,
       abs(coalesce(p.paid_total, 0) - r.recorded_cost) < 0.005 AS matches
FROM paid p FULL OUTER JOIN recorded r ON p.trip_id = r.trip_id""",
    """paid AS (
  SELECT identificador_do_processo_de_viagem AS trip_id,
         coalesce(sum(CASE WHEN tipo_de_pagamento = 'RESTITUIÇÃO' THEN -valor ELSE valor END), 0) AS paid_total
  FROM clean_payments WHERE identificador_do_processo_de_viagem IS NOT NULL GROUP BY 1),
recorded AS (
  SELECT trip_id, count(*) AS fact_rows, CASE WHEN count(*) = 1 THEN max(net_cost) END AS recorded_cost
  FROM fact WHERE trip_id IS NOT NULL GROUP BY 1)""",
)

SPEND_BY_PAYMENT_TYPE_SQL = with_clean(
    """SELECT nome_do_orgao_pagador AS payer_agency, tipo_de_pagamento AS payment_type,
       CAST(count(*) AS BIGINT) AS payments, sum(valor) AS total_amount,
       CAST(count(*) FILTER (WHERE valor IS NULL) AS BIGINT) AS null_amounts
FROM clean_payments GROUP BY 1, 2"""
)

TICKET_FEE_SUMMARY_SQL = with_clean(
    """SELECT CAST(year(data_da_emissao_compra) AS INT) AS issue_year, meio_de_transporte AS transport_mode,
       CAST(count(*) AS BIGINT) AS tickets, sum(valor_da_passagem) AS total_fare, sum(taxa_de_servico) AS total_fee,
       CASE WHEN sum(valor_da_passagem) <> 0 THEN sum(taxa_de_servico) / sum(valor_da_passagem) END AS fee_share
FROM clean_tickets GROUP BY 1, 2"""
)

TICKET_LEAD_TIME_SQL = with_fact(
    """SELECT s.agency, CAST(count(*) AS BIGINT) AS tickets,
       avg(datediff('day', t.data_da_emissao_compra, s.start_date)) AS avg_lead_days,
       CAST(count(*) FILTER (WHERE datediff('day', t.data_da_emissao_compra, s.start_date) < 0) AS BIGINT) AS issued_after_start,
       CAST(count(*) FILTER (WHERE datediff('day', t.data_da_emissao_compra, s.start_date) = 0) AS BIGINT) AS same_day
FROM clean_tickets t JOIN single s ON t.identificador_do_processo_de_viagem = s.trip_id
WHERE t.data_da_emissao_compra IS NOT NULL AND s.start_date IS NOT NULL
GROUP BY s.agency""",
    """single AS (
  SELECT trip_id, max(agency) AS agency, max(start_date) AS start_date
  FROM fact WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) = 1)""",
)

TRIPS_WITHOUT_LEGS_SQL = with_fact(
    """SELECT trip_id, agency, year, net_cost FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM clean_legs l WHERE l.identificador_do_processo_de_viagem = f.trip_id)"""
)

SPEND_BY_AGENCY_MONTH_SQL = with_fact(
    """SELECT agency, year, month, sum(net_cost) AS total_spend, CAST(count(*) AS BIGINT) AS trips
FROM fact GROUP BY agency, year, month"""
)

AGENCY_YEAR_OVER_YEAR_SQL = with_fact(
    """SELECT a.agency, a.year, a.total_spend, p.total_spend AS prev_spend,
       CASE WHEN p.total_spend <> 0 THEN a.total_spend / p.total_spend - 1 END AS growth
FROM agency_years a LEFT JOIN agency_years p
  ON a.agency IS NOT DISTINCT FROM p.agency AND p.year = a.year - 1""",
    "agency_years AS (SELECT agency, year, sum(net_cost) AS total_spend FROM fact WHERE year IS NOT NULL GROUP BY 1, 2)",
)

CUMULATIVE_AGENCY_SPEND_SQL = with_fact(
    """SELECT agency, year, total_spend,
       sum(total_spend) OVER (PARTITION BY agency ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_spend
FROM agency_years""",
    "agency_years AS (SELECT agency, year, sum(net_cost) AS total_spend FROM fact WHERE year IS NOT NULL GROUP BY 1, 2)",
)

TOP_TRAVELERS_PER_AGENCY_SQL = with_fact(
    """SELECT * FROM (
  SELECT agency, traveler_id, traveler_name, spend, trips,
         CAST(rank() OVER (PARTITION BY agency ORDER BY spend DESC) AS INT) AS rank
  FROM per_traveler) WHERE rank <= 10""",
    """per_traveler AS (
  SELECT agency, traveler_id, traveler_name, sum(net_cost) AS spend, CAST(count(*) AS BIGINT) AS trips
  FROM fact GROUP BY 1, 2, 3)""",
)

DESTINATION_STATE_VISITS_SQL = with_clean(
    """SELECT destino_pais AS dest_country, destino_uf AS dest_state, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(DISTINCT identificador_do_processo_de_viagem) AS BIGINT) AS trips,
       sum(numero_diarias) AS allowance_days
FROM clean_legs GROUP BY 1, 2"""
)

ROUTE_PAIRS_SQL = with_clean(
    """SELECT origem_cidade AS origin_city, origem_uf AS origin_state, destino_cidade AS dest_city,
       destino_uf AS dest_state, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(DISTINCT identificador_do_processo_de_viagem) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE meio_de_transporte = 'Aéreo') AS BIGINT) AS air_legs
FROM clean_legs GROUP BY 1, 2, 3, 4"""
)

LEGS_PER_TRIP_PROFILE_SQL = with_fact(
    """SELECT CAST(coalesce(c.legs, 0) AS BIGINT) AS legs, CAST(count(*) AS BIGINT) AS trips, avg(f.net_cost) AS avg_cost
FROM fact f LEFT JOIN leg_counts c ON f.trip_id = c.trip_id GROUP BY 1""",
    """leg_counts AS (
  SELECT identificador_do_processo_de_viagem AS trip_id, count(*) AS legs
  FROM clean_legs WHERE identificador_do_processo_de_viagem IS NOT NULL GROUP BY 1)""",
)

URGENT_SHARE_BY_AGENCY_YEAR_SQL = with_fact(
    """SELECT agency, year, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE is_urgent) AS BIGINT) AS urgent_trips,
       CAST(count(*) FILTER (WHERE is_urgent IS NULL) AS BIGINT) AS unknown,
       count(*) FILTER (WHERE is_urgent) / count(*) AS urgent_share
FROM fact GROUP BY agency, year"""
)

SPEND_ROLLUP_SQL = with_fact(
    """SELECT 'agency_year' AS level, agency, year, total_spend, CAST(trips AS BIGINT) AS trips FROM base
UNION ALL
SELECT 'agency', agency, NULL, sum(total_spend), CAST(sum(trips) AS BIGINT) FROM base GROUP BY agency
UNION ALL
SELECT 'total', NULL, NULL, sum(total_spend), CAST(coalesce(sum(trips), 0) AS BIGINT) FROM base""",
    "base AS (SELECT agency, year, sum(net_cost) AS total_spend, count(*) AS trips FROM fact GROUP BY 1, 2)",
)

_MONTH_SUMS = ",\n       ".join(f"sum(net_cost) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13))
_MONTH_TOTAL = " + ".join(f"coalesce(m{m:02d}, 0)" for m in range(1, 13))
AGENCY_MONTH_PIVOT_SQL = with_fact(
    f"""SELECT *, {_MONTH_TOTAL} AS total FROM (
  SELECT agency,
       {_MONTH_SUMS}
  FROM fact WHERE month IS NOT NULL GROUP BY agency)"""
)

OVERLAPPING_TRIPS_SQL = with_fact(
    """SELECT a.traveler_id, a.trip_id AS trip_a, b.trip_id AS trip_b,
       max(CAST(datediff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS INT)) AS overlap_days
FROM ranges a JOIN ranges b
  ON a.traveler_id = b.traveler_id AND a.trip_id < b.trip_id AND a.s <= b.e AND b.s <= a.e
GROUP BY 1, 2, 3""",
    """ranges AS (
  SELECT DISTINCT traveler_id, trip_id, start_date AS s, end_date AS e FROM fact
  WHERE traveler_id IS NOT NULL AND trip_id IS NOT NULL AND start_date IS NOT NULL
    AND end_date IS NOT NULL AND start_date <= end_date)""",
)


def _invalid_counts(spec: TableSpec) -> str:
    typed = {c.split(" AS ")[-1].strip(): c for c in typed_select(spec).split(",\n    ")}
    parts = []
    for c in spec.typed:
        expr = typed[c].rsplit(" AS ", 1)[0]
        present = f"coalesce(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> '', false)"
        parts.append(
            f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name,\n"
            f"       CAST(count(*) FILTER (WHERE {present}) AS BIGINT) AS present,\n"
            f"       CAST(count(*) FILTER (WHERE {present} AND ({expr}) IS NULL) AS BIGINT) AS invalid\n"
            f"FROM {spec.name}"
        )
    return "\nUNION ALL\n".join(parts)


INVALID_VALUE_REPORT_SQL = (
    "SELECT table_name, column_name, present, invalid,\n"
    "       CASE WHEN present > 0 THEN invalid / present END AS invalid_share FROM (\n"
    + "\nUNION ALL\n".join(_invalid_counts(s) for s in (TRIPS, LEGS, PAYMENTS, TICKETS))
    + ")"
)

_VERSION_COLUMNS = [c for c in TRIPS.columns if c != "identificador_do_processo_de_viagem"]
_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in _VERSION_COLUMNS
)
CONFLICTING_TRIP_VERSIONS_SQL = with_clean(
    f"""SELECT v.trip_id, v.versions, v.changed_columns, y.first_year, y.last_year FROM (
  SELECT identificador_do_processo_de_viagem AS trip_id, CAST(count(*) AS BIGINT) AS versions,
         list_sort(list_filter([{_CHANGED}], lambda x: x IS NOT NULL)) AS changed_columns
  FROM clean_trips GROUP BY 1 HAVING count(*) >= 2) v
LEFT JOIN raw_years y ON v.trip_id = y.trip_id""",
    """raw_years AS (
  SELECT identificador_do_processo_de_viagem AS trip_id,
         min(regexp_extract(source_path, '/(\\d{4})_[^/]+$', 1)) AS first_year,
         max(regexp_extract(source_path, '/(\\d{4})_[^/]+$', 1)) AS last_year
  FROM viagem GROUP BY 1)""",
)

DUPLICATE_PAYMENT_REPORT_SQL = with_clean(
    f"""SELECT r.payment_type, r.n AS raw_rows, coalesce(c.n, 0) AS clean_rows, r.n - coalesce(c.n, 0) AS removed,
       r.amount - coalesce(c.amount, 0) AS removed_amount
FROM raw_types r LEFT JOIN clean_types c ON r.payment_type IS NOT DISTINCT FROM c.payment_type""",
    f"""raw_types AS (
  SELECT tipo_de_pagamento AS payment_type, CAST(count(*) AS BIGINT) AS n, coalesce(sum({_amount('valor')}), 0) AS amount
  FROM pagamento GROUP BY 1),
clean_types AS (
  SELECT tipo_de_pagamento AS payment_type, CAST(count(*) AS BIGINT) AS n, coalesce(sum(valor), 0) AS amount
  FROM clean_payments GROUP BY 1)""",
)

LATE_FILED_TRIPS_SQL = (
    f"WITH {typed_cte(TRIPS, 'typed_trips')}\n"
    """SELECT source_year, CAST(year(periodo_data_de_inicio) AS INT) AS start_year, CAST(count(*) AS BIGINT) AS trips,
       sum(coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0) + coalesce(valor_outros_gastos, 0)
           - coalesce(valor_devolucao, 0)) AS total_spend
FROM typed_trips
WHERE periodo_data_de_inicio IS NOT NULL AND year(periodo_data_de_inicio) <> TRY_CAST(source_year AS INT)
GROUP BY 1, 2"""
)

ORPHAN_LEGS_SQL = with_clean(
    """SELECT identificador_do_processo_de_viagem AS trip_id, CAST(count(*) AS BIGINT) AS legs,
       min(origem_data) AS first_depart, CAST(count(DISTINCT destino_cidade) AS BIGINT) AS destinations
FROM clean_legs l
WHERE NOT EXISTS (SELECT 1 FROM clean_trips t
                  WHERE t.identificador_do_processo_de_viagem = l.identificador_do_processo_de_viagem)
GROUP BY 1"""
)

# -- header checks ---------------------------------------------------------------------
# DuckDB has no NFKD; removing accents and then every non-ASCII character states
# the rule for the accented Latin letters the headers use.

_HEADER_NAME = (
    "lower(trim(regexp_replace(regexp_replace(strip_accents(header_text), '[^\\x00-\\x7F]', '', 'g'), "
    "'[^0-9A-Za-z]+', '_', 'g'), '_'))"
)

NORMALIZE_HEADERS_SQL = f"""SELECT file_kind, file_year, column_position, header_text, column_name,
       column_name <> '' AND count(*) OVER (PARTITION BY file_kind, file_year, column_name) = 1 AS is_valid
FROM (SELECT *, {_HEADER_NAME} AS column_name FROM file_headers)"""

HEADER_DRIFT_CHECK_SQL = f"""WITH files AS (
  SELECT file_kind, file_year, list({_HEADER_NAME} ORDER BY column_position) AS cols
  FROM file_headers GROUP BY 1, 2),
ranked AS (
  SELECT file_kind, cols, count(*) AS n, max(file_year) AS latest FROM files GROUP BY 1, 2),
usual AS (
  SELECT file_kind, arg_max(cols, n * 10000 + latest) AS ref FROM ranked GROUP BY 1)
SELECT f.file_kind, f.file_year,
       list_filter(r.ref, lambda x: NOT list_contains(f.cols, x)) AS missing_columns,
       list_filter(f.cols, lambda x: NOT list_contains(r.ref, x)) AS extra_columns,
       list_filter(f.cols, lambda x: list_contains(r.ref, x))
         <> list_filter(r.ref, lambda x: list_contains(f.cols, x)) AS reordered
FROM files f JOIN usual r ON f.file_kind = r.file_kind
WHERE f.cols <> r.ref"""

AGENCY_NAME_VARIANTS_SQL = with_fact(
    """SELECT s.agency_key, s.agency AS spelling, s.trips, s.total_spend, k.spellings
FROM spellings s JOIN (
  SELECT agency_key, CAST(count(*) AS BIGINT) AS spellings FROM spellings GROUP BY 1 HAVING count(*) >= 2) k
  ON s.agency_key = k.agency_key""",
    """spellings AS (
  SELECT agency, CAST(count(*) AS BIGINT) AS trips, sum(net_cost) AS total_spend,
         upper(trim(regexp_replace(agency, '\\s+', ' ', 'g'))) AS agency_key
  FROM fact WHERE agency IS NOT NULL GROUP BY agency)""",
)

SHARED_TRAVELER_IDS_SQL = with_fact(
    """SELECT p.traveler_id, p.traveler_name, p.trips, i.names
FROM pairs p JOIN (
  SELECT traveler_id, CAST(count(*) AS BIGINT) AS names FROM pairs GROUP BY 1 HAVING count(*) >= 2) i
  ON p.traveler_id = i.traveler_id""",
    """pairs AS (
  SELECT traveler_id, traveler_name, CAST(count(*) AS BIGINT) AS trips
  FROM fact WHERE traveler_id IS NOT NULL GROUP BY 1, 2)""",
)

# -- building blocks ------------------------------------------------------------------------


def _typing_dictionary_sql(kind: str) -> str:
    parsers = {"dates": _date, "times": _time, "amounts": _amount, "flags": _flag}
    parts = []
    for spec in (TRIPS, LEGS, PAYMENTS, TICKETS):
        for c in getattr(spec, kind):
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, {c} AS raw_value, "
                f"{parsers[kind](c)} AS typed_value FROM {spec.name}"
            )
    union = "\nUNION ALL\n".join(parts)
    return (
        "SELECT table_name, column_name, raw_value, typed_value, CAST(count(*) AS BIGINT) AS rows FROM (\n"
        f"{union}) GROUP BY ALL"
    )


TYPE_DATES_SQL = _typing_dictionary_sql("dates")
TYPE_TIMES_SQL = _typing_dictionary_sql("times")
TYPE_AMOUNTS_SQL = _typing_dictionary_sql("amounts")
TYPE_FLAGS_SQL = _typing_dictionary_sql("flags")

NET_TRIP_COST_SQL = with_fact(
    "SELECT trip_id, per_diem_amount, ticket_amount, other_amount, refund_amount, net_cost FROM fact"
)

TRIP_CALENDAR_SQL = with_fact("SELECT trip_id, start_date, end_date, year, month, duration_days FROM fact")

FIRST_LEG_SQL = with_clean(
    """SELECT trip_id, leg_seq, dest_city, dest_state, transport_mode FROM (
  SELECT identificador_do_processo_de_viagem AS trip_id, sequencia_trecho AS leg_seq, destino_cidade AS dest_city,
         destino_uf AS dest_state, meio_de_transporte AS transport_mode,
         row_number() OVER (
           PARTITION BY identificador_do_processo_de_viagem
           ORDER BY sequencia_trecho IS NOT NULL, sequencia_trecho,
                    destino_cidade NULLS FIRST, destino_uf NULLS FIRST, meio_de_transporte NULLS FIRST) AS rn
  FROM clean_legs WHERE identificador_do_processo_de_viagem IS NOT NULL)
WHERE rn = 1"""
)

LEG_ALLOWANCES_SQL = with_clean(
    """SELECT identificador_do_processo_de_viagem AS trip_id, sum(numero_diarias) AS total_allowance_days
FROM clean_legs WHERE identificador_do_processo_de_viagem IS NOT NULL GROUP BY 1"""
)

# -- job audits and stream results ------------------------------------------------------------

_GOLD_STATEMENTS = {
    "fato_viagem": TRIP_FACT_SQL,
    "gasto_por_orgao_ano": SPEND_BY_AGENCY_YEAR_SQL,
    "evolucao_anual": YEARLY_TREND_SQL,
    "ranking_orgaos": AGENCY_RANKING_SQL,
    "custo_medio_por_viagem": AVG_COST_WITH_TOTAL_SQL,
    "top_viajantes": TOP_TRAVELERS_SQL,
    "urgente_vs_normal": URGENT_VS_REGULAR_SQL,
    "sazonalidade_mensal": MONTHLY_SEASONALITY_SQL,
    "meio_transporte": SPEND_BY_TRANSPORT_SQL,
    "duracao_media_por_orgao": AVG_DURATION_BY_AGENCY_SQL,
    "top_destinos": TOP_DESTINATIONS_SQL,
    "gasto_per_capita_orgao": SPEND_PER_TRAVELER_SQL,
    "outliers": SPEND_OUTLIERS_SQL,
}


def _counts(statements: dict[str, str], prefix: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{prefix}{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({stmt})"
        for name, stmt in statements.items()
    )


PUBLISH_MARTS_SQL = _counts(_GOLD_STATEMENTS, "gold_")
MART_EXPORT_SQL = _counts({k: v for k, v in _GOLD_STATEMENTS.items() if k != "fato_viagem"}, "")

_SOURCE_YEAR = "regexp_extract(source_path, '/(\\d{4})_[^/]+$', 1)"
_SPECS = (TRIPS, LEGS, PAYMENTS, TICKETS)

CLEAN_ALL_SQL = "SELECT table_name, rows_before, rows_after, rows_before - rows_after AS removed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name,\n"
    f"       (SELECT CAST(count(*) AS BIGINT) FROM {s.name}) AS rows_before,\n"
    f"       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {typed_select(s)} FROM {s.name})) AS rows_after"
    for s in _SPECS
) + ")"

INGEST_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST(count(*) AS BIGINT) AS rows,\n"
    f"       list_sort(list(DISTINCT {_SOURCE_YEAR})) AS years FROM {s.name}"
    for s in _SPECS
)

STREAM_INGEST_FILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, {_SOURCE_YEAR} AS source_year, CAST(count(*) AS BIGINT) AS rows\n"
    f"FROM {s.name} GROUP BY 2"
    for s in _SPECS
)

REFRESH_ALL_LAYERS_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT 'raw' AS layer, '{s.name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {s.name}\n"
        f"UNION ALL\nSELECT 'clean', '{s.name}', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {typed_select(s)} FROM {s.name})"
        for s in _SPECS
    )
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'gold', 'gold_{name}', CAST(count(*) AS BIGINT) FROM ({stmt})" for name, stmt in _GOLD_STATEMENTS.items()
    )
)

STREAM_PAYMENT_DEDUP_SQL = with_clean(
    """SELECT identificador_do_processo_de_viagem AS trip_id, numero_da_proposta_pcdp AS proposal_number,
       codigo_do_orgao_superior AS agency_code, nome_do_orgao_superior AS agency,
       codigo_do_orgao_pagador AS payer_code, nome_do_orgao_pagador AS payer_agency,
       codigo_da_unidade_gestora_pagadora AS payer_unit_code, nome_da_unidade_gestora_pagadora AS payer_unit,
       tipo_de_pagamento AS payment_type, valor AS amount
FROM clean_payments"""
)

STREAM_AGENCY_YEAR_SPEND_SQL = SPEND_BY_AGENCY_YEAR_SQL

STREAM_TICKET_DAILY_SPEND_SQL = with_clean(
    """SELECT data_da_emissao_compra AS issue_date, CAST(count(*) AS BIGINT) AS tickets,
       sum(valor_da_passagem) AS total_fare, sum(taxa_de_servico) AS total_fee
FROM clean_tickets GROUP BY 1"""
)

TICKET_ROUTE_FARES_SQL = with_clean(
    """SELECT cidade_origem_ida AS origin_city, uf_origem_ida AS origin_state, cidade_destino_ida AS dest_city,
       uf_destino_ida AS dest_state, meio_de_transporte AS transport_mode, CAST(count(*) AS BIGINT) AS tickets,
       sum(valor_da_passagem) AS total_fare, avg(valor_da_passagem) AS avg_fare, sum(taxa_de_servico) AS total_fee
FROM clean_tickets GROUP BY 1, 2, 3, 4, 5"""
)

CONFIDENTIAL_TRIP_SHARE_SQL = with_fact(
    """SELECT agency, year, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE traveler_id IS NULL) AS BIGINT) AS confidential_trips,
       sum(net_cost) FILTER (WHERE traveler_id IS NULL) AS confidential_spend,
       count(*) FILTER (WHERE traveler_id IS NULL) / count(*) AS confidential_share
FROM fact GROUP BY agency, year"""
)

_ID = "identificador_do_processo_de_viagem"


def _rule(table: str, cte: str, rule: str, fails: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(count(*) AS BIGINT) AS checked, "
        f"CAST(count(*) FILTER ({fails}) AS BIGINT) AS failed, count(*) FILTER ({fails}) = 0 AS passed FROM {cte} t"
    )


_NO_TRIP = f"t.{_ID} NOT IN (SELECT {_ID} FROM clean_trips)"
DATA_QUALITY_GATE_SQL = with_clean(
    "\nUNION ALL\n".join(
        [
            _rule("viagem", "clean_trips", "unique_id", f"t.{_ID} IN (SELECT {_ID} FROM clean_trips GROUP BY 1 HAVING count(*) > 1)"),
            _rule("viagem", "clean_trips", "dates_present", "periodo_data_de_inicio IS NULL OR periodo_data_de_fim IS NULL"),
            _rule("viagem", "clean_trips", "date_order", "periodo_data_de_fim < periodo_data_de_inicio"),
            _rule("trecho", "clean_legs", "date_order", "destino_data < origem_data"),
            _rule("trecho", "clean_legs", "known_trip", _NO_TRIP),
            _rule("pagamento", "clean_payments", "amount_present", "valor IS NULL"),
            _rule("pagamento", "clean_payments", "known_trip", _NO_TRIP),
            _rule("passagem", "clean_tickets", "amount_present", "valor_da_passagem IS NULL"),
            _rule("passagem", "clean_tickets", "known_trip", _NO_TRIP),
        ]
    )
)

# Every covered day as a row of its own.
TRAVELER_DAYS_AWAY_SQL = with_fact(
    """SELECT traveler_id, traveler_name, CAST(year(day) AS INT) AS year, count(DISTINCT trip_id) AS trips,
       count(*) AS trip_days, count(DISTINCT day) AS days_away, count(*) - count(DISTINCT day) AS double_days
FROM (SELECT DISTINCT traveler_id, traveler_name, trip_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
      FROM fact WHERE traveler_id IS NOT NULL AND start_date <= end_date)
GROUP BY ALL"""
)

TRIP_HISTORY_SQL = f"""WITH {typed_cte(TRIPS, "typed")},
versions AS (
  SELECT * EXCLUDE (source_path, source_year), min(source_year) AS first_year, max(source_year) AS last_year
  FROM typed GROUP BY ALL)
SELECT {_ID} AS trip_id, nome_do_orgao_superior AS agency, periodo_data_de_inicio AS start_date,
       coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0) + coalesce(valor_outros_gastos, 0)
         - coalesce(valor_devolucao, 0) AS net_cost,
       first_year, last_year, count(*) OVER trip AS versions, last_year = max(last_year) OVER trip AS is_current
FROM versions WINDOW trip AS (PARTITION BY {_ID})"""

_TYPES = {"per_diem": "DIÁRIAS", "ticket": "PASSAGEM", "other": "OUTROS GASTOS", "refund": "RESTITUIÇÃO"}
_OWN = {"per_diem": "valor_diarias", "ticket": "valor_passagens", "other": "valor_outros_gastos", "refund": "valor_devolucao"}
PAYMENT_TYPES_PER_TRIP_SQL = with_clean(
    "SELECT trip_id, coalesce(n, 0) AS trip_rows, "
    + ", ".join(f"coalesce(paid_{k}, 0) AS paid_{k}, CASE WHEN n = 1 THEN own_{k} END AS recorded_{k}" for k in _TYPES)
    + ", coalesce(paid_unmatched, 0) AS paid_unmatched, CASE WHEN n = 1 THEN list_filter(["
    + ", ".join(f"CASE WHEN abs(coalesce(paid_{k}, 0) - own_{k}) >= 0.005 THEN '{t}' END" for k, t in _TYPES.items())
    + "], lambda x: x IS NOT NULL) END AS mismatched_types FROM own FULL JOIN paid USING (trip_id)",
    f"own AS (SELECT {_ID} AS trip_id, count(*) AS n, "
    + ", ".join(f"any_value(coalesce({c}, 0)) AS own_{k}" for k, c in _OWN.items())
    + f" FROM clean_trips GROUP BY 1),\npaid AS (SELECT {_ID} AS trip_id, "
    + ", ".join(f"sum(valor) FILTER (tipo_de_pagamento = '{t}') AS paid_{k}" for k, t in _TYPES.items())
    + ", sum(valor) FILTER (tipo_de_pagamento IS NULL OR tipo_de_pagamento NOT IN ('DIÁRIAS', 'PASSAGEM', 'OUTROS GASTOS', 'RESTITUIÇÃO'))"
    + " AS paid_unmatched FROM clean_payments GROUP BY 1)",
)

UNREALIZED_TRIP_SPEND_SQL = with_clean(
    """SELECT agency, year, count(*) AS trips, count(*) FILTER (gone) AS unrealized_trips, coalesce(sum(cost) FILTER (gone), 0) AS spent,
       coalesce(sum(back) FILTER (gone), 0) AS refunded, coalesce(sum(cost - back) FILTER (gone), 0) AS lost
FROM (SELECT nome_do_orgao_superior AS agency, CAST(year(periodo_data_de_inicio) AS INT) AS year,
             coalesce(situacao, '') = 'Não realizada' AS gone, coalesce(valor_devolucao, 0) AS back,
             coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0) + coalesce(valor_outros_gastos, 0) AS cost
      FROM clean_trips)
GROUP BY agency, year"""
)

SPEND_BY_EXPENSE_TYPE_SQL = with_fact(
    "\nUNION ALL\n".join(
        f"SELECT year, '{k}' AS expense_type, {sign} * coalesce(sum({k}_amount), 0) AS amount, "
        f"count(*) FILTER ({k}_amount <> 0) AS trips FROM fact GROUP BY year"
        for k, sign in (("per_diem", 1), ("ticket", 1), ("other", 1), ("refund", -1))
    )
)

SPEND_BY_FOLDED_AGENCY_SQL = with_fact(
    """SELECT trim(regexp_replace(upper(agency), '[\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+', ' ', 'g')) AS folded,
       count(DISTINCT agency) AS spellings, sum(net_cost) AS total_spend, count(*) AS trips, sum(net_cost) / count(*) AS avg_spend,
       avg(duration_days) AS avg_duration_days, count(DISTINCT traveler_id) AS travelers,
       sum(net_cost) / nullif(count(DISTINCT traveler_id), 0) AS spend_per_traveler
FROM fact GROUP BY folded"""
)
