"""Table specifications of the four yearly export kinds.

A spec names the raw columns in their usual order and says which of them the
clean layer types.  Columns a spec does not list pass through as text, so a
new column in next year's export needs no code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

TRIP_ID = "identificador_do_processo_de_viagem"

# Lineage columns added when a file is loaded.  They never take part in
# deduplication: two rows that differ only here are the same record.
SOURCE_PATH = "source_path"
SOURCE_YEAR = "source_year"
INGESTED_AT = "ingested_at"
LINEAGE = (SOURCE_PATH, SOURCE_YEAR, INGESTED_AT)


@dataclass(frozen=True)
class TableSpec:
    """One export kind: its table name, file kind and typed columns."""

    name: str
    file_kind: str
    columns: tuple[str, ...]
    dates: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    times: tuple[str, ...] = field(default=())

    @property
    def typed(self) -> tuple[str, ...]:
        """Typed columns in raw column order."""
        kinds = set(self.dates) | set(self.amounts) | set(self.flags) | set(self.times)
        return tuple(c for c in self.columns if c in kinds)

    @property
    def file_glob(self) -> str:
        """Relative glob of this kind's yearly files: ``<year>/<year>_<Kind>.csv``."""
        return f"*/*_{self.file_kind}.csv"


TRIPS = TableSpec(
    name="viagem",
    file_kind="Viagem",
    columns=(
        TRIP_ID,
        "numero_da_proposta_pcdp",
        "situacao",
        "viagem_urgente",
        "justificativa_urgencia_viagem",
        "codigo_do_orgao_superior",
        "nome_do_orgao_superior",
        "codigo_orgao_solicitante",
        "nome_orgao_solicitante",
        "cpf_viajante",
        "nome",
        "cargo",
        "periodo_data_de_inicio",
        "periodo_data_de_fim",
        "destinos",
        "motivo",
        "valor_diarias",
        "valor_passagens",
        "valor_devolucao",
        "valor_outros_gastos",
    ),
    dates=("periodo_data_de_inicio", "periodo_data_de_fim"),
    amounts=("valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos"),
    flags=("viagem_urgente",),
)

LEGS = TableSpec(
    name="trecho",
    file_kind="Trecho",
    columns=(
        TRIP_ID,
        "numero_da_proposta_pcdp",
        "sequencia_trecho",
        "origem_data",
        "origem_pais",
        "origem_uf",
        "origem_cidade",
        "destino_data",
        "destino_pais",
        "destino_uf",
        "destino_cidade",
        "meio_de_transporte",
        "numero_diarias",
    ),
    dates=("origem_data", "destino_data"),
    amounts=("numero_diarias",),
)

PAYMENTS = TableSpec(
    name="pagamento",
    file_kind="Pagamento",
    columns=(
        TRIP_ID,
        "numero_da_proposta_pcdp",
        "codigo_do_orgao_superior",
        "nome_do_orgao_superior",
        "codigo_do_orgao_pagador",
        "nome_do_orgao_pagador",
        "codigo_da_unidade_gestora_pagadora",
        "nome_da_unidade_gestora_pagadora",
        "tipo_de_pagamento",
        "valor",
    ),
    amounts=("valor",),
)

TICKETS = TableSpec(
    name="passagem",
    file_kind="Passagem",
    columns=(
        TRIP_ID,
        "numero_da_proposta_pcdp",
        "meio_de_transporte",
        "pais_origem_ida",
        "uf_origem_ida",
        "cidade_origem_ida",
        "pais_destino_ida",
        "uf_destino_ida",
        "cidade_destino_ida",
        "valor_da_passagem",
        "taxa_de_servico",
        "data_da_emissao_compra",
        "hora_da_emissao_compra",
    ),
    dates=("data_da_emissao_compra",),
    amounts=("valor_da_passagem", "taxa_de_servico"),
    times=("hora_da_emissao_compra",),
)

TABLES: dict[str, TableSpec] = {s.name: s for s in (TRIPS, LEGS, PAYMENTS, TICKETS)}
SPEC_BY_KIND: dict[str, TableSpec] = {s.file_kind: s for s in TABLES.values()}
