"""Layers follow yearly files that land, change or go, without loading the others again.

The files are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tripmart.operators.metrics import METRICS
from tripmart.sources.layers import Workspace
from tripmart.streaming.replaced_files import follow_trip_files

TRIP_HEADER = "Identificador do processo de viagem;Nome do órgão superior;Período - Data de início;Valor diárias"
OTHERS = {
    "Trecho": ("Identificador do processo de viagem;Sequência Trecho;Destino - Cidade;Destino - Data", "{year}1;1;Lima;02/01/{year}"),
    "Pagamento": ("Identificador do processo de viagem;Tipo de pagamento;Valor", "{year}1;PASSAGEM;1,00"),
    "Passagem": ("Identificador do processo de viagem;Valor da passagem;Taxa de serviço", "{year}1;5,00;1,00"),
}


def _land(landing: str, year: int, trips: list[str], header: str = TRIP_HEADER) -> None:
    os.makedirs(f"{landing}/{year}", exist_ok=True)
    files = {"Viagem": [header, *trips], **{kind: [head, row.format(year=year)] for kind, (head, row) in OTHERS.items()}}
    for kind, lines in files.items():
        text, path = "\n".join(lines) + "\n", f"{landing}/{year}/{year}_{kind}.csv"
        if not os.path.exists(path) or open(path, encoding="iso-8859-1").read() != text:
            with open(path, "w", encoding="iso-8859-1") as f:
                f.write(text)


def _ws(name: str) -> Workspace:
    return Workspace(root=tempfile.mkdtemp(prefix="tripmart-new-"), database=f"tripmart_{name}")


def _rows(result) -> dict[tuple[str, str], tuple[int, int]]:
    return {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in result.collect()}


def test_stream_takes_back_the_rows_of_a_replaced_file(spark):
    landing, ws = tempfile.mkdtemp(prefix="tripmart-landing-"), _ws("replaced")
    spend = lambda: {(r.agency, r.year): (r.total_spend, r.trips) for r in follow_trip_files(spark, landing, ws).collect()}
    _land(landing, 2015, ["1;Saúde;01/02/2015;10,00", "2;Saúde;01/02/2015;5,00"])
    assert spend() == {("Saúde", 2015): (15.0, 2)}
    # Another file repeats a trip, and adds one without agency and date.
    _land(landing, 2016, ["1;Saúde;01/02/2015;10,0", "3;;;7,00"])
    assert spend() == {("Saúde", 2015): (15.0, 2), (None, None): (7.0, 1)}
    # The first file loses both trips, one of which the other file still holds.
    _land(landing, 2015, ["4;Minas;01/02/2015;1,00"])
    assert spend() == {("Saúde", 2015): (10.0, 1), (None, None): (7.0, 1), ("Minas", 2015): (1.0, 1)}
    assert spend() == {("Saúde", 2015): (10.0, 1), (None, None): (7.0, 1), ("Minas", 2015): (1.0, 1)}
    # A file without any rows takes back all that it held.
    _land(landing, 2016, [])
    assert spend() == {("Minas", 2015): (1.0, 1)}
