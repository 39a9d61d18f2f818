"""Continuous raw load: files landing in waves, restarts, each file loaded once.

The files are made up for the test and written as ISO-8859-1.
"""

from __future__ import annotations

import os
import tempfile

from tripmart.streaming import file_ingest


def _write(root: str, rel: str, lines: list[str]) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="iso-8859-1", newline="") as f:
        f.write("\n".join(lines) + "\n")


def _counts(spark, out: str) -> list[tuple]:
    return sorted(tuple(r) for r in file_ingest.loaded_counts(spark, out).collect())


def test_waves_and_restarts(spark):
    landing = tempfile.mkdtemp(prefix="tripmart-arrivals-")
    out = tempfile.mkdtemp(prefix="tripmart-loaded-")
    assert _counts(spark, out) == []

    _write(landing, "2015/2015_Viagem.csv", ["Identificador do processo de viagem;Valor diárias", "001;1,00", "002;2,00"])
    _write(landing, "2015/2015_Trecho.csv", ["Identificador do processo de viagem;Sequência Trecho", "001;1"])
    file_ingest.run_file_ingest(spark, landing, out)
    assert _counts(spark, out) == [("trecho", "2015", 1), ("viagem", "2015", 2)]

    # Second wave after a stop: a reordered header and a file of no known kind.
    _write(landing, "2016/2016_Viagem.csv", ["VALOR DIÁRIAS;IDENTIFICADOR DO PROCESSO DE VIAGEM", "3,00;003"])
    _write(landing, "2016/2016_Notas.csv", ["a;b", "1;2"])
    file_ingest.run_file_ingest(spark, landing, out)
    assert _counts(spark, out) == [("trecho", "2015", 1), ("viagem", "2015", 2), ("viagem", "2016", 1)]

    # A restart with nothing new loads nothing twice.
    file_ingest.run_file_ingest(spark, landing, out)
    assert _counts(spark, out) == [("trecho", "2015", 1), ("viagem", "2015", 2), ("viagem", "2016", 1)]

    trips = file_ingest.loaded_table(spark, out, "viagem")
    got = sorted((r.identificador_do_processo_de_viagem, r.valor_diarias) for r in trips.collect())
    assert got == [("001", "1,00"), ("002", "2,00"), ("003", "3,00")]


def test_new_column_in_a_later_batch(spark):
    landing = tempfile.mkdtemp(prefix="tripmart-arrivals-")
    out = tempfile.mkdtemp(prefix="tripmart-loaded-")
    _write(landing, "2015/2015_Viagem.csv", ["Identificador do processo de viagem", "001"])
    file_ingest.run_file_ingest(spark, landing, out)
    _write(landing, "2016/2016_Viagem.csv", ["Identificador do processo de viagem;Coluna Nova", "002;x"])
    file_ingest.run_file_ingest(spark, landing, out)
    got = sorted((r.identificador_do_processo_de_viagem, r.coluna_nova) for r in file_ingest.loaded_table(spark, out, "viagem").collect())
    assert got == [("001", None), ("002", "x")]
