"""Materialised layers are reused while their sources are unchanged, rebuilt otherwise."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
import time

from conftest import data_dir

from tripmart.plans.marts import ensure_clean, ensure_fact, ensure_metric
from tripmart.schema import LEGS, TRIPS
from tripmart.sources.layers import Workspace


def _parts(path: str) -> set[str]:
    return set(glob.glob(os.path.join(path, "*", "part-*")))


def test_reuse_until_source_changes(spark):
    source = tempfile.mkdtemp(prefix="tripmart-reuse-src-")
    for t in ("viagem", "trecho"):
        shutil.copy(f"{data_dir('sf0.001')}/{t}.parquet", f"{source}/{t}.parquet")
    ws = Workspace(root=tempfile.mkdtemp(prefix="tripmart-reuse-ws-"), database="tripmart_reuse_test")

    ensure_clean(spark, ws, source, TRIPS)
    first = _parts(ws.path("clean", "viagem"))
    ensure_clean(spark, ws, source, TRIPS)
    assert _parts(ws.path("clean", "viagem")) == first, "unchanged source must not rewrite"

    ranking = ensure_metric(spark, ws, source, "ranking_orgaos").collect()
    fact_files = _parts(ws.path("gold", "fato_viagem"))
    assert ensure_metric(spark, ws, source, "ranking_orgaos").collect() == ranking
    assert _parts(ws.path("gold", "fato_viagem")) == fact_files

    # A changed source file (new modification time) forces a rebuild.
    time.sleep(1.1)
    os.utime(f"{source}/viagem.parquet")
    ensure_clean(spark, ws, source, TRIPS)
    assert _parts(ws.path("clean", "viagem")) != first
    ensure_fact(spark, ws, source)
    assert _parts(ws.path("gold", "fato_viagem")) != fact_files
    assert _parts(ws.path("clean", "trecho")), "legs were cleaned for the fact"
    ensure_clean(spark, ws, source, LEGS)
