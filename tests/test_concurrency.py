"""Queries over one source run from several threads at once."""

from __future__ import annotations

import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import duckdb
from conftest import data_dir
from support import assert_rows_equal

from tripmart.plans import source_jobs as jobs
from tripmart.plans import source_sql as sql

NAMES = ["yearly_trend", "agency_ranking", "route_pairs", "payment_reconciliation", "spend_outliers", "orphan_legs"]


def test_concurrent_queries_match_sql(spark):
    folder = tempfile.mkdtemp(prefix="tripmart-concurrent-")
    for t in ("viagem", "trecho", "pagamento", "passagem"):
        shutil.copy(f"{data_dir('sf0.001')}/{t}.parquet", f"{folder}/{t}.parquet")

    def run(name):
        return name, getattr(jobs, name)(spark, folder).collect()

    with ThreadPoolExecutor(max_workers=len(NAMES)) as pool:
        results = dict(pool.map(run, NAMES))
    con = duckdb.connect()
    for t in ("viagem", "trecho", "pagamento", "passagem"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name in NAMES:
        assert_rows_equal(results[name], con.execute(getattr(sql, f"{name.upper()}_SQL")).fetchall())
