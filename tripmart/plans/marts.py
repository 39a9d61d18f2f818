"""Jobs that write the clean and gold layers.

Each write replaces a whole table, so rerunning a job after a stop at any
point rewrites every table it owns and leaves none partial or doubled.  The
trip fact is written once and read back, so all twelve metrics read the same
materialised rows instead of re-running the join for each of them; eight of
the metrics come from one checkpointed summary of the fact.

Clean and gold tables record a fingerprint of the source files they were
built from (a hidden marker folder for clean tables, a table property for
gold tables).  Queries reuse a table while its sources are unchanged and
rebuild it otherwise; the full cleaning and publishing jobs always rebuild.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleanse import clean_table
from tripmart.operators.fact import build_trip_fact
from tripmart.operators.metrics import (
    FACT_TABLE,
    METRICS,
    TOP_N,
    Z_THRESHOLD,
    fact_summary,
    metrics_from_summary,
    outlying_trips,
    sort_metric,
    traveler_rates,
)
from tripmart.operators.quality_gate import FAILED, RULES, rule_counts, with_failed_rules
from tripmart.schema import LEGS, LINEAGE, TABLES, TRIPS, TableSpec
from tripmart.sources.exports import read_raw, table_path
from tripmart.sources.layers import (
    current_version,
    SOURCE_PROPERTY,
    Workspace,
    ensure_checkpoint_dir,
    publish,
    read_published,
    read_table,
    set_table_property,
    source_fingerprint,
    table_property,
    workspace_lock,
    write_table,
)

log = logging.getLogger(__name__)

# Concurrent table writes: each is a scan plus a small aggregate or a
# deduplication, so overlapping them keeps the executors busy between stages.
WRITE_THREADS = 4

AUDIT_SCHEMA = "table_name string, rows bigint"
QUALITY_SCHEMA = "table_name string, rule string, checked bigint, failed bigint, passed boolean"
DEDUP_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, removed bigint"


def clean_frame(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Clean rows of one table of a raw Parquet folder (lazy)."""
    return clean_table(read_raw(spark, source_dir, spec.name), spec)


def fact_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip fact over a raw Parquet folder (lazy)."""
    trips, legs = (clean_table(read_raw(spark, source_dir, spec.name).drop(*LINEAGE), spec) for spec in (TRIPS, LEGS))
    return build_trip_fact(trips, legs)


def _write_clean(spark: SparkSession, ws: Workspace, name: str, raw: DataFrame) -> tuple[str, int, int, int]:
    """Write one clean table, counting rows on both sides of the deduplication
    inside the write job itself (no extra pass over either table)."""
    before, after = Observation(f"raw_{name}"), Observation(f"clean_{name}")
    counted = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_table(counted, TABLES[name], raw).observe(after, F.count(F.lit(1)).alias("rows"))
    write_table(cleaned, ws.path("clean", name), ws.fmt, ws.partition_by)
    n_before, n_after = before.get["rows"], after.get["rows"]
    log.info("clean %s: %d -> %d rows", name, n_before, n_after)
    return name, n_before, n_after, n_before - n_after


def clean_tables(spark: SparkSession, ws: Workspace, raw: dict[str, DataFrame]) -> DataFrame:
    """Write the clean table of every raw table given; rows before and after each."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        rows = list(pool.map(lambda item: _write_clean(spark, ws, *item), raw.items()))
    return spark.createDataFrame(rows, DEDUP_SCHEMA)


def read_clean(spark: SparkSession, ws: Workspace, spec: TableSpec) -> DataFrame:
    """The clean table of ``spec`` as written in the workspace."""
    return read_table(spark, ws.path("clean", spec.name), ws.fmt)


# A clean table's source fingerprint lives in a hidden folder inside the
# folder of its version, so a new version starts without one.
MARKER = "_source_fingerprint"


def clean_mark(spark: SparkSession, ws: Workspace, spec: TableSpec) -> str | None:
    """What :func:`mark_clean` recorded for the present clean table of ``spec``, if anything."""
    path = ws.path("clean", spec.name)
    # Spark skips a folder whose name starts with "_" even when named
    # directly, so the marker's part files are named through a glob.
    try:
        row = spark.read.text(f"{current_version(spark, path)}/{MARKER}/part-*").first()
    except AnalysisException:
        return None
    return row.value if row else None


def _clean_fingerprint(spark: SparkSession, source_dir: str, spec: TableSpec) -> str:
    return source_fingerprint(spark, [table_path(source_dir, spec.name)])


def mark_clean(spark: SparkSession, ws: Workspace, spec: TableSpec, fingerprint: str) -> None:
    """Record which source files, or which state of the raw layer, the clean table of ``spec`` was written from."""
    path = f"{current_version(spark, ws.path('clean', spec.name))}/{MARKER}"
    spark.createDataFrame([(fingerprint,)], "value string").write.mode("overwrite").text(path)


def clean_from_source(spark: SparkSession, ws: Workspace, source_dir: str, specs: list[TableSpec]) -> DataFrame:
    """Write the clean tables of a raw Parquet folder and mark them; audit rows.

    Each table's source fingerprint is taken before its write, so a source
    that changes while the job runs leaves a stale mark and a later reader
    rebuilds the table.
    """

    def one(spec: TableSpec) -> tuple[str, int, int, int]:
        fingerprint = _clean_fingerprint(spark, source_dir, spec)
        row = _write_clean(spark, ws, spec.name, read_raw(spark, source_dir, spec.name))
        mark_clean(spark, ws, spec, fingerprint)
        return row

    with workspace_lock(ws), ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        rows = list(pool.map(one, specs))
    return spark.createDataFrame(rows, DEDUP_SCHEMA)


def ensure_clean(spark: SparkSession, ws: Workspace, source_dir: str, spec: TableSpec) -> DataFrame:
    """Clean table of ``spec`` from ``source_dir``, written only if missing or
    older than its source files, then read from the clean layer."""
    with workspace_lock(ws):
        fingerprint = _clean_fingerprint(spark, source_dir, spec)
        if clean_mark(spark, ws, spec) != fingerprint:
            _write_clean(spark, ws, spec.name, read_raw(spark, source_dir, spec.name))
            mark_clean(spark, ws, spec, fingerprint)
    return read_clean(spark, ws, spec)


def publish_fact(spark: SparkSession, ws: Workspace, clean_trips: DataFrame, clean_legs: DataFrame) -> int:
    """Write the trip fact as ``gold_fato_viagem``; return its row count."""
    return publish(spark, ws, FACT_TABLE, build_trip_fact(clean_trips, clean_legs))


def metric_frames(
    fact: DataFrame,
    top_n: int = TOP_N,
    threshold: float = Z_THRESHOLD,
    summary: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The twelve metrics over one fact, keyed by short gold name, as they are stored.

    Stored tables keep no order, so only the two that are cut to their top rows are
    sorted; readers sort the others with :func:`sort_metric`.

    Eight of them come from ``summary`` (see :func:`fact_summary`), computed
    from the fact when not given; the other four need keys the summary
    lacks and read the fact.
    """
    frames = metrics_from_summary(fact_summary(fact) if summary is None else summary)
    frames["top_viajantes"] = METRICS["top_viajantes"](fact, top_n)
    frames["top_destinos"] = METRICS["top_destinos"](fact, top_n)
    frames["gasto_per_capita_orgao"] = traveler_rates(fact)
    frames["outliers"] = outlying_trips(fact, threshold)
    return {name: frames[name] for name in METRICS}


def publish_metrics(spark: SparkSession, ws: Workspace, frames: dict[str, DataFrame]) -> dict[str, int]:
    """Publish metric frames concurrently; row count per short name."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = {name: pool.submit(publish, spark, ws, name, df) for name, df in frames.items()}
        return {name: fut.result() for name, fut in futures.items()}


def publish_marts(
    spark: SparkSession,
    ws: Workspace,
    clean_trips: DataFrame,
    clean_legs: DataFrame,
    top_n: int = TOP_N,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Publish the fact and the twelve metrics; one audit row per table written."""
    with workspace_lock(ws):
        counts = {FACT_TABLE: publish_fact(spark, ws, clean_trips, clean_legs)}
        fact = read_published(spark, ws, FACT_TABLE)
        # One scan of the fact feeds eight metrics: the summary is computed
        # once and checkpointed to the shared folder, cutting its lineage.
        ensure_checkpoint_dir(spark)
        summary = fact_summary(fact).checkpoint()
        counts.update(publish_metrics(spark, ws, metric_frames(fact, top_n, threshold, summary)))
    rows = [(f"gold_{name}", n) for name, n in counts.items()]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def publish_to_schema(
    spark: SparkSession, ws: Workspace, clean_trips: DataFrame, clean_legs: DataFrame, schema: str, catalog: str | None = None
) -> DataFrame:
    """Publish all marts under a schema that the user names, and read each back.

    The catalog is the session's current one unless named; the schema is created if it
    is missing.  The files lie apart from those of other schemas, whose tables stay as
    they are.  One row per table: schema, short name and rows read back.
    """
    named = replace(ws, catalog=catalog or spark.catalog.currentCatalog(), database=schema, root=f"{ws.root}/schemas/{schema}")
    publish_marts(spark, named, clean_trips, clean_legs)
    rows = [(schema, name, read_mart(spark, name, schema, named.catalog).count()) for name in (FACT_TABLE, *METRICS)]
    return spark.createDataFrame(rows, "schema_name string, short_name string, rows bigint")


def read_mart(spark: SparkSession, name: str, schema: str, catalog: str | None = None) -> DataFrame:
    """A published mart by its short name, schema and catalog (by default the session's current one)."""
    if name not in (FACT_TABLE, *METRICS):
        raise KeyError(f"unknown mart {name!r}; known are {', '.join((FACT_TABLE, *METRICS))}")
    return spark.table(f"{catalog or spark.catalog.currentCatalog()}.{schema}.gold_{name}")


def check_quality(spark: SparkSession, ws: Workspace, clean: dict[str, DataFrame]) -> DataFrame:
    """Test clean tables against all rules and set the failing rows aside.

    ``clean`` holds the clean tables by name, trips included.  Each table gets a
    quarantine table of its failing rows, each once with ``failed_rules``; the clean
    tables stay unchanged.  The figures are counted while the rows are written.
    """

    def one(name: str) -> list[tuple[str, str, int, int, bool]]:
        counted = Observation(f"quality_{name}")
        rows = with_failed_rules(clean[name], clean[TRIPS.name], TABLES[name]).observe(counted, *rule_counts(TABLES[name]))
        write_table(rows.where(F.size(FAILED) > 0), ws.path("quarantine", name), ws.fmt)
        found = counted.get
        return [(name, rule, found["checked"], found[rule], found[rule] == 0) for rule in RULES[name]]

    with workspace_lock(ws), ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        rows = [row for part in pool.map(one, clean) for row in part]
    return spark.createDataFrame(rows, QUALITY_SCHEMA)


# -- reuse of published tables while their sources are unchanged ----------------------


def fact_sources(source_dir: str) -> list[str]:
    """The source tables the trip fact is built from."""
    return [table_path(source_dir, TRIPS.name), table_path(source_dir, LEGS.name)]


def _is_current(spark: SparkSession, ws: Workspace, name: str, fingerprint: str) -> bool:
    return table_property(spark, ws.gold_name(name), SOURCE_PROPERTY) == fingerprint


def ensure_fact(spark: SparkSession, ws: Workspace, source_dir: str, fingerprint: str | None = None) -> DataFrame:
    """The published fact of ``source_dir``, rebuilt only if its sources changed.

    ``fingerprint`` is the sources' fingerprint when the caller already took it.
    """
    with workspace_lock(ws):
        fingerprint = fingerprint or source_fingerprint(spark, fact_sources(source_dir))
        if not _is_current(spark, ws, FACT_TABLE, fingerprint):
            trips, legs = (ensure_clean(spark, ws, source_dir, spec) for spec in (TRIPS, LEGS))
            publish_fact(spark, ws, trips, legs)
            set_table_property(spark, ws.gold_name(FACT_TABLE), SOURCE_PROPERTY, fingerprint)
    return read_published(spark, ws, FACT_TABLE)


def ensure_metric(spark: SparkSession, ws: Workspace, source_dir: str, name: str, republish: bool = False) -> DataFrame:
    """Published metric ``name`` of ``source_dir``, in the metric's order.

    The metric is recomputed from the published fact, and the fact rebuilt,
    only when the source files changed since they were published.  With
    ``republish`` the metric is computed and published anew in any case.
    """
    if name not in METRICS:
        raise KeyError(f"unknown metric table {name!r}")
    with workspace_lock(ws):
        fingerprint = source_fingerprint(spark, fact_sources(source_dir))
        if republish or not _is_current(spark, ws, name, fingerprint):
            fact = ensure_fact(spark, ws, source_dir, fingerprint)
            publish(spark, ws, name, metric_frames(fact)[name])
            set_table_property(spark, ws.gold_name(name), SOURCE_PROPERTY, fingerprint)
    return sort_metric(name, read_published(spark, ws, name))


def export_marts(spark: SparkSession, ws: Workspace, out_dir: str, single_file: bool = False) -> DataFrame:
    """Write each of the twelve published metric tables (not the fact) as a
    Parquet folder named after it; report rows read back from each folder.

    ``single_file`` writes each folder as one file, for consumers that want
    one; the metric tables are small, but by default they keep the
    parallelism of their partitions.
    """

    def export(name: str) -> tuple[str, int]:
        path = f"{out_dir.rstrip('/')}/{name}"
        table = read_published(spark, ws, name)
        (table.coalesce(1) if single_file else table).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        rows = list(pool.map(export, METRICS))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
