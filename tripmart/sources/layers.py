"""Where layer tables live and how they are written and read.

A :class:`Workspace` is a folder on shared storage plus a catalog database.
Raw and clean tables are folders under it; gold tables are found in the catalog
as ``<database>.gold_<name>``, and their files also sit under it.  Every write
makes a new version of the whole table, schema included, and readers switch to
it once it is complete.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

DEFAULT_FORMAT = "parquet"
# Formats whose tables are stored with zstd: text columns take about a quarter less room than with snappy.
COMPACT_FORMATS = ("parquet", "orc")
SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class Workspace:
    """Folder and catalog database that hold one deployment's layers."""

    root: str
    database: str
    fmt: str = DEFAULT_FORMAT
    # Columns to partition raw and clean table folders by (for example
    # ("source_year",)), so jobs that filter on them read only the matching
    # folders; none by default.
    partition_by: tuple[str, ...] = ()
    catalog: str = SESSION_CATALOG

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def gold_name(self, name: str) -> str:
        """Qualified catalog name of gold table ``name`` (without the ``gold_`` prefix)."""
        return f"{self.catalog}.{self.database}.gold_{name}"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, a fresh local folder
    is made and registered as the checkpoint folder; a cluster session without
    a shared folder is an error, since executors cannot share a local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for layer tables")
    root = tempfile.mkdtemp(prefix="tripmart-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder; return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def workspace_for(spark: SparkSession, source_dir: str, root: str | None = None) -> Workspace:
    """Workspace for the layers built from ``source_dir``.

    Each source folder gets its own sub-folder and database, so runs over
    different exports never overwrite each other's tables.
    """
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    base = (root or shared_root(spark)).rstrip("/")
    return Workspace(root=f"{base}/tripmart/{key}", database=f"tripmart_{key}")


_locks: dict[str, threading.RLock] = {}
_locks_guard = threading.Lock()


def workspace_lock(ws: Workspace) -> threading.RLock:
    """Lock serialising the table writes of one workspace within this process.

    Jobs that rebuild layer tables hold it, so two threads of one
    application never write the same table at once.  It is reentrant: a job
    may call another job of the same workspace.
    """
    with _locks_guard:
        return _locks.setdefault(ws.root, threading.RLock())


def _new_version() -> str:
    """Folder name of a new table version; later versions sort behind earlier ones."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: tuple[str, ...] = ()) -> str:
    """Store ``df`` as the new version of the table at ``path``, schema included; return its folder.

    Earlier versions stay, so results that still read them remain valid and a
    write that is stopped midway changes nothing.  Whoever owns the folder
    removes versions that are no longer needed.
    """
    writer = df.write.format(fmt)
    if fmt in COMPACT_FORMATS:
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    folder = f"{path}/{_new_version()}"
    writer.save(folder)
    return folder


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest completely written version of the table at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    complete = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "v*/_SUCCESS"))
    names = sorted(status.getPath().getParent().getName() for status in complete or [])
    return f"{path}/{names[-1]}" if names else None


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The latest version of the table stored at ``path``."""
    return spark.read.format(fmt).load(current_version(spark, path) or path)


def ensure_database(spark: SparkSession, ws: Workspace) -> None:
    """Create the workspace's catalog database if it does not exist."""
    place = f" LOCATION '{ws.root}/catalog'" if ws.catalog == SESSION_CATALOG else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ws.catalog}.{ws.database}{place}")


def publish(spark: SparkSession, ws: Workspace, name: str, df: DataFrame) -> int:
    """Replace ``gold_<name>`` in the catalog with ``df`` and return its row count.

    The name is there without a gap, and a stop at any point leaves the earlier
    table or the new one, each with its own columns.  In the session's own catalog
    the name is a view on the stored version, which one catalog call can turn to
    another version whatever the columns; other catalogs replace the table
    themselves.  The count is observed on the rows the write job stores, so it costs
    no second pass.
    """
    ensure_database(spark, ws)
    table = ws.gold_name(name)
    written = Observation(f"published_{name}")
    counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
    if ws.catalog == SESSION_CATALOG:
        _point_to(spark, table, f"SELECT * FROM {ws.fmt}.`{write_table(counted, ws.path('gold', name), ws.fmt)}`")
    else:
        counted.writeTo(table).using(ws.fmt).createOrReplace()
    rows = written.get["rows"]
    log.info("published %s: %d rows", table, rows)
    return rows


def _point_to(spark: SparkSession, table: str, query: str) -> None:
    """Let the catalog name ``table`` stand for ``query`` from now on."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE VIEW {table} AS {query}")
        return
    # What is known about the earlier rows does not hold for the new ones.
    spark.sql(f"ALTER VIEW {table} UNSET TBLPROPERTIES IF EXISTS ('{SOURCE_PROPERTY}')")
    spark.sql(f"ALTER VIEW {table} AS {query}")


def read_published(spark: SparkSession, ws: Workspace, name: str) -> DataFrame:
    """A published gold table by short name; an unknown name is an error."""
    return spark.table(ws.gold_name(name))


# Table property holding the fingerprint of the source files a gold table
# was built from.
SOURCE_PROPERTY = "tripmart.source_fingerprint"
# Part of every fingerprint: bump it when a change to the code changes what
# published tables contain, so tables built by older code are rebuilt.
FINGERPRINT_VERSION = "2"


def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint of the files under ``paths``: their names, sizes and
    modification times, combined by a distributed aggregate over the file
    listing (file contents are not read and no listing reaches the driver)."""
    listing = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    row = listing.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.xxhash64("path", "length", "modificationTime") % F.lit(1 << 40)).alias("digest"),
    ).first()
    return f"{FINGERPRINT_VERSION}:{row.files}:{row.digest}"


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """A table property, or None when the table or the property is missing."""
    if not spark.catalog.tableExists(table):
        return None
    for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if row.key == key:
            return row.value
    return None


def set_table_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    """Set one property of a published table."""
    kind = "VIEW" if table.startswith(f"{SESSION_CATALOG}.") else "TABLE"
    spark.sql(f"ALTER {kind} {table} SET TBLPROPERTIES ('{key}' = '{value}')")
