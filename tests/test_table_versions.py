"""Results stay readable while their tables are replaced, and headers are read exactly."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tripmart.functions.parsing import parse_date, parse_time
from tripmart.sources.layers import Workspace, publish, read_published, read_table, write_table
from tripmart.streaming import source_streams


def test_replaced_table_stays_readable(spark):
    path = tempfile.mkdtemp(prefix="tripmart-versions-")
    write_table(spark.range(5), path)
    before = read_table(spark, path)
    write_table(spark.range(3), path)
    assert before.count() == 5
    assert read_table(spark, path).count() == 3


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_tables_are_stored_compactly(spark, fmt):
    folder = write_table(spark.range(5), tempfile.mkdtemp(prefix="tripmart-versions-"), fmt)
    parts = [name for name in os.listdir(folder.removeprefix("file:")) if name.startswith("part-")]
    assert parts and all(name.endswith(f".zstd.{fmt}") for name in parts)


def test_stopped_write_leaves_the_old_version(spark):
    path = tempfile.mkdtemp(prefix="tripmart-versions-")
    write_table(spark.range(5), path)
    os.makedirs(f"{path}/v99999999999999999999-half")
    assert read_table(spark, path).count() == 5


def test_published_table_is_replaced_under_its_readers(spark):
    ws = Workspace(root=tempfile.mkdtemp(prefix="tripmart-versions-"), database="tripmart_versions_test")
    publish(spark, ws, "numbers", spark.range(5))
    before = read_published(spark, ws, "numbers")
    assert publish(spark, ws, "numbers", spark.range(3)) == 3
    assert before.count() == 5
    assert read_published(spark, ws, "numbers").count() == 3


def test_line_break_after_a_value_is_not_accepted(spark):
    row = spark.createDataFrame([("09:05\n", "01/02/2020\n")], "t string, d string")
    assert row.select(parse_time("t"), parse_date("d")).first() == (None, None)


def test_ticket_windows_do_not_depend_on_the_number_of_files(spark):
    from conftest import data_dir

    tickets = spark.read.parquet(f"{data_dir('sf0.001')}/passagem.parquet")
    windows = []
    for files in (1, 24):
        folder = tempfile.mkdtemp(prefix="tripmart-files-")
        tickets.repartition(files).write.parquet(f"{folder}/passagem.parquet")
        found = source_streams.stream_ticket_windows_watermarked(spark, folder)
        windows.append(sorted(map(tuple, found.select("window_start", "tickets", F.round("total_fare", 2)).collect())))
    assert windows[0] == windows[1] and windows[0]
