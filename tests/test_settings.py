"""Sizing of cluster settings."""

from __future__ import annotations

from tripmart.settings import cluster_settings


def test_large_input_gets_many_partitions():
    conf = cluster_settings(100 * (1 << 40), cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 204_800
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_small_input_keeps_two_waves():
    conf = cluster_settings(10 << 20, cores=8)
    assert conf["spark.sql.shuffle.partitions"] == "16"
