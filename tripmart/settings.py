"""Session settings sized for a run, for building cluster sessions.

The jobs leave the settings of the session they are given alone (except
naming a temporary checkpoint folder in local mode when none is set); a
deployment passes these to ``SparkSession.builder.config`` instead.
"""

from __future__ import annotations

import math

MIB = 1 << 20
# Target bytes per shuffle partition after AQE coalescing.
DEFAULT_PARTITION_BYTES = 512 * MIB
# Shuffled bytes per input byte in the heaviest stage: deduplication carries
# every column of the raw rows, about the size of the text exports.
SHUFFLE_EXPANSION = 1.0


def cluster_settings(
    input_bytes: int,
    cores: int,
    partition_bytes: int = DEFAULT_PARTITION_BYTES,
) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of raw files on ``cores`` cores.

    The initial shuffle partition count is sized so the heaviest shuffle
    splits into ``partition_bytes`` pieces (never fewer than two waves of
    tasks); AQE then coalesces small partitions and splits skewed join
    partitions.  File splits stay at or below the partition size so each scan
    task fits in memory.  Streaming state goes to RocksDB, which keeps
    deduplication state on local disk rather than in executor memory.
    """
    shuffle = max(2 * cores, math.ceil(input_bytes * SHUFFLE_EXPANSION / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 128 * MIB)),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
