"""Place rows on shards through a lookup table that the shards fill by turns.

Each shard prefers the slots of a prime-sized table in its own order, a
permutation derived from its name.  The shards take turns claiming their next
free slot, by weight.  All get their share of the slots, and a change of shards
moves few rows.  A row's place costs one hash and one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import documents

#: Slots of the table, a prime; at least a hundred for each shard keep shares even.
SLOTS = 65_537


def _preference(name: str, slots: int) -> tuple[int, int]:
    """First slot and step of a shard's order of preference."""
    digest = hashlib.sha256(name.encode()).digest()
    return int.from_bytes(digest[:8], "little") % slots, int.from_bytes(digest[8:16], "little") % (slots - 1) + 1


def lookup_table(shards: Sequence[str], slots: int = SLOTS, weights: Mapping[str, int] | None = None) -> np.ndarray:
    """Number of the shard that holds each slot.

    A shard claims as many slots in its turn as its weight says (1 by default).
    The order in which shards are named makes no difference to who gets a slot.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shards must be different, at least one and no more than slots")
    if slots < 3 or any(slots % n == 0 for n in range(2, isqrt(slots) + 1)):
        raise ValueError("slots must be an odd prime")
    turns = [i for i in sorted(range(len(shards)), key=shards.__getitem__) for _ in range((weights or {}).get(shards[i], 1))]
    if not turns:
        raise ValueError("a shard must have a weight above 0")
    order = [_preference(shard, slots) for shard in shards]
    asked = [0] * len(shards)
    table = np.full(slots, -1, np.int32)
    for claimed in range(slots):
        shard = turns[claimed % len(turns)]
        first, step = order[shard]
        slot = (first + asked[shard] * step) % slots
        while table[slot] >= 0:
            asked[shard] += 1
            slot = (first + asked[shard] * step) % slots
        table[slot] = shard
    return table


def assign_shards(
    rows: DataFrame, keys: Sequence[str | Column], shards: Sequence[str], slots: int = SLOTS, weights: Mapping[str, int] | None = None
) -> DataFrame:
    """Add the columns slot and shard to ``rows``, replacing columns of these names.

    Rows with equal keys share a shard; null keys hash like a value of their own.
    The broadcast table has ``slots`` rows whatever the number of ``rows``.
    """
    table = lookup_table(shards, slots, weights)
    places = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(table.tolist())], "slot int, shard string"
    )
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("slot", "shard")]
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    return rows.select(*kept, slot.alias("slot")).join(F.broadcast(places), "slot").select(*kept, "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 8) -> None:
    """Write rows with a shard column as one folder for each shard, each in several files."""
    spread = F.pmod(F.xxhash64("slot"), F.lit(files_per_shard))
    placed.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """Place every document on one of 64 shards by its id: doc_id, source, n_chars, slot and shard."""
    docs = documents(spark, folder).select("doc_id", "source", "n_chars")
    return assign_shards(docs, ["doc_id"], [f"shard-{i:03d}" for i in range(shards)])
