"""Interval–point join on integer positions via a dyadic decomposition.

``intervals ⋈ points`` on equal keys and ``lo <= pos <= hi`` is planned as an
equi-join: every interval is split into at most ``2·levels`` aligned blocks
(the canonical cover of ``[lo, hi]`` by power-of-two blocks) and every point
is tagged with the one block containing it on each level.  The blocks of one
interval are disjoint, so each matching point is found exactly once, and a
point outside the interval meets none of its blocks: the join emits only real
matches.  Work is ``O((intervals + points) · levels + matches)`` whatever the
interval lengths, unlike exploding intervals into single positions, and no
key's candidates are compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positions are day numbers; 2**23 days covers every date of years 1-9999.
MAX_LEVELS = 23


def levels_for(max_length: int | None) -> int:
    """Levels needed when no interval spans more than ``max_length + 1`` positions."""
    if max_length is None or max_length < 0:
        return 1
    return min(MAX_LEVELS, max(1, (max_length + 1).bit_length()))


def _tag_level(level: int):
    """One-argument lambda for ``transform``: block → struct(level, block)."""

    def tag(block: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), block.alias("block"))

    return tag


def _cover(lo: Column, hi: Column, levels: int) -> Column:
    """Array of struct(level, block) whose blocks exactly tile ``[lo, hi]``.

    On level ``k`` a block is ``[b·2^k, (b+1)·2^k − 1]``.  The cover takes, on
    each level, the blocks inside ``[lo, hi]`` that are not inside a block of
    the level above that is itself inside ``[lo, hi]``: at most one on the
    left and one on the right per level.
    """
    parts = []
    for k in range(levels):
        size = 1 << k
        # First and last block of level k wholly inside [lo, hi].
        first = F.ceil(lo / F.lit(size)).cast("long")
        last = (F.floor((hi + F.lit(1)) / F.lit(size)) - F.lit(1)).cast("long")
        if k + 1 < levels:
            up = 1 << (k + 1)
            pfirst = F.ceil(lo / F.lit(up)).cast("long")
            plast = (F.floor((hi + F.lit(1)) / F.lit(up)) - F.lit(1)).cast("long")
            has_parent = pfirst <= plast
            # Blocks covered by the parent level's span [pfirst·2, plast·2 + 1].
            left_end = F.when(has_parent, pfirst * F.lit(2) - F.lit(1)).otherwise(last)
            right_start = F.when(has_parent, plast * F.lit(2) + F.lit(2)).otherwise(last + F.lit(1))
        else:
            left_end = last
            right_start = last + F.lit(1)
        left = F.sequence(first, F.least(left_end, last))
        right = F.sequence(F.greatest(right_start, first), last)
        blocks = F.array_distinct(
            F.concat(
                F.when(first <= F.least(left_end, last), left).otherwise(F.array().cast("array<long>")),
                F.when(F.greatest(right_start, first) <= last, right).otherwise(F.array().cast("array<long>")),
            )
        )
        parts.append(F.transform(blocks, _tag_level(k)))
    return F.flatten(F.array(*parts))


def interval_point_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: list[str],
    lo: str,
    hi: str,
    pos: str,
    levels: int | None = None,
) -> DataFrame:
    """Rows of ``intervals`` × ``points`` with equal ``keys`` and ``lo <= pos <= hi``.

    ``lo``, ``hi`` and ``pos`` are non-negative integer columns smaller than
    ``2**23``; rows with NULL bounds or positions match nothing.  Column
    names other than ``keys`` must not clash between the two sides.  When
    ``levels`` is not given, one small aggregate finds the longest interval
    and only the levels its blocks can use are built, so points are tagged
    ``log2(longest interval)`` times rather than 23.
    """
    iv = intervals.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    if levels is None:
        longest = iv.agg(F.max(F.col(hi) - F.col(lo))).first()[0]
        levels = levels_for(longest)
    iv = iv.withColumn("_cover", F.explode(_cover(F.col(lo).cast("long"), F.col(hi).cast("long"), levels)))
    iv = iv.withColumns({"_level": F.col("_cover.level"), "_block": F.col("_cover.block")}).drop("_cover")
    pt = points.where(F.col(pos).isNotNull())
    tags = F.array(
        *[F.struct(F.lit(k).alias("level"), F.floor(F.col(pos) / F.lit(1 << k)).cast("long").alias("block")) for k in range(levels)]
    )
    pt = pt.withColumn("_tag", F.explode(tags))
    pt = pt.withColumns({"_level": F.col("_tag.level"), "_block": F.col("_tag.block")}).drop("_tag")
    return iv.join(pt, on=[*keys, "_level", "_block"], how="inner").drop("_level", "_block")
