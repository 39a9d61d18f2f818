"""Near-duplicate documents by MinHash bands and odd sketches.

Documents with equal shingle sets form one class, and one of each class goes on.
Its MinHash samples fill bands, whose equal values make classes candidates.  They
are also folded into a parity bitmap, an odd sketch: the bits in which two
sketches differ tell how similar the sets are, precisely so for high similarity.
A second bitmap holds the parities of the whole set.  It can't show more
differences than there are, so what it refuses is never similar enough; it tells
most for sets of up to a few thousand shingles, the samples for larger ones.
Only pairs that pass both tests are compared by their full sets.

Within a bucket of equal bands all classes are compared with one centre at first.
What hangs together needs no further comparison.  Only classes that stay outside
the largest component of their bucket become centres themselves, in growing
numbers, until each is joined to the rest or has been compared with all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tripmart.llm.common import WordHashes, documents, matching, mixed, numbered, run_hashes, slices, stored
from tripmart.llm.components import components

BANDS, ROWS = 30, 5
#: Bits of an odd sketch, and of the parities of a whole set.
SKETCH, PARITIES = 512, 1024
#: How far below the wanted similarity an estimate may lie; five standard errors.
MARGIN = 0.2

_rng = np.random.default_rng(11)
_XOR = _rng.integers(0, 2**32, (BANDS * ROWS, 1), np.uint32)
_MULTIPLY = _rng.integers(0, 2**31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_set(text: bytes | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the different runs of ``words`` words; A-Z are lower-cased.

    A text with fewer words has one shingle, a text without any has none.
    """
    found = (text or b"").lower().split()
    return np.unique(run_hashes(hashes.of(found), min(words, max(len(found), 1))))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the permutations."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, ((low[start : start + 2048] ^ _XOR) * _MULTIPLY).min(axis=1), out=least)
    return least


def fold(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band values and odd sketches (as signed integers) of rows of MinHash samples."""
    numbered = mixed(samples.astype(np.uint64) + (np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)))
    with np.errstate(over="ignore"):
        bands = mixed(numbered.reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64))
    places = (numbered % np.uint64(SKETCH)).astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH
    odd = np.bincount(places.ravel(), minlength=len(samples) * SKETCH).reshape(-1, SKETCH) & 1
    return bands.view(np.int64), np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Bitmap (as signed integers) in which each shingle of the set has flipped one bit."""
    odd = np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_different_bits(similarity: float) -> int:
    """Most bits in which the sketches of sets with this similarity, less the margin, should differ."""
    changes = 2 * BANDS * ROWS * (1 - max(similarity - MARGIN, 0))
    return int(SKETCH / 2 * (1 - np.exp(-2 * changes / SKETCH))) + 1


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """n_shingles, set_key (null without shingles), bands, odd sketch and parities of each (id, text)."""
    schema = docs.select("id").schema.add("n_shingles", "long").add("set_key", "binary")
    schema = schema.add("bands", ArrayType(LongType())).add("odd", ArrayType(LongType()))
    schema = schema.add("parities", ArrayType(LongType()))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            sets = [shingle_set(text, words, hashes) for text in batch.column(1).to_pylist()]
            lists = *fold(np.array([minhash(s) for s in sets])), np.array([parities(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    *(pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel()) for x in lists),
                ],
                schema.names,
            )

    return docs.mapInArrow(sketch, schema)


def _differing_bits(left: Column, right: Column, bits: int) -> Column:
    return sum((F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(bits // 64)), F.lit(0))


def _may_be_similar(one: Column, two: Column, percent: int) -> Column:
    """Whether the sketches of two classes leave it open that their sets are similar enough."""
    differences = _differing_bits(one["parities"], two["parities"], PARITIES)
    possible = differences * (100 + percent) <= (one["n_shingles"] + two["n_shingles"]) * (100 - percent)
    return possible & (_differing_bits(one["odd"], two["odd"], SKETCH) <= most_different_bits(percent / 100))


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    pairs = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            keep = []
            for text_a, text_b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                one, two = shingle_set(text_a, words, hashes), shingle_set(text_b, words, hashes)
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, pairs.select("a", "b").schema)


def _links(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between classes such that all that are similar hang together."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("centre")).filter("n > 1")
    members = stored(banded.join(shared.select("band", "centre"), "band"), "band-members")
    sketches = nodes.select("node", F.struct("n_shingles", "odd", "parities").alias("sketch"))

    close = _may_be_similar(F.col("sketch"), F.col("centre_sketch"), percent)

    def sketched(rows: DataFrame, name: str) -> DataFrame:
        """Rows of some bands with their sketches, which are too large to be kept once for each band."""
        return rows.join(sketches.withColumnRenamed("sketch", name), "node")

    centres = members.filter("node = centre").select("band", F.col("node").alias("a"))
    tried = centres.select("band", F.col("a").alias("node"))
    labels = links = None
    most = 1
    while True:
        pairs = members.filter("node != centre")
        if labels is not None:
            pairs = members.join(centres.select("band").distinct(), "band", "left_semi").join(labels, "node", "left")
        met = sketched(centres.withColumnRenamed("a", "node"), "centre_sketch").withColumnRenamed("node", "a")
        pairs = sketched(pairs, "sketch").join(met, "band").filter(close & (F.col("node") != F.col("a")))
        if labels is not None:
            pairs = pairs.filter(~F.coalesce("component", "node").eqNullSafe(F.col("centre_component")))
        pairs = pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
        pairs = stored(pairs, "candidate-pairs")
        ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
        found = stored(_confirmed(pairs, matching(texts, ids, ["id"]), words, percent), "near-links")
        links = found if links is None else links.unionByName(found)
        labels = components(links)

        labelled = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        sizes = labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
        main = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
        outside = labelled.join(main.filter("parts > 1"), "band").filter("component != main.component")
        outside = outside.join(tried, ["band", "node"], "left_anti")
        order = Window.partitionBy("band").orderBy("node")
        most *= 4
        chosen = outside.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= most)
        centres = stored(
            chosen.select("band", F.col("node").alias("a"), F.col("component").alias("centre_component")),
            "centres",
        )
        if centres.isEmpty():
            return labels
        tried = tried.unionByName(centres.select("band", F.col("a").alias("node")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by at least ``percent`` of their union.

    Returns id_col, n_shingles, component_id (the smallest id in the group) and
    kept (whether the row has that id), a row for each input row.  Documents without
    words are groups of their own.  Rows without an id can't be named as a group:
    they get the smallest id with equal shingles, or null, and are kept if it is null.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketches = stored(_sketches(texts, words), "sketches")
    classes = (
        sketches.filter("set_key is not null and id is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "odd", "parities")))
    )
    classes = stored(classes, "classes")
    labels = _links(classes, texts, words, percent)
    groups = classes.select("set_key", "node").join(labels, "node", "left")
    groups = groups.select("set_key", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    grouped = sketches.select("id", "n_shingles", "set_key").join(groups, "set_key", "left")
    return grouped.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the row of the smallest id from each group of near-duplicates.

    Of rows that repeat an id one stays; rows without an id come after all others.
    """
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc")[text_col].alias("text"))
    groups = near_duplicates(texts, words, percent, "row", "text").select("row", "component_id")
    ids = rows.select("row", F.col("doc")[id_col].alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    kept = groups.join(ids, "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(documents(spark, folder), words=2)
