"""Helpers shared by the text operators: stored tables, Arrow slices and word hashing."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.sources.layers import shared_root

#: Rows that a task turns into Python objects at once.
SLICE_ROWS = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    Later steps then start from files that survive a lost executor, and a task
    that is run again sees the same rows.  The folder is new on every call and
    stays until the owner of ``spark.checkpoint.dir`` clears it.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/text-tables/{name}-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Most rows of a few numbers that are sent to every task, about 100 MB; more go through a shuffle.
SENT_ROWS = 2_000_000


def matching(rows: DataFrame, stored_keys: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key is among ``stored_keys`` (not among them with left_anti), without moving the rows if the keys are few enough."""
    few = stored_keys.count() <= SENT_ROWS
    return rows.join(F.broadcast(stored_keys) if few else stored_keys, on, how)


def different_texts(rows: DataFrame, groups: list[str], count: int) -> DataFrame:
    """Store up to ``count`` different texts for each value of ``groups``, chosen by hash alone.

    ``rows`` has a column text and the columns in ``groups``.  Copies of a text take one
    place.  Only hashes are compared; the chosen texts are fetched once at the end.
    """
    key = [*groups, "code"]
    coded = rows.dropna().withColumn("code", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy(*groups).orderBy("code"))
    chosen = coded.select(key).distinct().withColumn("place", place).filter(F.col("place") <= count).select(key)
    found = matching(coded, stored(chosen, "sample-keys"), key)
    return stored(found.groupBy(key).agg(F.first("text").alias("text")), "text-sample")


def numbered(docs: DataFrame) -> DataFrame:
    """Store the rows as structs ``doc``, each with a number ``row`` that no other row has."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names, the same on all executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that only ``rows`` texts become Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class WordHashes(dict):
    """64-bit hash of each word seen so far; forgets all words when it holds ``limit``."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, given the words' hashes."""
    runs = max(len(hashes) - length + 1, 0)
    total = np.full(runs, length, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + runs]
    return mixed(total)


class ChunkTables(dict):
    """Remembers a list of integers for each piece of text, to join those of many pieces fast.

    ``make`` gives the list for a piece not met before.  Pieces are forgotten
    between two calls of :meth:`of` once there are more than ``limit``.
    """

    def __init__(self, make: Callable[[str], Iterable[int]], limit: int = 600_000):
        super().__init__()
        self.make = make
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.values_of_all, self.starts, self.lengths = array("i"), array("q"), array("q")

    def __missing__(self, chunk: str) -> int:
        values = self.make(chunk)
        self.starts.append(len(self.values_of_all))
        self.values_of_all.extend(values)
        self.lengths.append(len(self.values_of_all) - self.starts[-1])
        row = self[chunk] = len(self)
        return row

    def of(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The lists of all ``chunks`` one after the other, and the length of each."""
        if len(self) > self.limit:
            self.forget()
        rows = np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks))
        if not len(self.values_of_all):
            return np.zeros(0, np.int32), np.zeros(len(chunks), np.int64)
        lengths = np.frombuffer(self.lengths, np.int64)[rows]
        offsets = np.frombuffer(self.starts, np.int64)[rows] - (np.cumsum(lengths) - lengths)
        places = np.repeat(offsets, lengths) + np.arange(lengths.sum())
        return np.frombuffer(self.values_of_all, np.int32)[places], lengths


def tiled(rows: DataFrame, room: list[str], key: str, size: int) -> DataFrame:
    """Split rooms so that no group of (room, tile) holds many more than ``size`` rows of a kind.

    In a room all rows with ``asks`` meet all rows with ``held``; a row may be both.
    A large room becomes a grid: held rows go to all tiles of their line, asking rows
    to all tiles of their column.  So each pair still meets exactly once.  The flags
    ``held_here`` and ``asks_here`` say what a row is in its tile.  ``key`` tells the
    rows of a room apart.  ``rows`` is read twice.
    """
    sizes = rows.groupBy(room).agg(F.count_if("held").alias("n_held"), F.count_if("asks").alias("n_asking"))
    large = sizes.filter((F.col("n_held") > size) | (F.col("n_asking") > size)).select(
        *room,
        F.greatest(F.lit(1), F.ceil(F.col("n_held") / size)).cast("int").alias("lines"),
        F.greatest(F.lit(1), F.ceil(F.col("n_asking") / size)).cast("int").alias("columns"),
    )

    def place(line, column, held, asks):
        return F.struct(line.alias("line"), column.alias("column"), held.alias("held_here"), asks.alias("asks_here"))

    yes, no, zero = F.lit(True), F.lit(False), F.lit(0)
    own = lambda blocks: F.pmod(F.xxhash64(key), F.col(blocks)).cast("int")
    every = lambda blocks: F.sequence(zero, F.col(blocks) - 1)
    none = F.array().cast("array<struct<line:int,column:int,held_here:boolean,asks_here:boolean>>")
    line = F.when(F.col("held"), F.transform(every("columns"), lambda c: place(own("lines"), c, yes, no))).otherwise(none)
    column = F.when(F.col("asks"), F.transform(every("lines"), lambda r: place(r, own("columns"), no, yes))).otherwise(none)
    whole = F.array(place(zero, zero, F.col("held"), F.col("asks")))
    spots = F.when(F.col("lines").isNull(), whole).otherwise(F.concat(line, column))
    spread = rows.join(large, room, "left").withColumn("spot", F.explode(spots)).drop("lines", "columns")
    return spread.select("*", "spot.*").drop("spot")
