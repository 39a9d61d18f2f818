"""Remove passages that an earlier document already holds.

Every run of a fixed number of words is a window.  A document loses the words of
each window that also starts in a document with a smaller id.  Tasks reduce the
windows of their documents to one smallest id for each, so a passage in very many
documents costs one entry for each task.  The entries are dealt out by hash range
as packed arrays, and what comes back to a document are only its repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import WordHashes, documents, run_hashes, slices

WINDOW = 13
SLICE_DOCUMENTS = 1024
#: Text that one hash range stands for; a few million windows.
RANGE_BYTES = 8_000_000


def _packed(values: np.ndarray) -> bytes:
    """Integers by byte position, so that equal high bytes lie together and compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _firsts(windows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows and ids sorted by both, and the smallest id that has the same window."""
    order = np.lexsort((ids, windows))
    windows, ids = windows[order], ids[order]
    new = np.append(True, windows[1:] != windows[:-1])[: len(windows)]
    return windows, ids, ids[np.flatnonzero(new)][np.cumsum(new) - 1]


def _windows(texts: DataFrame, words: int, ranges: int) -> DataFrame:
    """Packed windows of each hash range; repeats already seen inside a task have ranges below 0."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes(300_000)
        edges = np.array([i * (2**64 // ranges) for i in range(1, ranges)], np.uint64)
        for batch in slices(batches, SLICE_DOCUMENTS):
            runs = [run_hashes(hashes.of(text.as_py().split()), words) for text in batch.column(1)]
            owners = np.repeat(batch.column(0).to_numpy(), [len(run) for run in runs])
            windows, ids, first = _firsts(np.concatenate(runs), owners)
            again = ids > first
            # These need no further comparison, so any group will do: each slice takes its own.
            parts = [(-1 - int(windows[0]) % ranges if len(windows) else -1, windows[again], ids[again])]
            once = np.append(True, windows[1:] != windows[:-1])[: len(windows)]
            windows, ids = windows[once], ids[once]
            cuts = [0, *np.searchsorted(windows, edges).tolist(), len(windows)]
            parts += [(i, windows[a:b], ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            parts = [part for part in parts if len(part[1])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part[0] for part in parts], pa.int32()),
                    pa.array([_packed(part[1]) for part in parts], pa.binary()),
                    pa.array([_packed(part[2].astype(np.int64)) for part in parts], pa.binary()),
                ],
                ["range", "windows", "ids"],
            )

    return texts.mapInArrow(collect, "range int, windows binary, ids binary")


def _repeats(entries: pd.DataFrame) -> pd.DataFrame:
    """Windows of one hash range that a smaller id has too; ranges below 0 hold nothing else."""
    windows = np.concatenate([_unpacked(data) for data in entries["windows"]])
    ids = np.concatenate([_unpacked(data) for data in entries["ids"]])
    if entries["range"].iloc[0] < 0:
        return pd.DataFrame({"id": ids, "window": windows})
    windows, ids, first = _firsts(windows, ids)
    return pd.DataFrame({"id": ids[ids > first], "window": windows[ids > first]})


def covered_words(runs: np.ndarray, repeated: np.ndarray, words: int) -> np.ndarray:
    """Which words of a document lie in a repeated window, given the hashes of its windows."""
    starts = np.isin(runs.view(np.int64), repeated)
    change = np.zeros(len(runs) + words, np.int64)
    change[: len(runs)] += starts
    change[words:] -= starts
    return np.cumsum(change)[:-1] > 0


def remove_repeated_passages(docs: DataFrame, words: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every passage of at least ``words`` words that a smaller id already holds.

    Passages are judged on the texts as given, not on what is left of them.
    Returns id_col, n_words, n_removed and the kept words joined by single spaces,
    a row for each input row.  Null texts have no words.  Rows without an id keep
    all their words and make no other row lose any.  Rows that share an id count as
    one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    known = texts.filter("id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    windows = _windows(known, words, size // RANGE_BYTES + 1)
    repeats = windows.groupBy("range").applyInPandas(_repeats, "id long, window long")
    repeated = repeats.groupBy("id").agg(F.collect_list("window").alias("repeated"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes(300_000)
        for batch in slices(batches):
            rows = []
            for text, repeated in zip(batch.column(1), batch.column(2), strict=True):
                found = text.as_py().split()
                kept = found
                if repeated.is_valid:
                    covered = covered_words(run_hashes(hashes.of(found), words), repeated.values.to_numpy(), words)
                    kept = [word for word, hit in zip(found, covered.tolist(), strict=True) if not hit]
                rows.append((len(found), len(found) - len(kept), b" ".join(kept).decode(errors="replace")))
            n_words, n_removed, left = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.string())],
                [id_col, "n_words", "n_removed", "kept_text"],
            )

    schema = docs.select(F.col(id_col).cast("long").alias(id_col)).schema
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept_text", "string")):
        schema = schema.add(name, kind)
    return texts.join(repeated, "id", "left").select("id", "text", "repeated").mapInArrow(clean, schema)


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps without 13-word passages of earlier documents, as a digest."""
    found = remove_repeated_passages(documents(spark, folder))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
