"""Find test items in training documents through a positional inverted index.

The index is a stored table.  Its shards are runs of documents; for each term of a
shard a row holds the ascending positions of the term, and a row for each document
says where its words begin.  One position lies unused between two documents, so
no phrase reaches from one into the next.  A search reads only the lists of test
terms.  It starts from the rarest term of a phrase and keeps the places where the
lists of the other terms, shifted by their offsets, agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import WordHashes, documents, matching, numbered, slices, stored

SHARD_DOCUMENTS = 4096
#: Test items that are searched for at once; more are searched in several passes.
BLOCK_ITEMS = 20_000
#: Lower-cases A-Z and turns all ASCII characters but letters and digits into spaces.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Words of letters, digits and all characters beyond ASCII; A-Z are lower-cased."""
    return (text or b"").translate(_WORDS).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the index of whole texts.

    Term rows have shard, term (a hash) and positions (32-bit integers).  Document
    rows have shard, id, start and n_words, and no term.  Null and empty texts have
    a document row with 0 words.
    """
    schema = docs.select(F.col(id_col).alias("id")).schema.add("start", "integer").add("n_words", "integer")
    schema = schema.add("shard", "long").add("term", "long").add("positions", "binary")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        shard = TaskContext.get().partitionId() << 32
        for batch in slices(batches, SHARD_DOCUMENTS):
            parts = [hashes.of(terms_of(text.as_py())) for text in batch.column(1)]
            lengths = np.array([len(part) for part in parts], np.int32)
            starts = np.cumsum(lengths + 1, dtype=np.int32) - lengths - 1
            terms = np.concatenate(parts)
            places = np.arange(len(terms), dtype=np.int32) + np.repeat(np.arange(len(parts), dtype=np.int32), lengths)
            order = np.argsort(terms, kind="stable")
            terms, places = terms[order], places[order]
            first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, np.int64)
            edges = (np.append(first, len(terms)) * 4).astype(np.int32)
            lists = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(places)])
            none = lambda kind, n=len(first): pa.nulls(n, kind)
            rows = len(parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(starts), pa.array(lengths), pa.array(np.full(rows, shard)), none(pa.int64(), rows), none(pa.binary(), rows)],
                schema.names,
            )
            yield pa.RecordBatch.from_arrays(
                [none(batch.schema.types[0]), none(pa.int32()), none(pa.int32()), pa.array(np.full(len(first), shard)), pa.array(terms[first].view(np.int64)), lists],
                schema.names,
            )
            shard += 1

    return stored(docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(index, schema), "phrase-index")


class Postings:
    """Position lists of one shard, by term, and where its documents start."""

    def __init__(self, lists: dict[int, np.ndarray], starts: np.ndarray):
        self.lists = lists
        self.starts = starts

    def document(self, places: np.ndarray) -> np.ndarray:
        """Number of the document, within the shard, that each place lies in."""
        return np.searchsorted(self.starts, places, side="right") - 1

    def phrase(self, terms: list[int]) -> np.ndarray:
        """Where the terms occur one after the other."""
        if not all(term in self.lists for term in terms):
            return np.zeros(0, np.int64)
        rarest_first = sorted(range(len(terms)), key=lambda i: len(self.lists[terms[i]]))
        found = self.lists[terms[rarest_first[0]]] - rarest_first[0]
        for offset in rarest_first[1:]:
            if not len(found):
                break
            found = found[self._neighbours(found + offset, terms[offset])[0] == found + offset]
        return found

    def near(self, terms: list[int], within: int, missing: int = 0) -> np.ndarray:
        """Where one of the first terms stands with the others at most ``within`` words away, in one document.

        Up to ``missing`` of the terms may lack, so one of the first ``missing`` + 1 is always there.
        """
        anchors = [self.lists[term] for term in terms[: missing + 1] if term in self.lists]
        places = np.unique(np.concatenate([np.zeros(0, np.int64), *anchors]))
        close = np.zeros(len(places), np.int64)
        for term in terms:
            if term in self.lists:
                close += np.any([
                    (np.abs(found - places) <= within) & (self.document(found) == self.document(places))
                    for found in self._neighbours(places, term)
                ], axis=0)
        return places[close >= len(terms) - missing]

    def _neighbours(self, places: np.ndarray, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest positions of the term from each place on and before it."""
        held = self.lists[term]
        after = np.searchsorted(held, places)
        return held[np.minimum(after, len(held) - 1)], held[np.maximum(after - 1, 0)]


def find_phrases(index: DataFrame, items: DataFrame, words: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every place where ``words`` consecutive words of an item occur in a document.

    An item with fewer words must occur as a whole; one without words never does.
    Returns shard and start of the document, item_id as a string, and the first
    and last word of the match, counted from 0 in the document.  Overlapping
    matches of one item are joined.
    """

    def search(postings: Postings, terms: list[int]) -> np.ndarray:
        size = min(words, len(terms))
        found = [postings.phrase(terms[i : i + size]) for i in range(len(terms) - size + 1 if size else 0)]
        starts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
        new = np.append(True, np.diff(starts) > size)[: len(starts)]
        last = np.append(new[1:], True)[: len(starts)]
        return np.stack([starts[new], starts[last] + size - 1], axis=1)

    return _search(index, items, search, id_col, text_col)


def find_nearby(
    index: DataFrame,
    items: DataFrame,
    rarest: int = 5,
    within: int = 30,
    missing: int = 1,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Places where the ``rarest`` least frequent terms of an item stand close together, in any order.

    Finds reworded items that share no long phrase.  Terms are ranked by their
    number in the whole index; ``missing`` of them may lack, but none of an item
    with fewer than ``rarest`` different terms.  Returns the same columns as
    :func:`find_phrases`; first and last word are those of the rarest terms found,
    and places at most ``within`` words apart are joined.
    """

    def choose(terms: list[int], counts: dict[int, int]) -> list[int]:
        return sorted(set(terms), key=lambda term: (counts.get(term, 0), term))[:rarest]

    def search(postings: Postings, terms: list[int]) -> np.ndarray:
        places = postings.near(terms, within, missing if len(terms) == rarest else 0) if terms else np.zeros(0, np.int64)
        apart = (np.diff(places) > within) | (np.diff(postings.document(places)) > 0)
        new = np.append(True, apart)[: len(places)]
        last = np.append(apart, True)[: len(places)]
        return np.stack([places[new], places[last]], axis=1)

    return _search(index, items, search, id_col, text_col, choose)


def _search(index: DataFrame, items: DataFrame, search, id_col: str, text_col: str, choose=None) -> DataFrame:
    """Run ``search`` for each item and shard, on the terms that ``choose`` takes by their number in the index."""
    spark = index.sparkSession
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator()
    hashes = WordHashes()
    found = None
    for block in batched(rows, BLOCK_ITEMS):
        wanted = [(item, hashes.of(terms_of(text and bytes(text))).view(np.int64).tolist()) for item, text in block if item is not None]
        terms = spark.createDataFrame(pd.DataFrame({"term": sorted({t for _, ts in wanted for t in ts})}, dtype="int64"))
        lists = index.join(F.broadcast(terms), "term", "left_semi")
        if choose:
            counts = dict(lists.groupBy("term").agg(F.sum(F.length("positions") / 4)).toLocalIterator())
            wanted = [(item, choose(ts, counts)) for item, ts in wanted]
        lists = lists.unionByName(index.filter("term is null"))
        # Nulls would turn the terms into floating-point numbers.
        lists = lists.select("shard", "start", F.coalesce("term", F.lit(0)).alias("term"), "positions")
        matches = lists.groupBy("shard").applyInPandas(_shard_search(wanted, search), "shard long, start int, item_id string, first int, last int")
        found = matches if found is None else found.unionByName(matches)
    return found if found is not None else spark.createDataFrame([], "shard long, start int, item_id string, first int, last int")


def _shard_search(wanted: list[tuple[str, list[int]]], search):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        held = rows[rows["positions"].notna()]
        # Read as 64-bit integers: positions of neighbours may be below 0.
        lists = {int(t): np.frombuffer(p, np.int32).astype(np.int64) for t, p in zip(held["term"], held["positions"])}
        starts = np.sort(rows.loc[rows["positions"].isna(), "start"].to_numpy(np.int64))
        postings, found = Postings(lists, starts), []
        for item, terms in wanted:
            for first, last in search(postings, terms).tolist():
                start = int(starts[postings.document(first)])
                found.append((rows["shard"].iloc[0], start, item, first - start, last - start))
        return pd.DataFrame(found, columns=["shard", "start", "item_id", "first", "last"])

    return run


def contamination(docs: DataFrame, items: DataFrame, words: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of each document repeats test items.

    Returns, for each input row, id_col, n_words, n_hit (words inside a match),
    item_ids (sorted, each once) and contaminated.
    """
    index = build_index(docs, id_col, text_col)
    covered = F.flatten(F.collect_list(F.sequence("first", "last")))
    hits = find_phrases(index, items, words).groupBy("shard", "start").agg(
        F.size(F.array_distinct(covered)).alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    texts = index.filter("term is null").select("id", "shard", "start", "n_words").join(hits, ["shard", "start"], "left")
    return texts.select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, words: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a passage of a test item, whether or not they have an id."""
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc")[text_col].alias("text"))
    hit = stored(contamination(texts, items, words, "row", "text").filter("contaminated").select("row"), "contaminated-rows")
    return matching(rows, hit, ["row"], "left_anti").select("doc.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ten words that documents share with the benchmark table."""
    found = contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
