"""Pack tokenised documents into training sequences of a fixed length.

The packing is planned on the histogram of piece lengths alone, whose size does
not depend on the number of documents.  A configuration linear program chooses
how often to use each combination of lengths; multiplicative weights solve it,
and each new combination is the best filling of one sequence under the current
prices, found by dynamic programming.  Rounded down it places nearly all pieces;
best fit places the rest.  Each piece then finds its own place from its rank
among the pieces of its length, so no task sees more than its own rows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.common import ChunkTables, documents, slices, stored, tokenizer_file

#: Rounds of multiplicative weights, each with one new combination.
ROUNDS = 200


#: How a byte-level BPE tokenizer cuts text into words before it merges bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class DocumentEncoder:
    """Token ids of whole texts as a byte-level BPE tokenizer file gives them.

    Text before a space that starts a word is encoded apart from what follows,
    which changes no token, so that ids of repeated words can be remembered.
    New words in Latin letters go through a second encoder over the same
    vocabulary, which is several times as fast on short texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        to_byte = {symbol: bytes([byte]) for byte, symbol in enumerate(_byte_symbols())}
        specials = self.tokenizer.get_added_tokens_decoder()
        ranks = {
            b"".join(map(to_byte.__getitem__, token)): i
            for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
            if i not in specials
        }
        self.latin = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = ChunkTables(self._encode_word)
        self.space_before_space = re.compile(r" (?:\s|$)")

    def _encode_word(self, word: str) -> list[int]:
        if word.isascii() or max(word) < "\u0250":
            return self.latin.encode_ordinary(" " + word)
        return self.encode_all(" " + word)

    def encode_all(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> np.ndarray:
        if any(special in text for special in self.specials):
            return np.array(self.encode_all(text), np.uint32)
        words = re.split(r" (?=\S)", text) if self.space_before_space.search(text) else text.split(" ")
        ids, _ = self.words.of(words[1:])
        return np.concatenate([np.array(self.encode_all(words[0]), np.uint32), ids.astype(np.uint32)])


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


_encoders: dict[str, DocumentEncoder] = {}


def token_pieces(
    docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those longer than ``length``.

    All pieces of a cut document are full but the first, which takes what is over.
    Returns id_col, piece, start, length, ids_crc32 and the piece's number among
    those of its length in the same partition (part, nth).  A null text is empty.
    """
    out = docs.select(id_col).schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long"), ("part", "integer"), ("nth", "long")):
        out = out.add(name, kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_path) or _encoders.setdefault(tokenizer_path, DocumentEncoder(tokenizer_path))
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, 2048):
            origin, rows = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                edges = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    size = end - start
                    origin.append(row)
                    rows.append((piece, start, size, zlib.crc32(ids[start:end].tobytes()), part, seen[size]))
                    seen[size] += 1
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), _PIECE_FIELDS)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(origin)), *columns], out.names)

    return docs.select(id_col, text_col).mapInArrow(cut, out)


_PIECE_FIELDS = pa.schema(
    [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64())]
)


def best_filling(prices: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Lengths that together are worth most and fit in one sequence.

    ``prices`` holds the value of a piece of each length from 0 to the capacity;
    lengths with a limit of 0 don't occur.  Returns the chosen lengths.
    """
    capacity = len(prices) - 1
    sizes = np.flatnonzero(limits[1:]) + 1
    values = prices[sizes]
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, side="right")
        if fitting:
            totals = best[room - sizes[:fitting]] + values[:fitting]
            at = int(totals.argmax())
            if totals[at] > best[room - 1]:
                best[room], choice[room] = totals[at], sizes[at]
                continue
        best[room] = best[room - 1]
    chosen, room = [], capacity
    while room > 0:
        if choice[room]:
            chosen.append(choice[room])
            room -= choice[room]
        else:
            room -= 1
    return np.array(chosen)


def plan_sequences(histogram: np.ndarray, rounds: int = ROUNDS) -> list[tuple[tuple[int, ...], int]]:
    """How to pack pieces, given how many there are of each length (index 0 unused).

    Returns combinations of lengths and how many sequences use each; together
    they hold every piece exactly once.  Their number is bounded by the rounds and
    the capacity, not by the number of pieces.
    """
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan: Counter[tuple[int, ...]] = Counter()
    if left[capacity]:
        plan[(capacity,)] = int(left[capacity])
        left[capacity] = 0
    for combination, use in _fractional(left, rounds):
        needed = np.bincount(combination, minlength=capacity + 1)
        at = needed > 0
        times = min(int(use), int((left[at] // needed[at]).min()))
        if times > 0:
            plan[tuple(sorted(combination.tolist(), reverse=True))] += times
            left -= times * needed
    _best_fit(left, plan)
    return sorted(plan.items(), reverse=True)


def _fractional(demand: np.ndarray, rounds: int) -> list[tuple[np.ndarray, float]]:
    """Combinations and their use in a nearly optimal fractional packing, most used first.

    Prices grow for lengths that the combinations so far serve less than others.
    """
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    capacity = len(demand) - 1
    weights = np.ones(len(sizes))
    served = np.zeros(len(sizes))
    uses: Counter[tuple[int, ...]] = Counter()
    for _ in range(rounds):
        prices = np.zeros(capacity + 1)
        prices[sizes] = weights / demand[sizes]
        combination = best_filling(prices, demand)
        gain = np.bincount(combination, minlength=capacity + 1)[sizes] / demand[sizes]
        # As often as the scarcest of its lengths allows.
        step = 1 / gain.max()
        uses[tuple(combination.tolist())] += step
        served += step * gain
        weights = np.exp(-2 * (served - served.min()))
    # Scaled so that no length is served more than it needs.
    scale = 1 / served.max() if rounds else 0
    return [(np.array(c), use * scale) for c, use in uses.most_common()]


def _best_fit(left: np.ndarray, plan: Counter[tuple[int, ...]]) -> None:
    """Place the pieces in ``left``, longest first, each with the largest that still fit beside it.

    Equal fillings are placed together, so the work follows the number of different lengths.
    """
    for size in range(len(left) - 1, 0, -1):
        while left[size]:
            filling, room, unused = [], len(left) - 1, left.copy()
            while fitting := np.flatnonzero(unused[1 : room + 1]).tolist():
                largest = fitting[-1] + 1
                filling.append(largest)
                unused[largest] -= 1
                room -= largest
            needed = np.bincount(filling, minlength=len(left))
            at = needed > 0
            times = int((left[at] // needed[at]).min())
            plan[tuple(filling)] += times
            left -= times * needed


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length: for each use in a combination, first rank, first sequence, copies in it and offset."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: Counter[int] = Counter()
    first_sequence = 0
    for combination, times in plan:
        offset = 0
        for size, copies in sorted(Counter(combination).items(), reverse=True):
            slots.setdefault(size, []).append((ranks[size], first_sequence, copies, offset))
            ranks[size] += copies * times
            offset += copies * size
        first_sequence += times
    return {size: np.array(rows, np.int64) for size, rows in slots.items()}


def pack(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Add sequence_id and offset to stored rows of :func:`token_pieces`.

    Sequences hold at most ``length`` tokens without gaps.  Reads the pieces more
    than once, so they must come from a stored table.
    """
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = np.zeros(length + 1, np.int64)
    for size, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[size] = n
    slots = _slots(plan_sequences(histogram))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(sizes, ranks):
        found = np.zeros((len(sizes), 2), np.int64)
        sizes, ranks = sizes.to_numpy(), ranks.to_numpy()
        for size in np.unique(sizes):
            rows, at = slots[int(size)], np.flatnonzero(sizes == size)
            first_rank, sequence, copies, offset = rows[np.searchsorted(rows[:, 0], ranks[at], side="right") - 1].T
            nth = ranks[at] - first_rank
            found[at] = np.stack([sequence + nth // copies, offset + nth % copies * size], axis=1)
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    ranked = pieces.join(first, ["length", "part"]).withColumn("place", place("length", F.col("first_rank") + F.col("nth")))
    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    return ranked.select(*kept, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024) -> DataFrame:
    """Token pieces of all documents with their places in sequences of ``length`` tokens.

    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    return pack(stored(token_pieces(docs, tokenizer_path, length), "token-pieces"), length)


def pack_corpus(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the documents table into as few 1024-token sequences as possible."""
    return pack_documents(documents(spark, folder), tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
