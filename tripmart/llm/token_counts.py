"""Exact token counts of every prefix of a text, for a word-level BPE tokenizer.

The table answers how many tokens the first n characters make, and how much of a
text fits a token budget, without encoding anything again.  Counts inside a word
come from a dynamic program over its prefixes: the encoding of a prefix is the
encoding of a shorter one plus one last token that BPE would leave beside it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from tripmart.llm.common import ChunkTables, documents, slices, tokenizer_file

WORD_END = "</w>"
#: Prefixes of words that a task remembers.
REMEMBERED = 1_000_000
#: Lengths of the beginnings of words whose steps are remembered as a whole, longest first.
BEGINNINGS = (9, 6, 4)
_LONG_CONTRACTIONS = frozenset(["'re", "'ve", "'ll"])
#: Text in which a character stays one when it is normalised, and what the tokenizer takes as one word in it.
_WESTERN = re.compile(r"[ -~À-ÖØ-öø-ÿ]*")
_WESTERN_WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
_LINE_BREAK = re.compile(r"\n(?<!\s\n)(?!\s)")


class PrefixCounter:
    """Token counts of prefixes as the tokenizer in ``path`` gives them.

    Expects a BPE model with a word-end suffix, over byte symbols, that drops white
    space.  Special tokens in a text count as one token, as the library does.
    """

    def __init__(self, path: str):
        source = Path(path).read_text()
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        config = json.loads(source)
        self.vocabulary = frozenset(config["model"]["vocab"])
        pairs = (m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        #: By token: rank of the merge that makes it, and its two parts.
        self.made = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        #: By token without word end: whether it occurs so, and the token with word end if there is one.
        self.tails = {
            token: (token in self.vocabulary, final if (final := token + WORD_END) in self.vocabulary else None)
            for token in self.vocabulary | {token.removesuffix(WORD_END) for token in self.vocabulary}
        }
        #: All beginnings of tokens.
        self.heads = {token[:size] for token in self.tails for size in range(len(token) + 1)}
        byte_symbols = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.symbols = {ord(c): byte_symbols(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"}
        self.specials = [t["content"] for t in config["added_tokens"]]
        self.stays = lru_cache(1_000_000)(self._stays)
        self.chunks = ChunkTables(self._with_space)
        self.forget()

    def forget(self) -> None:
        #: By prefix of a word: last token and count inside a longer word, count as a whole word, and
        #: the first place from where a token may reach the end.
        self.solved: dict[str, tuple[str, int, int, int]] = {}
        #: By beginning of a word: what is solved for each of its prefixes.
        self.begun: dict[str, list[tuple[str, int, int, int]]] = {}

    def _stays(self, left: str, right: str) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they meet.

        Undoes the merges that made the two tokens, latest first.  If the parts
        that then face each other would have merged earlier, they don't stay.
        """
        before = len(self.ranks)
        while left:
            if self.ranks.get((left, right), before) < before:
                return False
            made_left, made_right = self.made.get(left, (-1,)), self.made.get(right, (-1,))
            if made_left[0] > made_right[0]:
                before, left = made_left[0], made_left[2]
            elif made_right[0] >= 0:
                # Of equal merges the left one comes first.
                before, right = made_right[0] + 1, made_right[1]
            else:
                break
        return True

    def word(self, symbols: str) -> list[int]:
        """Tokens of each prefix of one word, given as byte symbols, taken as a whole word.

        Words that begin alike share the work: each prefix is solved once.
        """
        solved, heads, tails, stays = self.solved, self.heads, self.tails.get, self.stays
        length, begun = len(symbols), self.begun
        for size in BEGINNINGS:
            if size <= length and (known := begun.get(symbols[:size])):
                rows = known.copy()
                break
        else:
            rows = [("", 0, 0, 0)]
        first_new = len(rows)
        for end in range(first_new, length + 1):
            row = solved.get(prefix := symbols[:end])
            if row is None:
                first = rows[-1][3]
                # What begins no token here begins none further on.
                while symbols[first:end] not in heads:
                    first += 1
                last = inner = whole = None
                for start in range(first, end):
                    if kinds := tails(token := symbols[start:end]):
                        before, tokens, _, _ = rows[start]
                        if last is None and kinds[0] and stays(before, token):
                            last, inner = token, tokens + 1
                        if whole is None and kinds[1] and stays(before, kinds[1]):
                            whole = tokens + 1
                        if last and whole:
                            break
                row = solved[prefix] = last, inner, whole, first
            rows.append(row)
        for size in BEGINNINGS:
            if first_new <= size <= length:
                begun[symbols[:size]] = rows[: size + 1]
        return [row[2] for row in rows[1:]]

    def _words(self, text: str) -> list[tuple[str, int, int]]:
        """Words of normalised text as byte symbols, with start and end."""
        if _WESTERN.fullmatch(text):
            found = _WESTERN_WORD.finditer(text)
            return [(m[0] if text.isascii() else m[0].translate(self.symbols), m.start(), m.end()) for m in found]
        return [(symbols, *span) for symbols, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _ordinary(self, text: str) -> list[int]:
        """Tokens of each prefix of normalised text that holds no special token."""
        if text.isascii() and text.isalpha():
            return self.word(text)
        counts, before = [0] * len(text), 0
        for symbols, start, end in self._words(text):
            whole = self.word(symbols)
            if len(whole) != end - start:
                # A character ends where its last byte does.
                sizes = accumulate(1 if c < "\x80" else len(c.encode()) for c in text[start:end])
                whole = [whole[size - 1] for size in sizes]
            counts[start:end] = [before + n for n in whole] if before else whole
            if symbols in _LONG_CONTRACTIONS:
                # Cut short, it is an apostrophe and a word of one letter.
                counts[start + 1] = before + self.word("'")[-1] + self.word(symbols[1])[-1]
            before += whole[-1]
            if end < len(text):
                counts[end:] = [before] * (len(text) - end)
        return counts

    def chunk(self, text: str) -> list[int]:
        """Tokens of each prefix of a piece of text without spaces."""
        specials = [s for s in self.specials if s in text]
        if not specials:
            return self._ordinary(text.lower() if _WESTERN.fullmatch(text) else self.tokenizer.normalizer.normalize_str(text))
        special = min(specials, key=text.index)
        before, _, after = text.partition(special)
        head = self.tokenizer.normalizer.normalize_str(before)
        # Until it is complete, a special token is ordinary text.
        counts = self._ordinary(head + special)[:-1]
        total = (counts[len(head) - 1] if head else 0) + 1
        return [*counts, total, *(total + n for n in self.chunk(after))]

    def _with_space(self, text: str) -> list[int]:
        if len(self.solved) > REMEMBERED:
            self.forget()
        counts = self.chunk(text)
        return [*counts, counts[-1] if counts else 0]

    def prefixes(self, text: str) -> np.ndarray:
        """Number of tokens of each prefix of the normalised text; spaces add none."""
        # Lower-casing A to Z leaves fewer different pieces and the same tokens.
        lower = text.encode().lower().decode()
        if any(special.lower() in lower for special in self.specials):
            lower = text
        # A single line break counts as a space, and more pieces are alike without it.
        counts, lengths = self.chunks.of(_LINE_BREAK.sub(" ", lower).split(" "))
        totals = counts[np.cumsum(lengths) - 1]
        return (counts + np.repeat(np.cumsum(totals) - totals, lengths))[:-1].astype(np.int32)


def fitting_length(prefix_tokens: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix that makes at most ``budget`` tokens."""
    within = np.flatnonzero(np.asarray(prefix_tokens) <= budget)
    return int(within[-1]) + 1 if len(within) else 0


_counters: dict[str, PrefixCounter] = {}


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, n_bytes and prefix_tokens, one row per input row.

    ``prefix_tokens`` has an element for each space and each character of the
    words between spaces as the tokenizer normalises them.  Null and empty texts have an empty array.  The
    tokenizer file must be readable at that path on every executor.
    """
    out = docs.select(id_col).schema.add("n_bytes", "long").add("prefix_tokens", ArrayType(IntegerType()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(tokenizer_path) or _counters.setdefault(tokenizer_path, PrefixCounter(tokenizer_path))
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            tables = [counter.prefixes(text) for text in texts]
            ends = np.cumsum([0, *map(len, tables)]).astype(np.int32)
            counts = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tables)))
            sizes = pa.array([len(text.encode()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, counts], [id_col, "n_bytes", "prefix_tokens"])

    return docs.select(id_col, text_col).mapInArrow(count, out)


def count_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Size and tokens of every document, and whether the tokens exceed ``limit``."""
    counted = prefix_token_counts(documents(spark, folder), tokenizer_path or tokenizer_file("word_bpe_49k.json"))
    tokens = F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long")
    counted = counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
