"""Language identification: known words first, then ever shorter character n-grams.

A word that the training texts hold is scored by its log frequency in each
language.  A word they don't hold backs off to its longest character n-grams
that are known, down to single letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import different_texts, documents

UNDETERMINED = "und"
NGRAM = 4
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Scores by language of words and of character n-grams, in the order of ``languages``.

    The size is bounded by the limits given to :func:`fit`, so the model can be
    sent to every task.
    """

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    ngrams: dict[str, tuple[float, ...]]


def fit(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 500,
    max_entries: int = 100_000,
) -> LanguageModel:
    """Learn a model from rows with a text and a language.

    Uses at most ``docs_per_language`` different whole texts of each language, chosen by
    the hash of the text, and keeps the ``max_entries`` words and as many
    n-grams that are most frequent relative to their language.  Rows that lack
    text or language are ignored; without any row the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = different_texts(rows, ["lang"], docs_per_language)
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("entry")
    words = sample.select("lang", word).filter("entry != ''").groupBy("lang", "entry").agg(F.count("*").alias("n"))
    padded = F.concat(F.lit(" "), "entry", F.lit(" "))
    sizes = F.sequence(F.lit(1), F.least(F.lit(NGRAM), F.length(padded)))
    ngram = F.flatten(
        F.transform(
            sizes,
            lambda n: F.transform(F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i: F.substring(padded, i, n)),
        )
    )
    # Lengths are counted apart, so that a score compares n-grams of one length.
    ngrams = (
        words.select("lang", F.explode(ngram).alias("entry"), "n")
        .groupBy("lang", "entry")
        .agg(F.sum("n").alias("n"))
    )
    word_table = _most_frequent(words, F.lit(0), max_entries)
    languages = sorted(word_table["lang"].unique())
    ngram_table = _most_frequent(ngrams, F.length("entry"), max_entries)
    return LanguageModel(languages, _scores(word_table, languages), _scores(ngram_table, languages))


def _most_frequent(counts: DataFrame, kind: Column, limit: int) -> pd.DataFrame:
    """The entries with the largest share of their language and kind, with that total."""
    counts = counts.withColumn("kind", kind)
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    return (
        counts.join(totals, ["lang", "kind"])
        .orderBy((F.col("n") / F.col("total")).desc(), "entry", "lang")
        .limit(limit)
        .toPandas()
    )


def _scores(table: pd.DataFrame, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """Log frequency of each entry in each language, less its mean over the languages."""
    column = {lang: i for i, lang in enumerate(languages)}
    totals = np.ones((table["kind"].max() + 1 if len(table) else 0, len(languages)))
    entries = {entry: i for i, entry in enumerate(table["entry"].unique())}
    counts = np.full((len(entries), len(languages)), 0.5)
    kinds = np.zeros(len(entries), np.int64)
    for lang, entry, n, kind, total in table[["lang", "entry", "n", "kind", "total"]].itertuples(index=False):
        if lang in column:
            counts[entries[entry], column[lang]] += n
            kinds[entries[entry]] = kind
            totals[kind, column[lang]] = total
    if not entries:
        return {}
    scores = np.log(counts / totals[kinds])
    scores -= scores.mean(axis=1, keepdims=True)
    return dict(zip(entries, map(tuple, scores.tolist()), strict=True))


class ChunkScores(dict):
    """Maps a run of letters in UTF-8 to its row of ``table``: scores, then 1 if it has a letter."""

    limit = 600_000
    #: Lower-cases A-Z and turns all other ASCII characters but letters into spaces.
    letters = bytes(c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.width = len(model.languages)
        self.scores = np.array([*model.words.values(), *model.ngrams.values(), (0.0,) * self.width], np.float32)
        self.words = {word: i for i, word in enumerate(model.words)}
        self.ngrams = {ngram: i for i, ngram in enumerate(model.ngrams, len(self.words))}
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.table = np.zeros((1024, self.width + 1), np.float32)
        self.filled = 0
        # Entries that new rows average, their weights, and where each row's begin.
        self.entries: list[int] = []
        self.weights: list[float] = []
        self.starts: list[int] = []
        self.has_letter: list[bool] = []

    def __missing__(self, chunk: bytes) -> int:
        self.starts.append(len(self.entries))
        text = chunk.decode(errors="replace").lower()
        for word in _WORD.findall(text):
            if known := self.known(word):
                self.entries += known
                self.weights += [1 / len(known)] * len(known)
        self.entries.append(-1)
        self.weights.append(0.0)
        self.has_letter.append(any(map(str.isalpha, text)))
        row = self[chunk] = len(self)
        return row

    def known(self, word: str) -> list[int]:
        """The word itself if training texts hold it, else its longest n-grams that they hold."""
        if (own := self.words.get(word)) is not None:
            return [own]
        padded = f" {word} "
        for n in range(min(NGRAM, len(padded)), 0, -1):
            found = map(self.ngrams.get, [padded[i : i + n] for i in range(len(padded) - n + 1)])
            if known := [entry for entry in found if entry is not None]:
                return known
        return []

    def fill(self) -> None:
        """Add the rows of all runs of letters met since the last call."""
        new = len(self.starts)
        while self.filled + new > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        weighted = self.scores[self.entries] * np.array(self.weights, np.float32)[:, None]
        rows = self.table[self.filled : self.filled + new]
        rows[:, :-1] = np.add.reduceat(weighted, self.starts, axis=0)
        rows[:, -1] = self.has_letter
        self.filled += new
        self.entries, self.weights, self.starts, self.has_letter = [], [], [], []

    def best(self, text: bytes | None) -> tuple[str, float]:
        """Likeliest language of a text and its probability."""
        if len(self) > self.limit:
            self.forget()
        chunks = (text or b"").translate(self.letters).split()
        rows = np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks))
        if self.starts:
            self.fill()
        *total, letters = self.table[rows].sum(axis=0, dtype=np.float64)
        if not letters or not total:
            return UNDETERMINED, 0.0
        best = int(np.argmax(total))
        return self.model.languages[best], float(1 / np.exp(np.subtract(total, total[best])).sum())


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and its probability ``score`` for each whole text.

    Null texts, texts without a letter and all texts under a model without
    languages get ``und`` with score 0.  Equal scores go to the language that
    sorts first.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = ChunkScores(model)
        for texts in batches:
            yield pd.DataFrame([scores.best(text) for text in texts], columns=["lang_pred", "score"])

    # Otherwise a filter on the result would run the model a second time for every text.
    return identify.asNondeterministic()(text.cast("binary"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    Documents whose ``crc32(doc_id) % 4`` is 2, and those without an id, are held
    out of the training.  Returns doc_id, held_out, lang_pred and score.
    """
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = fit(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
