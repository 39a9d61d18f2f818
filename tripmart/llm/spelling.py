"""Group spelling variants: words that one inserted, deleted or replaced letter tells apart.

A word that is rare beside a near word is taken for a variant of it.  Near words are
found through a bit-sliced index.  For each place and letter it holds a bitset, with
a bit for each word that has the letter there.  While a word is read letter by
letter, four bitsets keep track of all words at once: those that agree so far and
those with one letter replaced, left out or added, whose places are shifted by one.

If one letter tells two words apart, either their first or their last halves are
equal.  So words meet in rooms by the hash of a half, not all with all.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import stored, tiled

#: Runs of letters, accented ones of Latin-1 included.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that a room should hold, and most that meet in one tile of a larger one.
ROOM, TILE = 1_000, 16_384


def long_words(docs: DataFrame, min_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each run of at least ``min_length`` letters in whole texts, A-Z lower-cased: id_col and word."""
    runs = F.regexp_extract_all(text_col, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Number of near words of each asking word, and the most frequent of them.

    The room is for words of ``base`` letters and those with one more.  On side 0 only
    pairs with equal first halves count, on side 1 all others.
    """
    base, side = int(rows["base"].iloc[0]), rows["side"].iloc[0]
    held = rows[rows["held_here"]].sort_values(["n", "word"], ascending=[False, True])
    words, counts = held["word"].tolist(), held["n"].tolist()
    having: defaultdict[int, dict[str, int]] = defaultdict(dict)
    short = 0
    for at, word in enumerate(words):
        bit = 1 << at
        short |= bit if len(word) == base else 0
        for place, letter in enumerate(word):
            column = having[place]
            column[letter] = column.get(letter, 0) | bit
    everything, none = (1 << len(words)) - 1, {}
    found = []
    for word in rows.loc[rows["asks_here"], "word"]:
        same, replaced, left_out, added, halves = everything, 0, 0, 0, everything
        before, here = none, having.get(0, none)
        for place, letter in enumerate(word):
            after = having.get(place + 1, none)
            left_out = left_out & before.get(letter, 0) | same
            added = (added | same) & after.get(letter, 0)
            agreeing = same & here.get(letter, 0)
            replaced = replaced & here.get(letter, 0) | same ^ agreeing
            same, before, here = agreeing, here, after
            if place + 1 == base // 2:
                halves = same
            if not (same or replaced or left_out or added):
                break
        near = replaced & short | (added | same) & ~short if len(word) == base else left_out & short
        near &= ~halves if side else halves
        if near:
            best = (near & -near).bit_length() - 1
            found.append((word, near.bit_count(), counts[best], words[best]))
    return pd.DataFrame(found, columns=["word", "n_near", "near_n", "near"])


def near_words(vocabulary: DataFrame, min_length: int = 6) -> DataFrame:
    """For each word with near words: how many there are, and the most frequent with its count.

    ``vocabulary`` is a stored table with each word once and its count n.  Ties go to
    the word that comes first in code-point order.  Returns word, n_near, near_n and near.
    """
    buckets = vocabulary.count() // ROOM + 1
    length = F.char_length("word")

    def rooms(base):
        half = F.floor(base / 2).cast("int")
        pieces = (F.substring("word", F.lit(1), half), F.substring("word", half + 1, length))
        # The last halves of words with a letter more start one place later.
        pieces = (pieces[0], F.substring("word", half + 1 + length - base, length))
        bucket = lambda piece: F.pmod(F.xxhash64(piece), F.lit(buckets)).cast("int")
        return [F.struct(base.alias("base"), F.lit(side).alias("side"), bucket(p).alias("bucket")) for side, p in enumerate(pieces)]

    entered = F.filter(F.array(*rooms(length), *rooms(length - 1)), lambda room: room.base >= min_length)
    rows = vocabulary.select("word", "n", F.explode(entered).alias("room")).select("word", "n", "room.*")
    rows = rows.withColumns({"held": F.lit(True), "asks": F.lit(True)})
    room = ["base", "side", "bucket"]
    found = tiled(rows, room, "word", TILE).groupBy(*room, "line", "column")
    found = found.applyInPandas(_near_words, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Group the words of a corpus by the spelling that they most likely stand for.

    ``words`` has a row with a column word for each occurrence.  Words of fewer than
    ``min_length`` letters or ``min_count`` occurrences are left out.  A word's form is
    its most frequent near word, if that is at least ``times`` (above 1) as frequent.
    Returns word, n, n_near, form and form_n (null without a form) and root, the last
    word that forms lead to, which is the word itself if it has none.
    """
    counts = words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.filter(F.col("n") >= min_count), "vocabulary")
    known = vocabulary.join(near_words(vocabulary, min_length), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    known = known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(is_form, F.col(c)).alias(f) for c, f in (("near", "form"), ("near_n", "form_n")))
    )
    known = stored(known, "spelling-forms")
    roots = known.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each round follows the forms twice as far.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.filter("onward is not null").isEmpty():
            break
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
