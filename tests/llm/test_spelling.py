"""Spelling variants against a comparison of all pairs in plain Python, over made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tripmart.llm import spelling


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(words):
    n = {w: k for w, k in Counter(words).items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if _one_apart(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, n[w], len(near[w]), form[w] or "", n.get(form[w], 0), root(w)) for w in n)


@pytest.mark.parametrize("room,tile", [(1_000, 16_384), (3, 16_384), (1_000, 40)])
def test_variants_equal_all_pairs(spark, monkeypatch, room, tile):
    monkeypatch.setattr(spelling, "ROOM", room)
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(4)
    words = []
    for n in (3_200, 640, 130, 26, 5, 5, 5):
        for stem in ("abcabc", "aaaaaaa", "çaéßabcde", "bcabcabcabca"):
            word = list(stem)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(word))
                word[at : at + 1] = rng.choice([[], [rng.choice("abcé")], [word[at], rng.choice("abc")]])
            words += ["".join(word)] * n
    words += ["".join(rng.choices("ab", k=rng.randint(5, 8))) for _ in range(4_000)] + ["x" * 5_000] * 6 + ["x" * 5_001] * 5
    table = spark.createDataFrame([(w,) for w in words], "word string")
    found = spelling.spelling_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted((r.word, r.n, r.n_near, r.form or "", r.form_n or 0, r.root) for r in found) == _expected(words)


def test_words_of_texts(spark):
    texts = [(1, "Straße ÉTUDES, abcdef1ghijkl short"), (2, None), (3, ""), (4, "Łódźabc abcdefŁghijkl")]
    found = spelling.long_words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, "abcdef"), (1, "ghijkl"), (1, "straße"), (1, "Études"), (4, "abcdef"), (4, "ghijkl")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
