"""Text operators against plain versions over small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import (
    language_id,
    line_dedup,
    near_duplicates,
    nearest,
    packing,
    passage_dedup,
    phrase_index,
    quality,
    sharding,
    token_counts,
)
from tripmart.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, empty and repeated rows."""
    rng = random.Random(1)
    base, passage = _words(rng, 200), _words(rng, 20)
    near = base.split()
    near[50] = "changed"
    texts = [base, base, " ".join(near), _words(rng, 80), f"{_words(rng, 9)} {passage} {_words(rng, 9)}"]
    texts += [f"{passage} {_words(rng, 30)}", None, "", " \n\t ", "one", "ONE", "!?", _words(rng, 30_000)]
    rows = [(i, t, "en" if i % 2 else None, f"site{i}", None, "clash") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "text without an id", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, words=2).collect() if r.doc_id is not None}
    assert [found[i].component_id for i in range(13)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 9, 11, 12]
    assert [i for i in found if not found[i].kept] == [1, 2, 10] or {i for i in found if not found[i].kept} == {1, 2, 10}
    assert found[6].n_shingles == 0 and found[9].n_shingles == 1
    kept = near_duplicates.drop_near_duplicates(docs, words=2)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4


def test_rows_are_dropped_by_row_not_by_id(spark):
    text = _words(random.Random(9), 40)
    rows = [(None, text), (5, text), (3, text), (3, text), (None, "another text"), (None, "another text"), (8, None), (9, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = near_duplicates.drop_near_duplicates(table).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, text), (None, "another text"), (8, None), (9, None)]))
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    clean = phrase_index.drop_contaminated(table, items).collect()
    assert sorted(map(str, map(tuple, clean))) == sorted(map(str, map(tuple, rows[4:])))


def test_near_duplicates_with_unlucky_samples(spark):
    # Of many made-up pairs, the samples of this one differ most from the true similarity of 0.82.
    rng = random.Random(6962)
    words = [f"{rng.getrandbits(32):x}" for _ in range(110)]
    pair = spark.createDataFrame([(1, " ".join(words[:100])), (2, " ".join(words[10:]))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(pair, words=2).collect()} == {1}


def test_parities_show_no_more_differences_than_there_are():
    rng = np.random.default_rng(8)
    for size in (1, 10, 100, 1_000, 10_000):
        one, two = (np.unique(rng.integers(0, 2 * size, size, np.uint64)) for _ in range(2))
        shown = np.bitwise_count((near_duplicates.parities(one) ^ near_duplicates.parities(two)).view(np.uint64)).sum()
        assert shown <= len(np.setxor1d(one, two))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}


def test_passages(docs):
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect() if r.doc_id is not None}
    first = {}
    for i in sorted(texts):
        for s in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][s : s + 13]), i)
    rows = passage_dedup.remove_repeated_passages(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = texts.get(row.doc_id)
        if words is not None:
            gone = {s + k for s in range(len(words) - 12) if first[tuple(words[s : s + 13])] < row.doc_id for k in range(13)}
            assert (row.n_words, row.n_removed) == (len(words), len(gone))
            assert row.kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_lines(spark):
    rows = [(i, f"Own line {i}\n Accept cookies \n\nend {i}", f"site{i % 6}") for i in range(30)]
    rows += [(30, None, "site1"), (31, "Accept cookies", None), (32, "", None), (None, "accept cookies", "site2")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in line_dedup.remove_shared_lines(table, min_sites=6).collect()}
    assert found[0].text == rows[0][1] and found[0].lines_removed == 0
    assert found[7].text == "Own line 7\n\nend 7" and found[7].lines_removed == 1
    assert found[30].text is None and found[31].text == "" and found[None].text == "accept cookies"
    assert all(r.lines_removed == 0 for r in line_dedup.remove_shared_lines(table, min_sites=7).collect())


def test_shards_are_even_and_stable(docs):
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 10_007)
    assert np.ptp(np.bincount(table)) <= 1
    fewer = sharding.lookup_table(names[:-1], 10_007)
    assert (fewer[table != 9] != table[table != 9]).mean() < 0.15
    placed = sharding.assign_shards(docs, ["doc_id"], names)
    assert placed.count() == docs.count() and placed.filter("shard is null").isEmpty()
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 10_000)


def test_language(spark):
    # Made-up training texts in two languages.
    rows = [("the cat and the dog are in the house", "en"), ("der hund und die katze sind in dem haus", "de")] * 5
    model = language_id.fit(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    scores = language_id.ChunkScores(model)
    assert scores.best(b"The dog and a horse")[0] == "en" and scores.best("Die Katzen und Hunde".encode())[0] == "de"
    assert [scores.best(t)[0] for t in (None, b"", b" 12 !?")] == ["und"] * 3
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert language_id.ChunkScores(nothing).best(b"the cat") == ("und", 0.0)


def test_languages_are_told_once_and_few_rows_dropped_in_place(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "o gato sentou no tapete", "pt"), (3, "123", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    told = language_id.predict(F.col("text"), language_id.fit(table))
    known = table.withColumn("found", told).filter("found.lang_pred != 'und'").select("doc_id", "found.lang_pred")
    assert dict(known.collect()) == {1: "en", 2: "pt"}
    assert known._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    items = spark.createDataFrame([(1, "cat sat on")], "item_id long, text string")
    clean = phrase_index.drop_contaminated(table, items)
    assert {r.doc_id for r in clean.collect()} == {2, 3}
    assert "Exchange hashpartitioning" not in clean._jdf.queryExecution().executedPlan().toString()


def test_quality():
    rng = random.Random(2)
    texts = [_words(rng, 60).encode() if i % 2 else b"BUY!! NOW!! " * rng.randint(5, 60) for i in range(160)]
    model = quality.train(texts[:120], [i % 2 for i in range(120)], epochs=4)
    assert np.mean([(quality.probability(model, t) >= 0.5) == i % 2 for i, t in enumerate(texts[120:])]) > 0.95
    assert 0 <= quality.probability(model, b"") <= 1
    assert quality.probability(quality.train([], []), b"any") == 0.5


def test_copies_take_one_place_in_training_samples(spark):
    # Made-up texts; the hash of the copied one is the smallest.
    texts = spark.createDataFrame([(f"word{chr(97 + i)} text",) for i in range(20)], "text string")
    copied, *others = [r.text for r in texts.orderBy(F.xxhash64(F.col("text").cast("binary"))).collect()]
    rows = [(copied, "en", 1)] * 50 + [(text, "en", 0) for text in others]
    rows = [(i, *row) for i, row in enumerate(rows)] + [(None, "no id", "en", 1), (900, None, "en", 1), (901, "no label", "en", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    assert quality.fit(table.drop("quality"), table.select("doc_id", "quality"), sample_rows=20).weights.any()
    copied, *others = [r.text for r in texts.orderBy(F.xxhash64("text")).collect()]
    table = spark.createDataFrame([(copied, "en")] * 50 + [(text, "en") for text in others], "text string, lang string")
    assert len(language_id.fit(table, docs_per_language=20).ngrams) > len(language_id.fit(table.limit(50)).ngrams)


def test_long_texts_take_part_in_training(spark):
    # Made-up texts: only those over 64 KB tell the two labels apart.
    rows = [(i, ("good text " if i % 2 else "BAD!! ") * 12_000, i % 2) for i in range(8)]
    table = spark.createDataFrame([(i, f"{text}{i}", label) for i, text, label in rows], "doc_id long, text string, quality int")
    model = quality.fit(table, table.select("doc_id", "quality"))
    assert quality.probability(model, b"good text " * 50) > quality.probability(model, b"BAD!! " * 50)


def test_prefix_counts():
    counter = token_counts.PrefixCounter(_tokenizer("word_bpe_49k.json"))
    count = lambda text: len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    for text in ["", "the unbelievable story", "don't we'll 'RE", "éa İ ß 12 ½", "a<|endoftext|>b", "漢字 😀!", "  x \ny"]:
        plain = text if "<|" in text else " ".join(map(counter.tokenizer.normalizer.normalize_str, text.split(" ")))
        assert counter.prefixes(text).tolist() == [count(plain[:i]) for i in range(1, len(plain) + 1)]
    assert token_counts.fitting_length(counter.prefixes("the cat sat"), 2) == len("the cat ")


def test_western_words_are_counted_without_the_tokenizer():
    counter = token_counts.PrefixCounter(_tokenizer("word_bpe_49k.json"))
    texts = ["Élan,coração", "großeÀÿ", "naïve's÷2", "d'être..Ñandú"]
    want = [[len(counter.tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)] for text in texts]
    assert counter.chunk(texts[2]) == want.pop(2) and texts.pop(2)
    counter.tokenizer = None
    assert [counter.chunk(text) for text in texts] == want


def test_packing(docs):
    path = _tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, 256).orderBy("sequence_id", "offset").collect()
    end, sequence = 0, None
    for row in rows:
        end, sequence = (0, row.sequence_id) if row.sequence_id != sequence else (end, sequence)
        assert row.offset == end and end + row.length <= 256
        end += row.length
    tokenizer = Tokenizer.from_file(path)
    total = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(row.length for row in rows) == total
    assert len({row.sequence_id for row in rows}) <= -(-total // 256) + 2


def test_encoder_cuts_nowhere_that_matters():
    encoder = packing.DocumentEncoder(_tokenizer("byte_bpe_50k.json"))
    rng = random.Random(3)
    parts = ["a", " ", "  ", "\n", " \n", "\t", "'s", "12", "!", "é", "<|endoftext|>", "\xa0", "\x1c", "漢"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=12))
        assert encoder.encode(text).tolist() == encoder.encode_all(text)


def test_phrases(spark, docs):
    passage = next(r.text for r in docs.collect() if r.doc_id == 5).split()[:20]
    items = [(1, " ".join(passage[3:15])), (2, "One"), (3, None), (4, ""), (5, "not in any document")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in phrase_index.contamination(docs, items).collect() if r.doc_id is not None}
    assert {i: (r.n_hit, r.item_ids) for i, r in found.items() if r.contaminated} == {
        4: (12, ["1"]), 5: (12, ["1"]), 9: (1, ["2"]), 10: (1, ["2"])
    }
    near = phrase_index.find_nearby(phrase_index.build_index(docs), items.filter("item_id = 1"), within=15)
    assert near.count() == 2


@pytest.mark.parametrize("partitions", [1, 3, 20])
def test_reworded_items_are_found_nearby(spark, partitions):
    # Made-up documents: one holds the item with a word replaced and its order changed, two neighbours hold half each.
    rng = random.Random(12)
    item = _words(rng, 12).split()
    changed = ["another", *reversed(item[1:])]
    texts = [_words(rng, 50) for _ in range(20)]
    texts[7] = f"{_words(rng, 40)} {' '.join(changed)} {_words(rng, 40)}"
    texts[12], texts[13] = (f"{' '.join(half)}" for half in (item[:6], item[6:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    docs = docs.repartitionByRange(partitions, "doc_id") if partitions > 1 else docs
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    index = phrase_index.build_index(docs)
    found = phrase_index.find_nearby(index, items, rarest=12).join(index.filter("term is null"), ["shard", "start"])
    assert [(r.id, r.item_id) for r in found.collect()] == [(7, "1")]


def test_nearest(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 16))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest(table.filter("vec_id % 20 = 0"), table, k=10).collect()
    hits = 0
    for i in range(0, 600, 20):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        mine = sorted((r for r in found if r.query_id == i), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 300


def test_nearest_with_uneven_lengths_and_repeated_ids(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 32)) + 2 * rng.standard_normal((30, 32)).repeat(50, axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[3] *= 50
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[40:41] * 30, "vec_id long, embedding array<double>")
    found = nearest.nearest(table.filter("vec_id % 20 = 0"), table).collect()
    hits = 0
    for i in range(0, 1500, 20):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        mine = {r.vec_id for r in found if r.query_id == i}
        assert len(mine) == 20
        hits += len(mine & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.95 * 75 * 20


def test_nearest_returns_all_of_a_small_table(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).standard_normal((15, 64)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert nearest.nearest(table, table).count() == 15 * 14


def test_a_query_far_from_all_vectors_finds_enough(spark):
    # All vectors lie opposite the query, so the cells near it are empty.
    vectors = np.random.default_rng(7).standard_normal((5000, 16)) * 0.01 - np.eye(16)[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    query = spark.createDataFrame([(9000, np.eye(16)[0].tolist())], table.schema)
    found = [r.vec_id for r in nearest.nearest(query, table).orderBy("rank").collect()]
    assert found == np.argsort(-vectors[:, 0])[:20].tolist()


def test_equal_vectors_come_by_id(spark):
    one, other = np.eye(8)[0].tolist(), np.eye(8)[1].tolist()
    table = spark.createDataFrame([(i, one) for i in range(3000)] + [(5000, other)], "vec_id long, embedding array<double>")
    found = nearest.nearest(table.filter("vec_id in (0, 2999, 5000)"), table, k=3).collect()
    assert {(r.query_id, r.rank): r.vec_id for r in found} == {
        (q, rank): i for q, ids in {0: (1, 2, 3), 2999: (0, 1, 2), 5000: (0, 1, 2)}.items() for rank, i in enumerate(ids, 1)
    }


def test_compared_pairs_grow_slower_than_the_square_of_the_rows(spark):
    def compared(groups: int) -> int:
        rng = np.random.default_rng(8)
        vectors = rng.standard_normal((groups, 32)).repeat(40, axis=0) + 0.2 * rng.standard_normal((40 * groups, 32))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        rows = list(enumerate(vectors.tolist()))
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        index, ranges = nearest.build_index(table)
        asked = index.filter("id % 20 = 0").select("id", "vector", "size", F.lit(1.0).alias("norm"), F.lit(0.9).alias("worst"))
        count = lambda rows, name: rows.select("halvings", F.explode("cells").alias("cell")).groupBy("halvings", "cell").agg(F.count("*").alias(name))
        met = count(index, "held").join(count(nearest.visits(asked, ranges), "asking"), ["halvings", "cell"])
        return met.agg(F.sum(F.col("held") * F.col("asking"))).first()[0]

    assert compared(800) < 8**2 / 2.5 * compared(100)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert passage_dedup.remove_repeated_passages(none).isEmpty()
    assert line_dedup.remove_shared_lines(none).isEmpty()
    assert packing.pack_documents(none, _tokenizer("byte_bpe_50k.json")).isEmpty()
    assert phrase_index.contamination(none, items).isEmpty()
    assert nearest.nearest(*[spark.createDataFrame([], "vec_id long, embedding array<double>")] * 2).isEmpty()
