"""Turn a raw corpus into packed training sequences, one stored stage after the other.

Each stage takes (spark, docs, folder) and works on all documents that the stage
before it kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import language_id, line_dedup, near_duplicates, packing, phrase_index
from tripmart.llm.common import documents, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; the others carry the language found.

    The model learns from the documents' own language labels.  Without any label
    no language can be told, and all documents stay as they are.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("doc"), language_id.predict(F.col("text"), model).alias("found"))
    found = found.filter(F.col("found.lang_pred") != language_id.UNDETERMINED)
    return found.select(F.col("doc").withField("lang", F.col("found.lang_pred")).alias("doc")).select("doc.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many sources share, and documents that lose all their text by it."""
    cleaned = line_dedup.remove_shared_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    cleaned = cleaned.filter(~emptied)
    changed = F.when(F.col("lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed.cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return phrase_index.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all token pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, storing the result of each."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
