"""From raw documents to training batches.

Each stage is a function of (spark, docs, data folder).  ``run`` writes what a stage returns as
Parquet under ``spark.checkpoint.dir`` and gives it to the next, so a restart of a stage never
repeats the ones before.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.jobs import word_tokenizer
from tideline.llm.language_id import UNKNOWN, has_letter, identify_languages, learn_languages
from tideline.llm.length_buckets import pack_tokens
from tideline.llm.shingle_join import near_duplicates
from tideline.llm.source_mix import mix_sources, taken_texts
from tideline.llm.staging import stage


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without letters."""
    model = learn_languages(docs)
    if not model.languages:  # no document is labelled, so every text would count as unknown
        return docs.where(has_letter(F.col("text")))
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest id."""
    kept = near_duplicates(docs).select(F.col("kept_key").alias("row_key")).distinct()
    return (docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(kept, "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select(docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target shares of words."""
    taken = taken_texts(mix_sources(docs)).withColumn("n_chars", F.char_length("text").cast("long"))
    return taken.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into token sequences, in batches of similar length."""
    return pack_tokens(docs, word_tokenizer())


STAGES = [
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), f"corpus-{name}")
    return docs
