"""Jobs over a folder of tables: each function takes (spark, data folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.fingerprint_groups import fingerprint_groups
from tideline.llm.graph_search import nearest_vectors
from tideline.llm.language_id import identify_languages, learn_languages
from tideline.llm.length_buckets import pack_tokens
from tideline.llm.license_scan import scan_licenses
from tideline.llm.page_text import extract_pages
from tideline.llm.sequence_files import index_sequences, with_corpus_positions, write_sequences
from tideline.llm.shingle_join import near_duplicates
from tideline.llm.source_mix import mix_sources
from tideline.llm.target_resampling import resample
from tideline.llm.token_counts import count_tokens
from tideline.llm.topk_search import highest_products
from tideline.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The lower-casing word BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names, with where its license phrases stand."""
    return scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), F.col("first_phrase").alias("first_word"),
        F.col("last_phrase").alias("last_word"), F.col("phrase_labels").alias("base_labels"), "labels", "score")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences to binary files; where each lies, from reading them back."""
    path = run_dir(spark, "sequences")
    write_sequences(table(spark, data_dir, "documents"), f"{path}/records", word_tokenizer(), end_id=2)
    index = index_sequences(spark, f"{path}/records", f"{path}/index")
    return with_corpus_positions(index).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return count_tokens(table(spark, data_dir, "documents").select("doc_id", "text"), word_tokenizer()).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of similar-length token sequences over all documents."""
    return pack_tokens(table(spark, data_dir, "documents"), word_tokenizer())


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from each document."""
    return mix_sources(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def highest_scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products with every twentieth vector."""
    return highest_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 10 nearest neighbours of every hundredth vector."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, data_dir, "pages")).drop("html")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, those that read like the benchmark more likely than others."""
    drawn = resample(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and its group of documents with almost the same one."""
    return fingerprint_groups(table(spark, data_dir, "documents"))
