"""Batches of similar-length sequences, with bucket boundaries that minimise padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.source_mix import word_count
from tideline.llm.staging import stage
from tideline.llm.token_counts import token_count
from tideline.llm.tokenizing import one_token_words


def best_boundaries(counts: dict[int, int], buckets: int) -> list[int]:
    """Bucket lengths, at most ``buckets``, that pad the sequences of a histogram least.

    Dynamic programming over the distinct lengths: the best way to cover the first j
    lengths with k buckets extends the best way to cover some first i with k - 1.
    """
    lengths = np.array(sorted(counts), dtype=np.int64)
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum([counts[n] for n in lengths.tolist()])])
    words = np.concatenate([[0], np.cumsum([n * counts[n] for n in lengths.tolist()])])
    best = np.full(len(lengths) + 1, np.inf)
    best[0] = 0
    starts = []
    for _ in range(min(buckets, len(lengths))):
        covered, start = np.full_like(best, np.inf), np.zeros(len(best), dtype=np.int64)
        for j in range(1, len(best)):
            padded = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (words[j] - words[:j])
            start[j] = int(np.argmin(padded))
            covered[j] = padded[start[j]]
        starts.append(start)
        best = covered
    chosen, j = [], len(lengths)
    for start in reversed(starts):
        chosen.append(int(lengths[j - 1]))
        j = start[j]
    return chosen[::-1]


def pack_by_length(docs: DataFrame, sequence_length: int = 2048, buckets: int = 8, budget: int = 65_536,
                   length: Column | None = None, seed: int = 7, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Cut documents into sequences and put these into batches of at most ``budget`` padded units.

    ``length`` is a document's length in the units to pack, words by default.  Documents longer
    than ``sequence_length`` give several sequences.  Returns one row per sequence:

    * ``doc_id``, ``first`` and ``length``: which units of the document it holds;
    * ``padded_length``: its bucket's length, to which the batch pads it;
    * ``batch`` and ``slot``: batches count from 0 in each bucket, slots in each batch.

    Only the last batch of a bucket may be smaller than the budget allows.  A document without
    units gives one row of length 0 with null ``padded_length``, ``batch`` and ``slot``.
    Repeated rows are packed each.  The order within a bucket is random but fixed by ``seed``.
    """
    units = word_count(F.col(text)) if length is None else F.coalesce(length, F.lit(0)).cast("long")
    last = F.greatest(F.ceil(F.col("units") / sequence_length) - 1, F.lit(0))
    pieces = stage(
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.lit(seed), doc_id, text).alias("key"),
                    units.alias("units"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
        .select("doc_id", (F.col("piece") * sequence_length).alias("first"),
                F.least(F.lit(sequence_length), F.col("units") - F.col("piece") * sequence_length).alias("length"),
                F.xxhash64("key", "piece").alias("place")), "sequences")
    # At most one count for each length up to sequence_length.
    counts = {r["length"]: r["n"] for r in pieces.where("length > 0").groupBy("length")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    bounds = best_boundaries(counts, buckets)
    if bounds and bounds[-1] > budget:
        raise ValueError("the budget must hold the longest sequence")
    sizes = {b: sum(n for k, n in counts.items() if a < k <= b) for a, b in zip([0, *bounds], bounds)}
    bucket = F.lit(None).cast("long")
    slices = F.lit(1)
    for b in reversed(bounds):
        bucket = F.when(F.col("length") <= b, F.lit(b)).otherwise(bucket)
        slices = F.when(F.col("length") <= b, F.lit(int(np.ceil(np.sqrt(sizes[b]))))).otherwise(slices)
    placed = (pieces.where("length > 0").withColumn("padded_length", bucket.cast("long"))
              .withColumn("slice", F.pmod("place", slices)))

    # Number a bucket's sequences by slice: about sqrt(n) slices of sqrt(n) rows each.
    before = Window.partitionBy("padded_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("padded_length", "slice").agg(F.count(F.lit(1)).alias("rows"))
               .select("padded_length", "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    own = Window.partitionBy("padded_length", "slice").orderBy("place", "doc_id", "first")
    number = F.col("offset") + F.col("own") - 1
    per_batch = F.floor(F.lit(budget) / F.col("padded_length"))
    packed = (placed.withColumn("own", F.row_number().over(own)).join(offsets, ["padded_length", "slice"])
              .select("doc_id", "first", "length", "padded_length", F.floor(number / per_batch).alias("batch"),
                      (number % per_batch).alias("slot")))
    none = F.lit(None).cast("long")
    return packed.unionByName(pieces.where("length = 0").select(
        "doc_id", "first", "length", none.alias("padded_length"), none.alias("batch"), none.alias("slot")))


def pack_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", **options) -> DataFrame:
    """``pack_by_length`` in tokens: sequences, padding and the batches' budget all count tokens.

    The tokenizer file must be readable at the same path on every executor.
    """
    tokens = token_count(F.col(text), tokenizer_path, tuple(one_token_words(tokenizer_path)))
    return pack_by_length(docs, length=tokens, text=text, **options)
