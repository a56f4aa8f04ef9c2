"""Groups of texts whose SimHash fingerprints differ in few bits, by pivot distance tables.

A bit of a text's fingerprint is 1 if it is set in over half the hashes of its word n-grams.

Fingerprints that differ in at most three bits agree in three of six bit fields, so they meet
under one of twenty keys.  Under each key, the distances of all fingerprints to reference
fingerprints are computed first.  By the triangle inequality two fingerprints are at least as
far apart as their distances to any reference.  Pairs that differ more than allowed in any
column of the table are discarded, and only the survivors are compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tideline.llm.components import connected_components
from tideline.llm.staging import stage

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_DIFFERING = 3
#: Bits 0 to 10, 11 to 21 and so on: twice as many fields as bits may differ.
FIELD_ENDS = [0, 11, 22, 33, 44, 54, 64]
#: Hashes turned into bits at a time, which bounds the memory that a long text takes.
BLOCK_HASHES = 1 << 14
#: Fingerprints of one key that are compared in one group.
BLOCK_FINGERPRINTS = 2048

_bits = np.arange(64, dtype=np.uint64)
#: Rows of a Hadamard matrix.  Any two fingerprints that differ in d bits differ by at least
#: sqrt(d) in their distance to one of them.  The first row is 0.
REFERENCES = ((np.bitwise_count(_bits[:, None] & _bits).astype(np.uint64) & np.uint64(1)) << _bits).sum(
    axis=1, dtype=np.uint64)


def fingerprint(text: str | None) -> int:
    """The signed 64-bit fingerprint of a whole text; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    # Between single spaces, each n-gram is one slice.
    joined, n = b" ".join(words), min(SHINGLE_WORDS, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    grams = map(slice, [0, *ends[:-n]], (end - 1 for end in ends[n - 1:]))
    counts, total = np.zeros(64, dtype=np.int64), len(words) - n + 1
    for start in range(0, total, BLOCK_HASHES):
        size = min(BLOCK_HASHES, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, grams), repeat(HASH_SEED, size)),
                             np.dtype("<u8"), size)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([fingerprint(t) for t in texts], dtype="int64")


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after ``a`` and ``b`` are linked; a label is the smallest index of its component."""
    while True:
        low = np.minimum(label[a], label[b])
        if np.array_equal(low, label[a]) and np.array_equal(low, label[b]):
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]


def linked_to(group: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For each fingerprint the index of the first one that links lead to within its group.

    Rows come by group, then by distance to the first reference.  Each row is compared with
    the next one, then the one after it, and so on until its group ends or that distance is
    too large.  Rows that are linked already are not compared again.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    label, at, step = np.arange(len(prints)), np.arange(len(prints)), 0
    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        at = at[(group[at + step] == group[at]) & (table[at + step, 0] - table[at, 0] <= MOST_DIFFERING)]
        a = at[label[at] != label[at + step]]
        a = a[(np.abs(table[a] - table[a + step]) <= MOST_DIFFERING).all(axis=1)]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= MOST_DIFFERING]
        if len(a):
            label = join_labels(label, a, a + step)
    return label


def link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each group, from rows sorted by group; a group may span batches."""

    def links(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        first = linked_to(group, prints.view(np.uint64))
        other = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(prints[other]), pa.array(prints[first[other]])], ["a", "b"])

    group, prints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for rows in batches:
        group = np.concatenate([group, rows["group"].to_numpy()])
        prints = np.concatenate([prints, rows["fingerprint"].to_numpy()])
        if len(group):
            whole = np.searchsorted(group, group[-1])
            yield links(group[:whole], prints[:whole])
            group, prints = group[whole:], prints[whole:]
    yield links(group, prints)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a`` - ``b`` that connect all distinct ``fingerprint`` values within reach of each other.

    A key with more than a block of fingerprints is split, and every pair of its blocks is one
    group, so no task gathers an unbounded group.
    """
    fields = [(1 << end) - (1 << start) for start, end in zip(FIELD_ENDS, FIELD_ENDS[1:])]
    masks = [sum(chosen) for chosen in combinations(fields, len(fields) - MOST_DIFFERING)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    # Both sides of the join read the same rows, so Spark shuffles them once.
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).repartition("key")
    shared = (keyed.groupBy("key").agg(F.count("fingerprint").alias("n")).where("n > 1")
              .select("key", F.ceil(F.col("n") / BLOCK_FINGERPRINTS).alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    met = (keyed.join(shared, "key").withColumn("block", block)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                   "fingerprint"))
    ordered = met.repartition("group").sortWithinPartitions("group", F.bit_count("fingerprint"))
    return ordered.mapInArrow(link_groups, "a long, b long").distinct()


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links between fingerprints lead to, the row's own
    included.  Null and empty texts have fingerprint 0 and link like any other.  Repeated rows
    share a component.  A null id takes part, but is a ``component_id`` only where the whole
    group has no other.
    """
    rows = stage(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text)).alias("fingerprint")), "fingerprints")
    distinct = stage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = stage(connected_components(fingerprint_links(distinct)), "fingerprint-components")
    labelled = (distinct.join(linked, F.col("fingerprint") == F.col("node"), "left")
                .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    groups = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    names = labelled.join(groups, "component").select("fingerprint", "component_id")
    return (rows.join(names, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
