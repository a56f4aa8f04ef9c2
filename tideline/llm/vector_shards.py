"""Vectors in shards of bounded size, and queries sent to every shard in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries in one block.
QUERY_BLOCK = 1024
PACKED = "shard long, ids binary, vectors binary"


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str, nonzero: bool = False) -> tuple[DataFrame, int]:
    """``vec_id`` and ``embedding`` (doubles) of the rows that can be compared, and their dimension.

    Left out are null ids and vectors, vectors with a null or non-finite component, those of
    another dimension than most, and on request zero vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                           F.col(embedding).cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)))
    if nonzero:
        rows = rows.where(F.exists("embedding", lambda x: x != 0))
    dimension = rows.agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    return rows.where(F.size("embedding") == dimension), dimension


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(vectors, "<f8").reshape(len(ids), -1)


def pack(rows: DataFrame, size: int, prepare: Callable | None = None, more: str = "") -> DataFrame:
    """One row for each of the ``shard`` groups of about ``size`` random rows.

    ``prepare`` may turn a shard's ids and vectors into further columns, declared in ``more``.
    """
    shards = max(1, math.ceil(rows.count() / size))

    def packed(group: pa.Table) -> pa.Table:
        ids = group["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        values = group["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
        columns = {"shard": [group["shard"][0].as_py()], "ids": [ids[order].tobytes()], "vectors": [values.tobytes()]}
        return pa.table(columns | (prepare(ids[order], values) if prepare else {}))

    return (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(shards)))
            .groupBy("shard").applyInArrow(packed, PACKED + more))


def search_shards(queries: DataFrame, shards: DataFrame, search: Callable, k: int, score: str,
                  descending: bool) -> DataFrame:
    """The ``k`` best rows of all shards for every query.

    ``search(shard row, query ids, query vectors)`` returns arrays of query ids, vector ids
    and scores, with at least the shard's own best ``k`` for each query.  Every block of
    queries meets every shard once; only the best of each shard are shuffled.
    """
    blocks = pack(queries, QUERY_BLOCK).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    last = shards.agg(F.max("shard")).first()[0]
    blocks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last if last is not None else 0))))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                out = search(row, *unpack(row["query_ids"], row["query_vectors"]))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score") if descending else F.asc("score"), "vec_id")
    return (blocks.join(shards, "shard").mapInArrow(found, f"query_id long, vec_id long, score {score}")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
