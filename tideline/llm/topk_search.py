"""Exact search for the highest inner products, skipping blocks that cannot hold one.

Dimensions are the terms of a vector and its whole-number components their weights.  A
shard's vectors form blocks; each block knows the largest and smallest weight of every
term.  For a query, the sum of the best weight times the query's own bounds all scores of
a block.  Blocks are scored in the order of their bounds, until these fall below the
query's k-th best score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.staging import stage
from tideline.llm.vector_shards import pack, search_shards, unpack, usable_vectors

SHARD_ROWS = 8192
BLOCK_ROWS = 128
#: Up to here, sums of whole numbers are exact in double precision.
EXACT = 2.0 ** 53


def ranges(ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """An order in which neighbours resemble each other, so that blocks have tight bounds."""
    return np.lexsort((ids, weights[np.arange(len(ids)), np.abs(weights).argmax(axis=1)],
                       np.abs(weights).argmax(axis=1)))


def best_products(ids: np.ndarray, weights: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of each query with rows of other ids; ties to smaller ids."""
    if np.abs(queries).sum(axis=1).max() * np.abs(weights).max(initial=0) >= EXACT:
        weights, queries = weights.astype(np.int64), queries.astype(np.int64)
    order = ranges(ids, weights)
    ids, weights = ids[order], weights[order]
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(weights, starts), np.minimum.reduceat(weights, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), none, dtype=np.int64)
    found = np.zeros((len(queries), k), dtype=np.int64)
    for turn in turns.T:
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), turn] >= scores[:, -1])
        if not len(open_):
            break
        for block in np.unique(turn[open_]):
            rows = open_[turn[open_] == block]
            part = slice(starts[block], starts[block] + BLOCK_ROWS)
            new = (queries[rows] @ weights[part].T).astype(np.int64)
            new[query_ids[rows, None] == ids[None, part]] = none
            both = np.hstack([scores[rows], new])
            names = np.hstack([found[rows], np.broadcast_to(ids[part], new.shape)])
            top = np.lexsort((names, ~both), axis=1)[:, :k]  # ~x falls as x rises, and cannot overflow
            scores[rows], found[rows] = np.take_along_axis(both, top, 1), np.take_along_axis(names, top, 1)
    kept = scores != none
    return np.broadcast_to(query_ids[:, None], kept.shape)[kept], found[kept], scores[kept]


def highest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, vec_id: str = "vec_id",
                     embedding: str = "embedding") -> DataFrame:
    """For every row with ``is_query``, the ``k`` rows of highest inner product.

    Components x count as floor(scale * x).  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; all rows but those with the query's id are candidates, and ties go to
    the smaller ``vec_id``.  Unusable vectors (null, of another dimension, with a null or
    non-finite component) take no part.  A query id that repeats is searched once, with its
    smallest vector; a stored row that repeats can be found as often.
    """
    rows, _ = usable_vectors(vectors, vec_id, embedding)
    weights = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    rows = rows.withColumn("embedding", weights)
    queries = (usable_vectors(vectors.where(is_query), vec_id, embedding)[0]
               .withColumn("embedding", weights).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    shards = stage(pack(rows, SHARD_ROWS), "product-shards")
    return search_shards(queries, shards, lambda row, query_ids, found: best_products(
        *unpack(row["ids"], row["vectors"]), query_ids, found, k), k, "long", descending=True)
