"""Approximate nearest neighbours by beam search in a pruned graph for each shard.

The nearest points of a shard propose themselves as a point's neighbours, found for many
points at once with matrix products.  Pruning keeps the nearest and drops what lies much
nearer to a kept one than to the point, so edges lead in different directions and few steps
reach any place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.staging import stage
from tideline.llm.vector_shards import pack, search_shards, unpack, usable_vectors

#: Rows of a shard.  Every query searches every shard, so large ones save searches.
SHARD_ROWS = 16384
#: Edges of a point, and how much nearer to a kept neighbour a candidate may lie.
DEGREE, RELAXED = 32, 1.2
#: Nearest points that are candidates for a point's edges, and points kept in view while searching.
CANDIDATES, SEARCH_BEAM = 64, 80
#: The first points of a graph, in random order, are where searches begin.
ENTRIES = 2048
#: Points linked, or searched for, at a time.
BATCH = 256


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``points`` to its own list of ``others``."""
    apart = others - points[:, None, :]
    return np.einsum("ijk,ijk->ij", apart, apart)


def nearest_of(wanted: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """About the ``k`` nearest of all ``points`` for each row of ``wanted``, in no order."""
    away = np.square(points).sum(axis=1) - 2 * wanted @ points.T
    return np.argpartition(away, k - 1, axis=1)[:, :k] if k < len(points) else np.tile(np.arange(len(points)), (len(wanted), 1))


def beam_search(points: np.ndarray, graph: np.ndarray, wanted: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points found for each row of ``wanted``, and their squared distances.

    Starts at the nearest entry points.  Each step opens the nearest unopened point in view, for
    all rows at once, until everything in view is open.  Missing entries are -1 at infinite distance.
    """
    n = len(wanted)
    seen = np.zeros((n, len(points) + 1), dtype=bool)
    near = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, dtype=points.dtype)
    opened = np.zeros((n, beam), dtype=bool)
    first = nearest_of(wanted, points[:ENTRIES], min(8, beam))
    near[:, :first.shape[1]], far[:, :first.shape[1]] = first, distances(wanted, points[first])
    seen[np.arange(n)[:, None], first] = True
    seen[:, -1] = True
    while True:
        cost = np.where(opened, np.inf, far)
        pick = cost.argmin(axis=1)
        rows = np.flatnonzero(np.isfinite(cost[np.arange(n), pick]))
        if not len(rows):
            return near, far
        opened[rows, pick[rows]] = True
        new = graph[near[rows, pick[rows]]]
        known = seen[rows[:, None], new]
        seen[rows[:, None], new] = True
        away = np.where(known, np.inf, distances(wanted[rows], points[new]))
        away = np.hstack([far[rows], away])
        best = np.argsort(away, axis=1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(away, best, 1)
        near[rows] = np.take_along_axis(np.hstack([near[rows], new]), best, 1)
        opened[rows] = np.take_along_axis(np.hstack([opened[rows], np.zeros_like(known)]), best, 1)
        near[~np.isfinite(far)] = -1


def pruned(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours for each point in ``of``, from its row of distinct candidates (-1: none)."""
    lists = points[candidates]
    away = np.where((candidates < 0) | (candidates == of[:, None]), np.inf, distances(points[of], lists))
    size = np.square(lists).sum(axis=2)
    between = size[:, :, None] + size[:, None, :] - 2 * lists @ lists.transpose(0, 2, 1)
    kept = np.full((len(of), DEGREE), -1)
    rows = np.arange(len(of))
    for i in range(DEGREE):
        pick = away.argmin(axis=1)
        live = np.isfinite(away[rows, pick])
        if not live.any():
            break
        kept[live, i] = candidates[rows, pick][live]
        away[RELAXED ** 2 * between[rows, pick] <= away] = np.inf
        away[rows, pick] = np.inf
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """A row of neighbours for each point, -1 where there are fewer than DEGREE."""
    n = len(points)
    graph = np.full((n, DEGREE), -1)
    for start in range(0, n, BATCH):
        batch = np.arange(start, min(n, start + BATCH))
        graph[batch] = pruned(points, batch, nearest_of(points[batch], points, CANDIDATES))
    # Chosen neighbours propose the way back; a point that many chose hears the first of them, the nearest.
    place, source = np.nonzero(graph.T >= 0)
    target = graph[source, place]
    one_way = ~(graph[target] == source[:, None]).any(axis=1)
    place, source, target = place[one_way], source[one_way], target[one_way]
    by = np.lexsort((place, target))
    source, target = source[by], target[by]
    turn = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, DEGREE), -1)
    back[target[turn < DEGREE], turn[turn < DEGREE]] = source[turn < DEGREE]
    for start in range(0, n, BATCH):
        batch = np.arange(start, min(n, start + BATCH))
        graph[batch] = pruned(points, batch, np.hstack([graph[batch], back[batch]]))
    return graph


def index_shard(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """The graph over a shard's distinct vectors, in random order, and which of them each row holds."""
    distinct, member = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(7).permutation(len(distinct))
    place = np.argsort(order)
    return {"member": [place[member.ravel()].astype("<i4").tobytes()],
            "graph": [build_graph(distinct[order].astype(np.float32)).astype("<i4").tobytes()]}


def search_shard(row: dict, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest rows that beam search finds in one shard, with exact distances."""
    ids, vectors = unpack(row["ids"], row["vectors"])
    member, graph = np.frombuffer(row["member"], "<i4"), np.frombuffer(row["graph"], "<i4").reshape(-1, DEGREE)
    rows_of = np.argsort(member, kind="stable")  # rows are in ascending order of ids
    first = np.searchsorted(member[rows_of], np.arange(len(graph) + 1))
    points = vectors[rows_of[first[:-1]]]
    small = points.astype(np.float32)
    out = []
    for start in range(0, len(queries), BATCH):
        some = slice(start, start + BATCH)
        near, _ = beam_search(small, graph, queries[some].astype(np.float32), max(SEARCH_BEAM, 2 * k))
        for query_id, query, found in zip(query_ids[some], queries[some], near):
            # Only the k + 1 smallest ids of equal vectors can be among the k nearest other rows.
            rows = np.concatenate([rows_of[first[p]:min(first[p + 1], first[p] + k + 1)] for p in found[found >= 0]])
            rows = rows[ids[rows] != query_id]
            away = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
            best = np.lexsort((ids[rows], away))[:k]
            out.append((np.full(len(best), query_id), ids[rows[best]], away[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """For every row with ``is_query``, about the ``k`` nearest rows by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact distance.  Every
    row is indexed; all but those with the query's id are candidates, and ties go to the
    smaller ``vec_id``.  Unusable vectors (null, zero, of another dimension, with a null or
    non-finite component) take no part.  A query id that repeats is searched once, with its
    smallest vector; a stored row that repeats can be found as often.
    """
    rows, _ = usable_vectors(vectors, vec_id, embedding, nonzero=True)
    queries = (usable_vectors(vectors.where(is_query), vec_id, embedding, nonzero=True)[0]
               .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    shards = stage(pack(rows, SHARD_ROWS, index_shard, ", member binary, graph binary"), "graph-shards")
    return search_shards(queries, shards, lambda row, query_ids, found: search_shard(row, query_ids, found, k),
                         k, "double", descending=False)
