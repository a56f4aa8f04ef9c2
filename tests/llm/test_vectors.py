"""Vector searches against brute force, with unusable vectors, ties and repeated vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import graph_search
from tideline.llm.graph_search import nearest_vectors
from tideline.llm.topk_search import highest_products

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    values = np.random.default_rng(2).normal(size=(700, 8)).astype("float32")
    values[100:160] = values[100]
    return values


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(1000, None), (1020, [0.0] * 8), (1100, [1.0] * 7 + [float("nan")]), (1200, [1.0]), (None, [1.0] * 8)]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(*r, "clash") for r in odd]
    return spark.createDataFrame(rows, SCHEMA)


def test_highest_products_are_exact(table, vectors):
    found = highest_products(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    weights = np.vstack([np.floor(64 * vectors.astype(float)), np.zeros(8)]).astype(int)
    ids = np.r_[np.arange(700), 1020]
    expected = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = weights @ weights[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(ids[q], r, ids[i], scores[i]) for r, i in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_neighbours_have_high_recall(table, vectors):
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0, k=10).collect()
    away = np.sqrt(np.square(vectors[:, None].astype(float) - vectors[None].astype(float)).sum(axis=2))
    hits = 0
    for r in found:
        assert r["score"] == pytest.approx(away[r["query_id"], r["vec_id"]])
        best = [i for i in np.lexsort((np.arange(700), away[r["query_id"]])) if i != r["query_id"]][:10]
        hits += r["vec_id"] in best
    assert len(found) == 700 and hits >= 0.95 * len(found)


def test_search_opens_few_points_and_finds_separate_clusters(monkeypatch):
    random = np.random.default_rng(3)
    values = np.repeat(random.normal(size=(200, 16)), 30, axis=0) + random.normal(size=(6000, 16)) * 0.001
    compared = []
    measure = graph_search.distances
    monkeypatch.setattr(graph_search, "distances", lambda a, b: compared.append(b.shape[0] * b.shape[1]) or measure(a, b))
    ids = np.arange(6000)
    index = {name: column[0] for name, column in graph_search.index_shard(ids, values).items()}
    assert sum(compared) < 200 * 6000  # a greedy search for each point compares thousands
    row = index | {"ids": ids.astype("<i8").tobytes(), "vectors": values.astype("<f8").tobytes()}
    query_ids, found, _ = graph_search.search_shard(row, ids[::100], values[::100], 10)
    hits = 0
    for q in ids[::100]:
        away = np.square(values - values[q]).sum(axis=1)
        hits += len(set(found[query_ids == q]) & set(np.argsort(away)[1:11]))
    assert hits >= 0.95 * 600


def test_no_vectors(table):
    assert highest_products(table.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(table.where("vec_id = 1000"), F.lit(True)).count() == 0
