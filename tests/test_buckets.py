"""Storage buckets against an independent Murmur3 written here."""

import random
from tideline.plans import table_jobs as tbl

MASK = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k(k):
    k = (k * 0xCC9E2D51) & MASK
    k = _rotl(k, 15)
    return (k * 0x1B873593) & MASK


def _mix_h(h, k):
    h ^= k
    h = _rotl(h, 13)
    return (h * 5 + 0xE6546B64) & MASK


def murmur3_long(value, seed=0):
    """32-bit Murmur3 of a 64-bit integer as 8 little-endian bytes."""
    v = value & 0xFFFFFFFFFFFFFFFF
    h = _mix_h(seed, _mix_k(v & MASK))
    h = _mix_h(h, _mix_k(v >> 32))
    h ^= 8
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def expected_bucket(value, n=2):
    return None if value is None else (murmur3_long(value) & 0x7FFFFFFF) % n


def test_independent_hash_matches_known_values():
    assert [murmur3_long(v) for v in (34, 0, 1, -1)] == [2017239379, 1669671676, 1392991556, 1651860712]


def test_year_bucket_table_layout_and_quarantine(spark, sf0001):
    out = tbl.people_year_bucket_table(spark, sf0001).collect()
    source = tbl.people(spark, sf0001).collect()
    kept = [r for r in source if r["id"] is not None and r["age"] is not None]
    assert sorted((r["id"], r["name"], r["age"], r["ts"]) for r in out) == \
        sorted((r["id"], r["name"], r["age"], r["ts"]) for r in kept)
    for r in out:
        assert r["id_bucket"] == expected_bucket(r["id"])
        assert r["ts_year"] == (r["ts"].year if r["ts"] is not None else None)
