"""Resampling, hash-tree proofs and fingerprint groups against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tideline.llm.fingerprint_groups import REFERENCES, fingerprint, fingerprint_groups, fingerprint_links
from tideline.llm.merkle_manifest import build_manifest, check_copies, folded, missing, prove, row_digest
from tideline.llm.target_resampling import BUCKETS, resample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
ODD_TEXTS = ["", None, " \n\t", "a", "Ünder the MIT-License, café's 10,5 €!", "a\x00b \x01 c\x85d e", "日本語 text 한국어",
             "word " * 30_000, "same text\ntwice over", "same text\ntwice over"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["proof", "sum", "Tide", "line", "ÉTÉ", "7", "shore", "boat"]
    return [*ODD_TEXTS, *(" ".join(draw.choices(words, k=draw.randrange(60))) for _ in range(150))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, [None, "b", "a", "é"][i % 4], 1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], (None, "no id", None, None, None, "clash")], SCHEMA)


def runs(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    grams = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(g.encode()) % BUCKETS for g in grams)


def test_draw_of_documents_like_a_target(spark, docs):
    target = ["the proof of the sum", None, "sum proof sum 7"]
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "n_features", "weight", "score", "rank"]
    rows = [(r.doc_id, *runs(r.text)) for r in docs.collect()]
    ours, theirs = sum((c for *_, c in rows), Counter()), sum((runs(t)[1] for t in target), Counter())
    gain = {b: math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + BUCKETS)
                                          / ((ours[b] + 1) * (theirs.total() + BUCKETS)))) for b in ours}
    want = []
    for doc_id, n_words, counts in rows:
        weight = sum(gain[b] * n for b, n in counts.items())
        name = "" if doc_id is None else doc_id
        chance = (int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        want.append((doc_id, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), n_words))
    enough = sorted((w for w in want if w[4] >= 20), key=lambda w: (-w[3], w[0]))
    drawn = enough[:len(enough) * 30 // 100]
    ranked = sorted((tuple(r) for r in found.select("rank", "doc_id", "n_features", "weight", "score").collect() if r[0]))
    assert ranked == [(i + 1, *w[:4]) for i, w in enumerate(drawn)] and len(ranked) > 20
    assert Counter(map(tuple, found.select("doc_id", "n_features", "weight", "score").collect())) \
        == Counter(w[:4] for w in want)


def test_empty_tables(docs):
    none = docs.where("false")
    assert resample(none, none).count() == 0
    assert resample(docs, none).where("rank IS NOT NULL").count() > 0
    assert check_copies(none, "text").count() == 0
    assert fingerprint_groups(none).count() == 0


def joint(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [joint(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_damaged_copies_do_not_verify(docs):
    copy = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = check_copies(docs.withColumn("copy", copy), "copy").collect()
    held = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for r in docs.collect():
        leaves.setdefault(r.source, []).append(
            (r.doc_id is not None, r.doc_id or 0, joint(*map(held, (r.doc_id, r.source, r.lang, r.n_chars, r.text)))))
    subroots = {s: root_of([x[2] for x in sorted(rows)]) for s, rows in leaves.items()}
    root = root_of([subroots[s] for s in (None, "a", "b", "é")])
    assert len(found) == docs.count() and {r.root for r in found} == {root}
    assert {r.subroot for r in found} == set(subroots.values())
    assert Counter(r.leaf for r in found) == Counter(x[2] for rows in leaves.values() for x in rows)
    assert {r.doc_id for r in found if not r.verified} == {2, 8}  # the even ids whose text has a line break


def test_proofs_of_some_leaves_of_a_high_tree(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 3, "big").alias("source"),
                                    row_digest("id").alias("leaf"))
    manifest = build_manifest(rows)
    some = prove(manifest.leaves.where("doc_id IN (0, 4, 5, 2500, 4999)"), manifest.nodes)
    leaves = [joint(f"{len(str(i))}:{i}") for i in range(5000)]
    want = root_of([root_of(leaves[:4]), root_of(leaves[4:])])
    got = some.select("doc_id", "root", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(map(tuple, got)) == [(i, want, want) for i in (0, 4, 5, 2500, 4999)]


def test_only_missing_nodes_are_fetched():
    assert sorted(missing({0, 1, 2, 4}, 10)) == [(0, 3), (0, 5), (1, 2), (2, 1)]
    assert list(missing({0}, 1)) == []


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    prints, label = np.array(prints, dtype=np.uint64), np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    while True:
        low = np.where(near, label, len(label)).min(axis=1)
        if (low == label).all():
            return label.tolist()
        label = low


def test_fingerprint_groups(docs):
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    assert [fingerprint(r.text) % (1 << 64) for r in rows] == prints
    label = components(prints)
    first = {c: min(r.doc_id for r, own in zip(rows, label) if own == c and r.doc_id is not None)
             for r, c in zip(rows, label) if r.doc_id is not None}
    found = fingerprint_groups(docs).collect()
    assert Counter(map(tuple, found)) == Counter((r.doc_id, f"{p:016x}", first.get(c)) for r, p, c in zip(rows, prints, label))


def test_links_within_a_large_group(spark):
    draw = random.Random(3)
    flipped = lambda x, bits: x ^ sum(1 << b for b in draw.sample(range(64), bits))
    centre = draw.getrandbits(64)
    prints = list({*(flipped(centre, draw.randrange(7)) for _ in range(5000)), *(draw.getrandbits(64) for _ in range(200))})
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert all((a ^ b) % (1 << 64) for a, b in links) and len(links) < 40 * len(prints)
    parent = {p: p for p in signed}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        parent[max(top(a), top(b))] = min(top(a), top(b))
    got, want = [top(p) for p in signed], components(prints)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_references_tell_distant_fingerprints_apart():
    draw = np.random.default_rng(1).integers(0, 1 << 63, (2, 300), dtype=np.uint64)
    a, b = (np.bitwise_count(x[:, None] ^ REFERENCES).astype(int) for x in draw)
    apart = np.bitwise_count(draw[0] ^ draw[1])
    assert (np.abs(a - b).max(axis=1) <= apart).all() and (np.abs(a - b).max(axis=1) ** 2 >= apart).all()
