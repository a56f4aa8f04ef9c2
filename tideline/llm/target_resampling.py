"""Importance resampling: draw the documents that read most like a target collection.

Runs of one to three words are hashed into buckets.  A bucket's gain is the logarithm of
how much more often the target uses it than the documents do.  A document's weight is the
sum of the gains of its runs.  Gumbel noise on top of the weights turns "take the highest"
into a draw without replacement, in proportion to importance.

The texts of a batch are joined with separators, so one regular expression finds all their
words at once.  The place of each word tells its text, which rules out runs across texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.ordering import with_position
from tideline.llm.shingles import blocks
from tideline.llm.staging import stage

#: Letters, digits and everything beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\0"
LONGEST_RUN = 3
BUCKETS = 10_000
#: Gains, weights and scores are whole thousandths.
SCALE = 1000
ADDED = ["n_features", "weight", "score", "rank"]


def bucketed_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of words in all texts its bucket and its text's index, and each text's number of words."""
    coded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    found = [(m.start(), m.group()) for m in WORD.finditer(SEPARATOR.join(coded))]
    starts = np.array([start for start, _ in found], dtype=np.int64)
    text_of = np.searchsorted(np.cumsum([len(c) + 1 for c in coded]), starts, side="right")
    hashes = [zlib.crc32(word) for _, word in found]
    following = [b" " + word for _, word in found]
    buckets, owners = [np.array(hashes, dtype=np.int64)], [text_of]
    for n in range(1, LONGEST_RUN):
        # A CRC can be carried on, so each longer run only adds its last word.
        hashes = list(map(zlib.crc32, following[n:], hashes))
        inside = text_of[n:] == text_of[:len(hashes)]
        buckets.append(np.array(hashes, dtype=np.int64)[inside])
        owners.append(text_of[n:][inside])
    return np.concatenate(buckets) % BUCKETS, np.concatenate(owners), np.bincount(text_of, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket; at most one row per bucket reaches the Spark driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for rows in batches:
            for block in blocks(rows["text"]):
                total += np.bincount(bucketed_runs(block)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(BUCKETS, dtype=np.int64)
    found = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket from its smoothed share in both collections."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words.

    Returns the columns of ``docs`` but ``text``, for every row, with:

    * ``n_features``: runs of one to three words, repeats counted;
    * ``weight``: the sum of their gains, 0 without any;
    * ``score``: ``weight`` plus noise that depends on ``seed`` and the id alone;
    * ``rank``: 1 for the highest score drawn, and so on; null for rows not drawn.

    Ties go to the smaller id, null ids last.  Null texts have no words.  Repeated rows each take part.
    Without target texts, or documents, gains only reflect the smoothing.  Columns of ``docs``
    with the names above are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [np.zeros((0, 3), dtype=np.int64)]
            for block in blocks(texts):
                buckets, owners, words = bucketed_runs(block)
                weights = np.bincount(owners, gains[buckets], len(block))
                parts.append(np.column_stack([words, np.bincount(owners, minlength=len(block)), weights.astype(np.int64)]))
            yield pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    kept = [c for c in docs.columns if c not in (text, *ADDED)]
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighed = stage(docs.select(*kept, weigh(F.col(text)).alias("_found"),
                                F.floor(-SCALE * F.log(-F.log(chance))).alias("_noise"))
                    .select(*kept, "_found.*", "_noise"), "weights")
    enough = F.col("n_words") >= least_words
    drawn = weighed.where(enough).count() * percent // 100
    scored = weighed.withColumn("score", F.col("weight") + F.col("_noise")).withColumn("_short", ~enough)
    ranked = with_position(scored, F.col("_short").asc(), F.col("score").desc(), F.col(doc_id).asc_nulls_last())
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return ranked.select(*kept, "n_features", "weight", "score", rank.alias("rank"))
