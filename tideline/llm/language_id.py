"""Language identification with a string kernel.

Two texts are alike as far as they share character n-grams of one to three characters,
counted by presence and divided by the geometric mean of their numbers of n-grams (a
blended-spectrum presence kernel).  Kernel ridge regression, one language against the
rest, is fitted through landmarks (Nyström).  Because the kernel is an inner product of
presence vectors, landmarks and regression fold into one weight matrix, so texts are
scored by a product of their presence matrix with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: n-grams are hashed into this many slots.
SLOTS = 1 << 15
LONGEST_GRAM = 3
#: Characters read at a time and texts scored at a time, which bounds the memory of a task.
BLOCK_CHARS = 1 << 20
BLOCK_TEXTS = 256
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray


def mark_grams(text: str, slots: np.ndarray) -> None:
    """Set the slots of all n-grams of a text, case ignored."""
    for start in range(0, len(text), BLOCK_CHARS):
        block = text[start:start + BLOCK_CHARS + LONGEST_GRAM - 1].lower()
        chars = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), "<u4")
        grams = np.zeros(len(chars) + 1, dtype=np.uint32)
        for n in range(min(LONGEST_GRAM, len(chars))):
            grams = grams[:-1] * np.uint32(0x9E3779B1) + chars[n:] + np.uint32(n + 1)
            slots[(grams * np.uint32(0x85EBCA6B)) >> np.uint32(17)] = 1


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text, divided by its length, so products of rows are kernel values."""
    found = np.zeros((len(texts), SLOTS), dtype=np.uint8)
    for row, text in zip(found, texts):
        mark_grams(text, row)
    norms = np.sqrt(np.maximum(found.sum(axis=1, dtype=np.int64), 1))
    return found.astype(np.float32) / norms[:, None].astype(np.float32)


def fit(texts: list[str], languages: list[str], landmarks: int = 400, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on the span of evenly spaced landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((SLOTS, 0), dtype=np.float32))
    order = sorted(range(len(texts)), key=lambda i: (languages[i], texts[i]))
    wanted = np.where(np.array([languages[i] for i in order])[:, None] == np.array(names), 1.0, -1.0)
    chosen = presence([texts[order[i]] for i in
                       np.unique(np.linspace(0, len(order) - 1, min(landmarks, len(order))).astype(int))])
    near = np.concatenate([presence([texts[i] for i in order[start:start + BLOCK_TEXTS]]) @ chosen.T
                           for start in range(0, len(order), BLOCK_TEXTS)]).astype(np.float64)
    among = (chosen @ chosen.T).astype(np.float64)
    left = near.T @ near + ridge * len(order) * among + 1e-6 * np.eye(len(chosen))
    return LanguageModel(names, (chosen.T @ np.linalg.solve(left, near.T @ wanted)).astype(np.float32))


def learn_languages(labelled: DataFrame, per_language: int = 400, doc_id: str = "doc_id", text: str = "text",
                    lang: str = "lang", seed: int = 7) -> LanguageModel:
    """Fit a model to about ``per_language`` random rows of each language (all rows, if fewer).

    Rows with a null text or language are left out.  The sample is bounded, so it is read
    to the Spark driver and the model is fitted there.  The same rows give the same model.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r["count"] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return fit([], [])
    shares = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    chance = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance < F.element_at(shares, F.col(lang))).select(text, lang).collect()
    return fit([r[0] for r in sample], [r[1] for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the whole text alone.

    A null text, a text without letters, or a model without languages gives ``und`` and 0.
    Existing columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            best, score = [], []
            for start in range(0, len(texts), BLOCK_TEXTS):
                block = [t or "" for t in texts.iloc[start:start + BLOCK_TEXTS]]
                values = presence(block) @ model.weights
                best += [model.languages[i] for i in values.argmax(axis=1)]
                score += np.clip((values.max(axis=1) + 1) / 2, 0, 1).tolist()
            yield pd.DataFrame({"lang_pred": best, "score": score})

    kept = docs.select(*(c for c in docs.columns if c not in ("lang_pred", "score")))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return kept.select("*", nothing["lang_pred"].alias("lang_pred"), nothing["score"].alias("score"))
    found = F.when(has_letter(F.col(text)), F.col("_found")).otherwise(nothing)
    return (kept.withColumn("_found", predict(F.col(text))).withColumn("_found", found)
            .select(*kept.columns, "_found.lang_pred", "_found.score"))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
