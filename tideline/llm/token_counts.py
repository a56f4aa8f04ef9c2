"""Token counts per document, with vocabulary words counted without merging."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.tokenizing import one_token_words, token_counter


def token_count(text: Column, tokenizer_path: str, known: tuple[str, ...]) -> Column:
    """The number of tokens of a text, null counting as empty.

    Words in ``known`` (see ``one_token_words``) count as one token each; only the
    parts of other words go through the tokenizer's merges.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer_path, known)
        for texts in batches:
            yield pd.Series([counter(text) for text in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row of ``docs``.

    Null and empty texts have 0 bytes and 0 tokens.  Repeated rows are counted each.
    Columns of ``docs`` with these three names are replaced.  The tokenizer file must
    be readable at the same path on every executor.
    """
    known = tuple(one_token_words(tokenizer_path))
    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": token_count(F.col(text), tokenizer_path, known),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
