"""Which fields messages have, and of which JSON types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import messages as M

#: Numbers are only told from other types, so they are never converted.
_members = json.JSONDecoder(object_pairs_hook=tuple, parse_int=len, parse_float=len, parse_constant=len, strict=False)
_TYPES = {str: "string", int: "number", bool: "boolean", tuple: "object", type(None): "null"}


def message_fields(text: str) -> set[tuple[str, str]]:
    """Path and type of every member of a JSON object and of the objects inside it.

    An array's elements count as values of its path, however deep arrays are nested.
    """
    found, open_ = set(), [("", _members.decode(text))]
    while open_:
        path, value = open_.pop()
        if isinstance(value, list):
            open_ += [(path, element) for element in value]
            continue
        if path:
            found.add((path[1:], _TYPES[type(value)]))
        if isinstance(value, tuple):
            open_ += [(f"{path}.{name}", member) for name, member in value]
    return found


def count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records and arrival range per field of each batch, which is what gets shuffled."""
    for rows in batches:
        found: dict[tuple, list] = {}
        for topic, arrived, text in rows.itertuples(index=False):
            for field in message_fields(text):
                seen = found.setdefault((topic, *field), [0, arrived, arrived])
                seen[:] = seen[0] + 1, min(seen[1], arrived), max(seen[2], arrived)
        # An escaped half of a surrogate pair has no UTF-8 form.
        yield pd.DataFrame([(topic, path.encode("utf-8", "replace").decode(), kind, *seen)
                            for (topic, path, kind), seen in found.items()],
                           columns=["topic", "path", "type", "n", "first", "last"])


def field_inventory(records: DataFrame) -> DataFrame:
    """Every field of the JSON object messages per topic, path and type.

    ``conflict`` marks paths that a topic also has with another type, null aside.
    """
    texts = M.with_parsed(records).where("_is_object").select("topic", F.unix_micros("timestamp"), "_text")
    counts = texts.mapInPandas(count_fields, "topic string, path string, type string, n long, first long, last long")
    fields = counts.groupBy("topic", "path", "type").agg(
        F.sum("n").alias("records"), F.timestamp_micros(F.min("first")).alias("first_arrival"),
        F.timestamp_micros(F.max("last")).alias("last_arrival"))
    types = F.count_if(F.col("type") != "null").over(Window.partitionBy("topic", "path"))
    return fields.withColumn("conflict", (F.col("type") != "null") & (types > 1))
