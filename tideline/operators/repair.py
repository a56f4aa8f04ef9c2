"""Repairing quarantined messages whose faults have one clear remedy."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import messages as M
from ..functions.timecols import instant_millis
from .encode import MESSAGE_KEYS
from .parse import parse_events


def named_alike(fields: Column, name: str) -> Column:
    """The value of ``name``, or of the first field that differs only in the case of A to Z; null and missing are passed over."""
    same = lambda key: F.translate(key, ascii_uppercase, ascii_lowercase) == name.lower()
    alike = F.filter(F.array_sort(F.map_keys(fields)), lambda key: same(key) & ~M.is_absent(fields[key]))
    return F.when(~M.is_absent(fields[name]), fields[name]).otherwise(fields[F.get(alike, F.lit(0))])


def repaired_events(quarantined: DataFrame) -> DataFrame:
    """Event rows, with partition and offset, of the records that are valid once repaired.

    A missing or null field is taken from one whose name differs only in case, and an event time
    that is still missing becomes the arrival time.  The result is checked like any other message.
    """
    objects = (M.with_parsed(quarantined).where("_is_object")
               .withColumn("_fields", F.try_variant_get("_v", F.lit("$"), "map<string,variant>")))
    named = objects.select("topic", "partition", "offset", "timestamp",
                           *(named_alike(F.col("_fields"), name).alias(name) for name in MESSAGE_KEYS))
    arrived = instant_millis("timestamp").cast("variant")
    message = F.struct(F.coalesce("eventTime", arrived).alias("eventTime"), *(c for c in MESSAGE_KEYS if c != "eventTime"))
    return parse_events(named.withColumn("value", F.encode(F.to_json(message), "UTF-8")), keep=["partition", "offset"])
