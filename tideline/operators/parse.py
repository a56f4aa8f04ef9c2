"""Turning topic messages into typed event rows.

All of it is column expressions over one JSON parse per record, so it runs
inside the scan's stage on batches and micro-batches alike, with no shuffle
beyond collapsing landed copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import messages as M
from ..functions.timecols import millis_to_ntz
from ..schemas import TOPIC_VIEW
from ..sources.topics import distinct_records, of_topic

_INSPECTED = "_event"


def inspect(records: DataFrame, time_field: str | dict[str, str] = "eventTime",
            keep_variant: bool = False) -> DataFrame:
    """Records with a struct column ``_event`` holding parsed fields and reason."""
    return M.inspect_events(records, time_field, "value", _INSPECTED, keep_variant)


def _event_columns(prefix: list[str] | None = None) -> list[Column]:
    e = F.col(_INSPECTED)
    cols = [F.col(c) for c in (prefix or [])]
    return cols + [
        e["uid"].alias("uid"),
        e["eventTime"].alias("eventTime"),
        e["eventid"].alias("eventid"),
        e["uuid"].alias("uuid"),
        millis_to_ntz(e["eventTime"]).alias("ts"),
    ]


def fail_on_invalid(inspected: DataFrame) -> DataFrame:
    """Strict mode: raise on the first invalid record instead of skipping it.

    The check sits in a filter, so it runs for every row and cannot be pruned.
    """
    e = F.col(_INSPECTED)
    msg = F.concat(F.lit("invalid record "), F.col("topic"), F.lit("-"),
                   F.col("partition").cast("string"), F.lit("-"),
                   F.col("offset").cast("string"), F.lit(": "), e["reason"])
    return inspected.filter(F.when(e["reason"].isNull(), F.lit(True))
                            .otherwise(F.raise_error(msg).cast("boolean")))


def parse_events(records: DataFrame, time_field: str = "eventTime", strict: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """Valid messages as event rows (uid, eventTime, eventid, uuid, ts).

    ``keep`` names record columns to carry in front (for example topic,
    partition and offset).  Invalid records give no row, or fail the job when
    ``strict``.
    """
    inspected = inspect(records, time_field)
    if strict:
        inspected = fail_on_invalid(inspected)
    return valid_events(inspected, keep)


def valid_events(inspected: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Event rows of the valid records among inspected ones."""
    return inspected.filter(F.col(_INSPECTED)["reason"].isNull()).select(*_event_columns(keep))


def topic_events(records: DataFrame, topic: str = "track-events", strict: bool = False,
                 keep: list[str] | None = None, time_field: str = "eventTime") -> DataFrame:
    """Event rows of one topic, one per distinct record."""
    return parse_events(distinct_records(of_topic(records, topic)), time_field, strict, keep)


def quarantine(records: DataFrame, time_field: str = "eventTime", keep: list[str] | None = None) -> DataFrame:
    """Records that cannot become event rows, with the first reason each fails.

    ``keep`` names the record columns to carry, by default those that identify it and its value.
    """
    return invalid_records(inspect(records, time_field), keep or ["topic", "partition", "offset", "value"])


def invalid_records(inspected: DataFrame, keep: list[str]) -> DataFrame:
    """The invalid records among inspected ones, each with its reason."""
    reason = F.col(_INSPECTED)["reason"]
    return inspected.filter(reason.isNotNull()).select(*keep, reason.alias("reason"))


def multi_topic_events(records: DataFrame, time_fields: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Event rows of several topics, each reading event time from its own field.

    ``keep`` names record columns to carry after the topic.
    """
    recs = distinct_records(records.filter(F.col("topic").isin(*time_fields)))
    inspected = inspect(recs, time_fields)
    valid = inspected.filter(F.col(_INSPECTED)["reason"].isNull())
    return valid.select(*_event_columns(["topic", *(keep or [])]))


def topic_view_rows(records: DataFrame, topic: str = "track-events-v0",
                    columns: dict[str, str] | None = None) -> DataFrame:
    """Rows of a SQL table declared over a JSON topic.

    ``columns`` maps each declared column (uid, eventid, uuid STRING and ts
    BIGINT) to its JSON field; by default the field of the same name.  Missing
    or null fields give null; a BIGINT column takes an integer or a string of
    digits.  Records that are not UTF-8 JSON objects give no row.
    """
    columns = columns or {f.name: f.name for f in TOPIC_VIEW.fields}
    recs = distinct_records(of_topic(records, topic))
    objects = M.with_parsed(recs).filter("_is_object")
    out = []
    for f in TOPIC_VIEW.fields:
        fv = M.field(F.col("_v"), columns.get(f.name, f.name))
        if isinstance(f.dataType, T.LongType):
            out.append(M.integer_or_digits(fv).alias(f.name))
        else:
            out.append(F.when(~M.is_absent(fv), M.as_string(fv)).alias(f.name))
    return objects.select(*out)


def rejected_view_records(records: DataFrame, topic: str = "track-events-v0") -> DataFrame:
    """Records of the topic that the view rejects (not UTF-8 JSON objects)."""
    recs = distinct_records(of_topic(records, topic))
    return M.with_parsed(recs).filter(~F.col("_is_object")).drop("_text", "_v", "_is_object")


def view_acceptance(records: DataFrame) -> DataFrame:
    """Per topic the records that a SQL view over it accepts (JSON objects) and rejects (all others)."""
    return (M.with_parsed(distinct_records(records)).groupBy("topic")
            .agg(F.count_if("_is_object").alias("accepted"), F.count_if(~F.col("_is_object")).alias("rejected")))


def count_rows(df: DataFrame) -> DataFrame:
    """One row, n, the number of rows (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def project_by_position(df: DataFrame, target: T.StructType) -> DataFrame:
    """Fill a target's leading columns from the source columns by position.

    Like ``INSERT INTO target SELECT ...``: names are ignored, the i-th source
    column lands in the i-th target column and takes its type.
    """
    if len(df.columns) > len(target.fields):
        raise ValueError("more source columns than target columns")
    return df.select(*[F.col(f"`{src}`").cast(dst.dataType).alias(dst.name)
                       for src, dst in zip(df.columns, target.fields)])

