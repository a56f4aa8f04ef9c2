"""Flattening the optional ``properties`` object of event messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import messages as M
from ..sources.topics import distinct_records, of_topic
from .parse import _INSPECTED, inspect

# Output column, property name in the message, column type.
PROPERTY_COLUMNS = [
    ("os", "$os", "string"),
    ("os_version", "$os_version", "int"),
    ("lib", "$lib", "string"),
    ("network", "$network", "string"),
    ("carrier", "$carrier", "string"),
    ("screen_width", "$screen_width", "int"),
    ("screen_height", "$screen_height", "int"),
    ("is_login", "$is_login", "boolean"),
    ("ip", "$ip", "string"),
    ("referrer", "$referrer", "string"),
    ("utm_source", "$utm_source", "string"),
    ("utm_medium", "$utm_medium", "string"),
    ("utm_campaign", "$utm_campaign", "string"),
    ("itemType", "itemType", "string"),
    ("itemNames", "itemNames", "array<string>"),
    ("itemPrice", "itemPrice", "bigint"),
    ("store", "store", "string"),
    ("payMethod", "payMethod", "string"),
    ("pageID", "pageID", "string"),
    ("pageName", "pageName", "string"),
    ("contentType", "contentType", "string"),
    ("phoneNum", "phoneNum", "string"),
]


def _typed(v: Column, kind: str) -> Column:
    """The property's value if its JSON type fits the column type, else null."""
    t = M.json_type(v)
    if kind == "string":
        fits = t == F.lit("STRING")
    elif kind in ("int", "bigint"):
        fits = M.is_integer(v)
    elif kind == "boolean":
        fits = t == F.lit("BOOLEAN")
    elif kind == "array<string>":
        fits = t.isin("ARRAY<STRING>", "ARRAY<VOID>")
    else:
        raise ValueError(kind)
    return F.when(fits, F.try_variant_get(v, "$", kind))


def flatten_properties(records: DataFrame, topic: str = "track-events") -> DataFrame:
    """One row per valid event whose message carries a ``properties`` object,
    with one typed column per known property; unknown properties are ignored."""
    recs = distinct_records(of_topic(records, topic))
    inspected = inspect(recs, keep_variant=True).filter(F.col(_INSPECTED)["reason"].isNull())
    props = M.field(F.col(_INSPECTED)["v"], "properties")
    with_props = inspected.withColumn("_p", props).filter(M.is_object_variant(F.col("_p")))
    cols = [_typed(F.variant_get(F.col("_p"), M.path(name), "variant"), kind).alias(out)
            for out, name, kind in PROPERTY_COLUMNS]
    return with_props.select("topic", "partition", "offset",
                             F.col(_INSPECTED)["uuid"].alias("uuid"),
                             F.col(_INSPECTED)["eventid"].alias("eventid"), *cols)


def with_campaign(records: DataFrame, topic: str = "track-events") -> DataFrame:
    """Valid events with their record's place and arrival, and ``campaign``, the one named in their properties."""
    inspected = inspect(distinct_records(of_topic(records, topic)), keep_variant=True)
    event = F.col(_INSPECTED)
    properties = M.field(event["v"], "properties")
    campaign = F.when(M.is_object_variant(properties), _typed(M.field(properties, "$utm_campaign"), "string"))
    return (inspected.filter(event["reason"].isNull())
            .select("topic", "partition", "offset", "timestamp", event["uid"].alias("uid"),
                    event["eventTime"].alias("eventTime"), event["eventid"].alias("eventid"),
                    event["uuid"].alias("uuid"), campaign.alias("campaign")))
