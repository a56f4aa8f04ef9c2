"""Schemas shared by the jobs."""

from pyspark.sql import types as T

# Records as a topic reader returns them (Kafka source columns).
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The event lake table.  uid, eventTime, eventid and ts are required.
EVENT_ROW = T.StructType([
    T.StructField("uid", T.StringType(), False),
    T.StructField("eventTime", T.LongType(), False),
    T.StructField("eventid", T.StringType(), False),
    T.StructField("uuid", T.StringType(), True),
    T.StructField("ts", T.TimestampNTZType(), False),
])
EVENT_COLUMNS = [f.name for f in EVENT_ROW.fields]

# The hourly warehouse table: data columns, then partition columns dt and hr.
WAREHOUSE_ROW = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("eventid", T.StringType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("eventTime", T.LongType()),
    T.StructField("proctime", T.LongType()),
    T.StructField("dt", T.StringType()),
    T.StructField("hr", T.StringType()),
])
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE_ROW.fields]

# SQL view declared over a JSON topic.
TOPIC_VIEW = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("eventid", T.StringType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("ts", T.LongType()),
])

# Person rows; id and age are required by the target table.
PEOPLE_ROW = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("age", T.IntegerType(), False),
    T.StructField("ts", T.TimestampNTZType(), True),
])

ID_DATA_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("data", T.StringType()),
])

# One wide-column cell.
CELL = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One search index request.
SEARCH_REQUEST = T.StructType([
    T.StructField("index", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("document", T.StringType()),
])

# Consumer group positions.
CONSUMER_OFFSET = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def required_columns(schema: T.StructType) -> list[str]:
    """Names of the non-nullable fields of a target schema."""
    return [f.name for f in schema.fields if not f.nullable]
