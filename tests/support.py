"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.timecols import ntz_micros

TABLES = ["topic_records", "consumer_offsets", "event_table", "people_feed", "id_data_feed", "stream_batches",
          "table_files", "table_reads"]


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BinaryType):
            c = F.lower(F.hex(c))
        elif isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = ntz_micros(c)
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return Counter(tuple(r) for r in df.select(*cols).collect())


def duck_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t == "BLOB":
            exprs.append(f"lower(hex({q}))")
        elif t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q})")
        else:
            exprs.append(q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return Counter(tuple(r) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
