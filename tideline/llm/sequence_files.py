r"""Token sequences in length-delimited binary files, with an offset index for shuffled reads.

A file is a run of records, little-endian throughout:

    uint64   payload length
    uint32   masked CRC-32 of those eight bytes
    payload  int64 document id, uint8 1 if the id is present, uint8 bytes per token id, token ids
    uint32   masked CRC-32 of the payload
    \n

Files sort by name in the order of their documents.  Spark's own file writer commits
them, so a task that is lost and repeated leaves no partial file.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.tokenizing import load_tokenizer, packing_encoder

FRAME = struct.Struct("<QI")
HEAD = struct.Struct("<qBB")
CHECK = struct.Struct("<I")
#: Text bytes per file. A reader holds one file in memory.
FILE_BYTES = 16 << 20
INDEX_SCHEMA = ("file string, offset long, length long, doc_id long, first_token long, "
                "n_tokens long, ids_crc32 long")


def masked(data: bytes) -> int:
    """A CRC-32 rotated and shifted, so that a checksum of checksums stays meaningful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record, without the line end that the file writer adds."""
    payload = HEAD.pack(doc_id or 0, doc_id is not None, width) + ids
    size = struct.pack("<Q", len(payload))
    return b"".join((size, CHECK.pack(masked(size)), payload, CHECK.pack(masked(payload))))


def unframe(data: bytes, offset: int = 0) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """Records from ``offset`` on: (offset, length, document id, token ids). Raises on damage."""
    while offset < len(data):
        size, check = FRAME.unpack_from(data, offset)
        start = offset + FRAME.size
        payload = data[start:start + size]
        if check != masked(data[offset:offset + 8]) or len(payload) != size \
                or CHECK.unpack_from(data, start + size)[0] != masked(payload):
            raise ValueError(f"damaged record at byte {offset}")
        doc_id, present, width = HEAD.unpack_from(payload)
        ids = np.frombuffer(payload, f"<u{width}", offset=HEAD.size)
        length = FRAME.size + size + CHECK.size + 1
        yield offset, length, doc_id if present else None, ids
        offset += length


def write_sequences(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                    doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize every text, append ``end_id``, and write records in ascending ``doc_id`` order.

    Null texts are empty; null ids come first.  Rows that share an id are all written,
    in an order fixed by their texts.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(text, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = 2 if max(load_tokenizer(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = packing_encoder(tokenizer_path, width)
        end = end_id.to_bytes(width, "little")
        for rows in batches:
            ids = [None if pd.isna(i) else int(i) for i in rows["doc_id"].astype("Int64")]
            yield pd.DataFrame({"value": [frame(i, b"".join(words) + end, width)
                                          for i, words in zip(ids, encoder(rows["text"]))]})

    order = ["doc_id", F.xxhash64("text")]
    (rows.repartitionByRange(max(1, math.ceil(size / FILE_BYTES)), *order)
     .sortWithinPartitions(*order)
     .mapInPandas(records, "value binary")
     .select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", "\n").text(path))


def index_sequences(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Read all files back, verify every checksum, and write the offset index.

    ``offset`` and ``length`` locate a record in its file; ``first_token`` is its
    position among the file's tokens.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for name, data in zip(files["path"], files["content"]):
                found, first = [], 0
                for offset, length, doc_id, ids in unframe(data):
                    found.append((name, offset, length, doc_id, first, len(ids),
                                  zlib.crc32(ids.astype("<u4").tobytes())))
                    first += len(ids)
                out = pd.DataFrame(found, columns=["file", "offset", "length", "doc_id",
                                                   "first_token", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    files.mapInPandas(entries, INDEX_SCHEMA).write.parquet(index_path)
    return spark.read.schema(INDEX_SCHEMA).parquet(index_path)


def with_corpus_positions(index: DataFrame) -> DataFrame:
    """Add ``start``: the number of tokens in all records before this one.

    Only one row per file goes through the unpartitioned window.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
             .select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start")))
    return (index.join(files, "file")
            .withColumn("start", F.col("file_start") + F.col("first_token")).drop("file_start"))


def read_sequences(index: DataFrame) -> DataFrame:
    """The token ids of the records that ``index`` lists, in any order or selection.

    Returns ``doc_id`` and ``ids``.  Each file that holds a wanted record is read once.
    """
    spark = index.sparkSession
    wanted = index.groupBy("file").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
    paths = [r[0].rsplit("/", 1)[0] for r in
             index.select(F.regexp_replace("file", "[^/]*$", "x")).distinct().collect()]
    if not paths:
        return spark.createDataFrame([], "doc_id long, ids array<long>")

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for data, offsets in zip(files["content"], files["offsets"]):
                found = [next(unframe(data, int(o)))[2:] for o in offsets]
                yield pd.DataFrame({"doc_id": pd.array([i for i, _ in found], dtype="Int64"),
                                    "ids": [ids.astype("int64") for _, ids in found]})

    files = spark.read.format("binaryFile").load(paths).select(F.col("path").alias("file"), "content")
    return files.join(wanted, "file").mapInPandas(sequences, "doc_id long, ids array<long>")
