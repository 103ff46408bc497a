"""Token ids of documents as framed binary records, with an index for shuffled reads.

A record file holds one record per document, in the framing that many training loaders
read: the payload's length (unsigned 64 bits), a masked CRC-32C of those eight bytes, the
payload, and a masked CRC-32C of the payload, all little-endian.  The payload is the
document's token ids.  Beside each file lies an index with one fixed-size entry per
record, so a loader can fetch any record with a single seek.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from captionprep.config import fresh_dir, path_join, ship_package
from captionprep.llm.checksums import crc32c
from captionprep.llm.tokens import word_encoder

INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("n_tokens", "<u4")])
MANIFEST = "shard int, path string, n_documents long, n_tokens long"
_FRAME = 16  # bytes of a record besides its payload


def masked_crc(data: bytes) -> int:
    """CRC-32C rotated and shifted, so that a checksum of data that holds checksums stays useful."""
    crc = crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


@lru_cache(maxsize=100_000)
def _head(length: int) -> bytes:
    packed = struct.pack("<Q", length)
    return packed + struct.pack("<I", masked_crc(packed))


def frame(payload: bytes) -> bytes:
    return b"".join((_head(len(payload)), payload, struct.pack("<I", masked_crc(payload))))


def read_record(stream) -> bytes:
    """The payload at the stream's position; ValueError if a checksum does not match."""
    head = stream.read(12)
    length = int.from_bytes(head[:8], "little")
    if _head(length) != head:
        raise ValueError("record length is damaged")
    payload = stream.read(length)
    if masked_crc(payload) != struct.unpack("<I", stream.read(4))[0]:
        raise ValueError("record payload is damaged")
    return payload


def _place(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri)


def write_records(
    documents: DataFrame, folder: str, tokenizer_json: str, end_id: int, dtype: str = "<u2",
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Write the token ids of all documents in ascending ``doc_id`` order; returns the manifest.

    Documents are dealt out in ranges of ids, one file per range.  A NULL text counts as
    empty and gives a record with the end id alone; NULL ids come first, and rows of one id
    are ordered by their text.  A task that is run again writes a file of a new name, and
    only files of finished tasks are in the manifest, so a lost executor leaves no gap and
    no repeat.  ``dtype`` must hold the largest id.  The manifest has one row per file and
    is itself stored in ``folder``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        path = f"{folder}/records-{shard:06d}-{uuid.uuid4().hex[:8]}"
        encode = word_encoder(tokenizer_json, dtype)
        end = np.array([end_id], dtype).tobytes()
        filesystem, place = _place(path)
        entries, offset, total = [], 0, 0
        with filesystem.open_output_stream(place) as out:
            for batch in batches:
                encoded = encode(value.as_py() or "" for value in batch.column(1))
                for key, ids in zip(batch.column(0).to_pylist(), encoded):
                    record = frame(ids + end)
                    n = (len(ids) + len(end)) // len(end)
                    entries.append((key or 0, key is not None, offset, n))
                    out.write(record)
                    offset, total = offset + len(record), total + n
        with filesystem.open_output_stream(place + ".index") as out:
            out.write(np.array(entries, INDEX).tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "path": path, "n_documents": len(entries), "n_tokens": total}],
            pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()),
                       ("n_tokens", pa.int64())]))

    filesystem, place = _place(folder)
    filesystem.create_dir(place, recursive=True)
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    order = [F.col("id"), F.xxhash64("text")]
    written = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, MANIFEST)
    written.write.parquet(f"{folder}/manifest")
    return documents.sparkSession.read.parquet(f"{folder}/manifest")


def read_records(manifest: DataFrame, dtype: str = "<u2") -> DataFrame:
    """All records of a manifest's files: doc_id, start, n_tokens and the ids as ``dtype`` bytes.

    ``start`` is the number of ids before the document in the whole output.  Each file is
    read by one task, record by record.
    """
    before = F.sum("n_tokens").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("shard", "path", F.coalesce(before, F.lit(0)).alias("start"))
    n_files = max(1, manifest.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, place = _place(row["path"])
            with filesystem.open_input_stream(place + ".index") as stream:
                index = np.frombuffer(stream.read(), INDEX)
            starts = row["start"] + np.cumsum(index["n_tokens"], dtype=np.int64) - index["n_tokens"]
            with filesystem.open_input_stream(place, buffer_size=1 << 20) as stream:
                for at in range(0, len(index), 500):
                    part = index[at : at + 500]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part["doc_id"], mask=part["has_id"] == 0),
                         pa.array(starts[at : at + 500]),
                         pa.array(part["n_tokens"].astype(np.int64)),
                         pa.array([read_record(stream) for _ in part], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return files.repartition(n_files, "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def fetch_record(path: str, position: int, dtype: str = "<u2") -> np.ndarray:
    """The ids of one document of a record file, found through the file's index."""
    filesystem, place = _place(path)
    with filesystem.open_input_file(place + ".index") as stream:
        stream.seek(position * INDEX.itemsize)
        entry = np.frombuffer(stream.read(INDEX.itemsize), INDEX)[0]
    with filesystem.open_input_file(place) as stream:
        stream.seek(int(entry["offset"]))
        return np.frombuffer(read_record(stream), dtype)


def write_token_files(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Encode all documents into record files and report each document as read back.

    ``tokenizer_dir`` (default: TOKENIZER_DIR) holds the tokenizer's JSON file, ``output``
    is a new folder for the files (default: one under ``spark.checkpoint.dir``).
    """
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    manifest = write_records(documents, output or fresh_dir(spark, "token-records"), tokenizer_json, 2)

    @F.arrow_udf("long")
    def crc(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(np.frombuffer(x.as_buffer(), "<u2").astype("<u4").tobytes())
                         for x in ids], pa.int64())

    return read_records(manifest).select("doc_id", "start", "n_tokens", crc("ids").alias("ids_crc32"))
