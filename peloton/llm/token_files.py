"""Binary token files: framed records with masked checksums, and an offset index beside them.

A record is

    length   uint64   bytes of the payload
    check    uint32   masked CRC-32 of the length field
    payload  doc_id as int64, then the token ids, each `width` bytes, unsigned
    check    uint32   masked CRC-32 of the payload

with all numbers little-endian. The width is 2 where all ids of the tokenizer
fit, else 4, and is kept in the index. A task that is run again writes a new
file; only files named by the index belong to the data.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peloton.llm.tokens import ByteLevelEncoder
from peloton.session import ship_with_tasks

ship_with_tasks(__name__)

INDEX = "doc_id long, shard int, file string, width int, offset long, n_tokens long"
SEQUENCES = "doc_id long, start long, n_tokens long, ids_crc32 long"
HEAD = "<QI"  # length and its check
NO_ID = -(1 << 63)  # stands in a record for a missing doc_id


def masked(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that checksums of data that holds checksums stay meaningful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record as it is stored."""
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def read_frame(stream) -> bytes | None:
    """The next payload of a stream, or None at its end; damaged records raise an error."""
    head = stream.read(struct.calcsize(HEAD))
    if not head:
        return None
    if len(head) < struct.calcsize(HEAD) or masked(head[:8]) != struct.unpack(HEAD, head)[1]:
        raise ValueError("damaged record length")
    n = struct.unpack(HEAD, head)[0]
    body = stream.read(n + 4)
    if len(body) < n + 4 or masked(body[:n]) != int.from_bytes(body[n:], "little"):
        raise ValueError("damaged record")
    return body[:n]


def file_system(uri: str):
    """The file system of a path and the path within it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenise whole texts and write them in ascending doc_id order, one file per partition.

    Every sequence ends with `end_id`. A null text counts as empty. The index
    is written to `<folder>/index`, one row per record. Rows without a doc_id
    come first, and repeated rows are written one by one. An empty table gives
    an empty index. Columns other than doc_id and text are not read.
    """

    def write(batches: Iterable) -> Iterator:
        import numpy as np
        import pyarrow as pa

        encoder, shard, end = ByteLevelEncoder(tokenizer), TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        name, stream, at = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.tokens", None, 0
        try:
            for batch in batches:
                for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                    if stream is None:
                        fs, path = file_system(name)
                        fs.create_dir(path.rpartition("/")[0], recursive=True)
                        stream = fs.open_output_stream(path)
                    doc_ids, rows = part.column(0).to_pylist(), []
                    for doc_id, ids in zip(doc_ids, encoder.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                        ids = np.frombuffer(ids + end, "<u4")
                        record = frame(struct.pack("<q", NO_ID if doc_id is None else doc_id) + ids.astype(f"<u{width}").tobytes())
                        stream.write(record)
                        rows.append((doc_id, shard, name, width, at, len(ids)))
                        at += len(record)
                    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                        ["doc_id", "shard", "file", "width", "offset", "n_tokens"],
                    )
        finally:
            if stream is not None:
                stream.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index: where each record lies."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files from start to end, one task per file, and check every record.

    Returns per record doc_id, start (ids of all records before it), n_tokens
    and ids_crc32 (over the ids as little-endian unsigned 32-bit integers).
    """
    files = read_index(spark, folder).groupBy("shard", "file", "width").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", "width", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                fs, path = file_system(row["file"])
                start, rows = row["start"], []
                with fs.open_input_stream(path, buffer_size=1 << 20) as stream:
                    while True:
                        payload = read_frame(stream)
                        if payload is not None:
                            ids = np.frombuffer(payload, f"<u{row['width']}", offset=8)
                            doc_id = int.from_bytes(payload[:8], "little", signed=True)
                            rows.append((None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                            start += len(ids)
                        if rows and (payload is None or len(rows) == 10_000):
                            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
                            rows = []
                        if payload is None:
                            break

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "file").mapInArrow(read, SEQUENCES)


def fetch(records: DataFrame) -> DataFrame:
    """Read single records in the order of the given index rows, for example of a shuffled index.

    Returns doc_id and ids (array of int) for each row of `records`.
    """

    def read(batches: Iterable) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            open_files, ids = {}, []
            for row in batch.to_pylist():
                if row["file"] not in open_files:
                    fs, path = file_system(row["file"])
                    open_files[row["file"]] = fs.open_input_file(path)
                open_files[row["file"]].seek(row["offset"])
                ids.append(np.frombuffer(read_frame(open_files[row["file"]]), f"<u{row['width']}", offset=8).astype("i4"))
            for f in open_files.values():
                f.close()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return records.select("doc_id", "file", "width", "offset").mapInArrow(read, "doc_id long, ids array<int>")
