"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peloton.llm.tokens import ByteLevelEncoder
from peloton.session import ship_with_tasks, stored

ship_with_tasks(__name__)

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, first_rank long, n long, first_sequence long, per_sequence long, first_offset long"


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, add the end id, and cut only what is longer than `size`.

    Of a cut document the first piece takes the remainder and may be shorter.
    A null text counts as empty and gives one piece with the end id alone.
    `with_ids` adds the ids of each piece as little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterable) -> Iterator:
        import pyarrow as pa

        encoder = ByteLevelEncoder(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                doc_ids, rows = part.column(0).to_pylist(), []
                for doc_id, ids in zip(doc_ids, encoder.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                    ids += end
                    n, at, piece = len(ids) // 4, 0, 0
                    while at < n:
                        length = (n - at) % size or size
                        own = ids[4 * at : 4 * (at + length)]
                        rows.append((doc_id, piece, at, length, zlib.crc32(own), own)[: 5 + with_ids])
                        at, piece = at + length, piece + 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    import pyarrow as pa

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + with_ids]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths instead of single pieces.

    Sequences with equal room are handled together as ranges of numbers. Each
    returned row covers `n` pieces of one length, from `first_rank` on: piece
    j of them goes to sequence first_sequence + j // per_sequence, at
    first_offset + (j % per_sequence) * length. The plan's size depends on
    the number of different lengths, not on the number of pieces.
    """
    plan, room, sizes, used = [], {}, [], 0

    def put(left: int, first: int, n: int) -> None:
        if left and n:
            if left not in room:
                room[left] = []
                insort(sizes, left)
            room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        todo, rank = counts[length], 0
        while todo:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                left = sizes[at]
                first, n = room[left].pop()
                if not room[left]:
                    del room[left], sizes[at]
            else:  # nothing has room: new sequences for all that is left
                left, first, n = size, used, -(-todo // (size // length))
                used += n
            each = left // length
            full = min(n, todo // each)
            if full:
                plan.append((length, rank, full * each, first, each, size - left))
                put(left - each * length, first, full)
                todo, rank = todo - full * each, rank + full * each
            if full < n and todo:  # fewer than a sequence would take
                plan.append((length, rank, todo, first + full, each, size - left))
                put(left - todo * length, first + full, 1)
                full, todo = full + 1, 0
            put(left, first + full, n - full)
    return plan


def rank_within_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 as column `rank`.

    A length that many copies share is numbered in as many parts as there
    are shuffle partitions, each by its own task, and the parts are then
    shifted by the sizes of those before them.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        split.groupBy("length", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    )
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    return split.withColumn("own", own).join(shifts, ["length", "part"]).withColumn("rank", F.col("own") + F.col("shift")).drop("part", "own", "shift")


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Place every document's tokens in as few sequences of at most `size` tokens as best fit finds.

    The histogram of piece lengths (at most `size` rows) is planned on the
    driver; the pieces then take the planned slots by their rank within their
    length. Null texts count as empty, an empty table gives an empty result,
    rows repeated with one doc_id are packed one by one, and columns other
    than doc_id and text are not read.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset, and ids if asked for.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, size, end_id, with_ids), "token-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = F.broadcast(spark.createDataFrame(plan_slots(counts, size), SLOTS).withColumnRenamed("length", "slot_length"))
    ranked = rank_within_length(pieces)
    here = F.col("rank") - F.col("first_rank")
    placed = ranked.join(slots, (F.col("length") == F.col("slot_length")) & here.between(0, F.col("n") - 1))
    return placed.select(
        *pieces.columns[:5],
        (F.col("first_sequence") + F.floor(here / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + here % F.col("per_sequence") * F.col("length")).alias("offset"),
        *pieces.columns[5:],
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Join the pieces of `pack(..., with_ids=True)` to whole sequences: sequence_id, n_tokens, ids, doc_ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"])).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )
