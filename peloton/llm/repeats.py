"""Removal of long strings that occur more than once in a collection, wherever they stand.

Suffix arrays find the repeats, on shards that hold all places where a string
may repeat. To get there, every start position goes with an anchor: the string
of `gram` bytes with the smallest hash within the window that starts there.
Equal windows have equal anchors, so only stretches whose anchor occurs twice
are looked at, and those with the same anchor go to the same shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.llm.suffixes import repeated_starts
from peloton.session import ship_with_tasks, stored

ship_with_tasks(__name__)

BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed at once, and that make a suffix array; larger arrays take less time a byte, but more memory.
BLOCK = 1 << 20
SHARD = 3 << 20
#: Different stretches with one anchor that a single shard takes; more of them get longer anchors.
SHARD_STRETCHES = 2000


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


class Anchors:
    """Cuts texts into stretches of start positions that share an anchor."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram = length, gram
        factors = [np.full(2 * BLOCK, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
        for f in factors:
            f[0] = 1
        self.powers, self.inverses = (np.multiply.accumulate(f) for f in factors)

    def stretches(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First start, number of starts and anchor hash of each stretch of at most BLOCK bytes of text."""
        chars = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(chars * self.powers[: len(chars)], out=sums[1:])
        grams = (sums[self.gram :] - sums[: -self.gram]) * self.inverses[: len(chars) - self.gram + 1]
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        grams ^= grams >> np.uint64(32)
        # The low bits hold the place, so that of equal hashes the last one counts.
        low = np.uint64((1 << 22) - 1)
        placed = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64))
        least = _least_in_windows(placed, self.length - self.gram + 1)
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        return first, np.diff(np.r_[first, len(least)]), grams[(low - (least[first] & low)).astype(np.int64)].view(np.int64)

    def of_text(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """All stretches (start, n, anchor) of a text of any size."""
        for at in range(0, len(data) - self.length + 1, BLOCK):
            for start, n, anchor in zip(*(a.tolist() for a in self.stretches(data[at : at + BLOCK + self.length - 1])), strict=True):
                yield at + start, n, anchor


def _stretches(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Stretches of all texts (id, data): id, start, n, anchor, and a 128-bit digest of the text that they cover."""

    def cut(batches: Iterable) -> Iterator:
        import pyarrow as pa
        import xxhash

        anchors = Anchors(length, gram)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                with np.errstate(over="ignore"):
                    rows, owners = [], []
                    for i, data in enumerate(part.column(1).to_pylist()):
                        if data is None or len(data) < length:
                            continue
                        view = memoryview(data)
                        for start, n, anchor in anchors.of_text(data):
                            rows.append((start, n, anchor, xxhash.xxh3_128_digest(view[start : start + n + length - 1])))
                            owners.append(i)
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owners)), *columns], ["id", "start", "n", "anchor", "digest"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "data").mapInArrow(cut, f"id {kind}, start long, n long, anchor long, digest binary")


def _sorted_shards(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated starts within each stretch of text (anchor, digest, data), as runs first to last."""

    def search(batches: Iterable) -> Iterator:
        import pyarrow as pa

        def runs(shard: list[dict]):
            out = []
            for row, repeated in zip(shard, repeated_starts([r["data"] for r in shard], length), strict=True):
                turns = np.flatnonzero(np.diff(np.r_[0, repeated.astype(np.int8), 0]))
                out.extend((row["anchor"], row["digest"], int(a), int(b) - 1) for a, b in turns.reshape(-1, 2))
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            columns = zip(*out, strict=True) if out else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["anchor", "digest", "first", "last"])

        shard: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > SHARD and row["anchor"] != shard[-1]["anchor"]:
                    yield runs(shard)
                    shard, size = [], 0
                shard.append(row)
                size += len(row["data"])
        if shard:
            yield runs(shard)

    ordered = stretches.select("anchor", "digest", "data").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(search, "anchor long, digest binary, first long, last long")


def repeated_runs(texts: DataFrame, length: int, grams: tuple[int, ...] | None = None) -> DataFrame:
    """Start positions (id, first, last) at which a string of `length` bytes starts that also starts elsewhere.

    `texts` has id and data (binary). Stretches with exactly the same text are
    settled by their digest and count; the others with a common anchor are
    compared by suffix array. Where very many different stretches share an
    anchor, as around a passage that many texts quote, they are searched once
    more with longer anchors, up to whole strings.
    """
    gram, *longer = grams or (length * 8 // 25, length * 21 // 25, length)
    found = stored(_stretches(texts, length, gram), "stretches")
    distinct = found.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start", "n")).alias("sample")
    )
    distinct = stored(distinct, "distinct-stretches")
    anchors = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    whole = distinct.where("copies > 1").select("anchor", "digest", F.lit(0).cast("long").alias("first"), (F.col("sample.n") - 1).alias("last"))

    mixed = distinct.join(anchors, "anchor").select("anchor", "digest", "copies", "kinds", "sample.*")
    cut = F.expr(f"substring(data, cast(start + 1 as int), cast(n + {length - 1} as int))")
    mixed = stored(mixed.join(texts.select("id", "data"), "id").select("anchor", "digest", "copies", "kinds", cut.alias("data")), "mixed-stretches")
    many = F.col("kinds") > SHARD_STRETCHES if longer else F.lit(False)
    runs = whole.unionAll(_sorted_shards(mixed.where(~many), length))
    crowded = mixed.where(many).select(F.struct("anchor", "digest").alias("id"), "data")
    if longer and not crowded.isEmpty():
        crowded = crowded.withColumn("id", F.concat(F.col("id.digest"), F.unhex(F.lpad(F.hex("id.anchor"), 16, "0"))))
        inner = repeated_runs(crowded, length, tuple(longer))
        anchor = F.conv(F.hex(F.substring("id", 17, 8)), 16, -10).cast("long")
        runs = runs.unionAll(inner.select(anchor.alias("anchor"), F.substring("id", 1, 16).alias("digest"), "first", "last"))
    placed = found.join(runs, ["anchor", "digest"])
    return placed.select("id", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that lies in a string of `length` bytes which also starts anywhere else, in the same text or another.

    Texts are taken as UTF-8; strings never reach across documents, and are
    judged on the input, not on what is left. A null text counts as empty.
    Each doc_id stands for one text. A text without a doc_id is left whole,
    though others are cut where they repeat it. An empty table gives an empty result, and
    columns other than doc_id and text are not read.

    Returns doc_id, n_bytes, n_removed, n_spans (stretches cut) and kept
    (binary, the remaining bytes joined).
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    runs = repeated_runs(texts, length).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    runs = stored(runs, "repeated-runs")

    def cut(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                kept, at, removed, n = [], 0, 0, 0
                for first, last in sorted((s["first"], s["last"] + length) for s in spans or []):
                    if first > at or not n:
                        n += 1
                        kept.append(data[at:first])
                        at = first
                    removed += max(0, last - at)
                    at = max(at, last)
                rows.append((len(data), removed, n, b"".join([*kept, data[at:]])))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return texts.join(runs, "id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
