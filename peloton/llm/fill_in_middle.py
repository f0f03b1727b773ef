"""Fill-in-the-middle training texts: a document's middle moves to its end, marked by sentinels.

Cuts fall between tokens and are drawn from a hash of the document's id, so a
document is cut alike in every run. Where a token starts is looked up in a
learned index: straight lines that predict the place of every token boundary of
a batch of texts, and one small correction for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peloton.session import ship_with_tasks

ship_with_tasks(__name__)

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts are indexed together up to this many characters; a longer text has an index of its own.
CHARS_PER_INDEX = 1 << 20


@dataclass
class RankIndex:
    """Rising offsets by rank: straight segments, and the exact difference of each offset from its line.

    No offset is further than `bound` from its line, so that a difference takes one byte.
    """

    first: np.ndarray  # rank at which each segment starts
    base: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, bound: int = 127, widest: int = 1024) -> RankIndex:
        """Lines through the first and last offset of each segment; segments that miss the bound are halved."""
        first = np.arange(0, len(offsets), widest)
        while True:
            last = np.append(first[1:], len(offsets)) - 1
            slope = (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
            index = cls(first, offsets[first], slope, np.zeros(len(offsets), np.int8))
            missed = offsets - index._line(np.arange(len(offsets)))
            wide = np.maximum.reduceat(abs(missed), first) > bound if len(first) else np.zeros(0, bool)
            if not wide.any():
                index.residual = missed.astype(np.int8)
                return index
            first = np.sort(np.append(first, (first[wide] + last[wide] + 1) // 2))

    def _line(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[at] + np.rint(self.slope[at] * (ranks - self.first[at])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of the given ranks."""
        return self._line(ranks) + self.residual[ranks]


def _boundaries(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Offsets at which tokens start: runs of A-Z and a-z are one token, every other character is one."""
    lower = chars | 32
    letter = (lower >= 97) & (lower <= 122) & (chars < 128)
    begins = np.ones(len(chars), bool)
    begins[1:] = ~(letter[1:] & letter[:-1])
    begins[starts[starts < len(chars)]] = True
    return np.flatnonzero(begins)


def _cuts(texts: list[str], one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text, and the characters before its earlier and its later cut."""
    starts = np.cumsum([0, *map(len, texts)])
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.append(_boundaries(chars, starts), len(chars))
    index = RankIndex.fit(offsets)
    rank = np.searchsorted(offsets, starts)
    n = np.diff(rank)
    cuts = [index[rank[:-1] + draw % (n + 1)] - starts[:-1] for draw in (one, two)]
    return n, np.minimum(*cuts), np.maximum(*cuts)


def _batches(texts: list[str]) -> Iterator[slice]:
    """Consecutive texts of at most CHARS_PER_INDEX characters together, or one longer text."""
    at = size = 0
    for i, text in enumerate(texts):
        if i > at and size + len(text) > CHARS_PER_INDEX:
            yield slice(at, i)
            at, size = i, 0
        size += len(text)
    if at < len(texts):
        yield slice(at, len(texts))


def _cut(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    texts = [t or "" for t in text.to_pylist()]
    draws = [np.asarray(d.to_pylist(), np.int64) for d in (one, two)]
    found = [_cuts(texts[s], draws[0][s], draws[1][s]) for s in _batches(texts)]
    columns = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in (zip(*found, strict=True) if found else [(), (), ()])]
    return pa.StructArray.from_arrays(columns, ["n", "first", "second"])


def draws(doc_id: str = "doc_id", seed: int = 1) -> list[Column]:
    """Four numbers below 2**32 that depend only on the seed and the document's id; a null id counts as empty text."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every whole text for fill-in-the-middle training.

    A text of n tokens (runs of ASCII letters, or any other single character) is
    cut at two of its n + 1 boundaries. Form `psm` writes prefix, suffix and
    middle, each behind its sentinel; form `spm`, for `suffix_first_percent` of
    the rearranged texts, writes the suffix before the prefix. `plain_percent` of
    all texts stay as they are, and so do empty texts and texts that contain a
    sentinel, which could not be put together again.

    A null text counts as empty. Rows with the same doc_id are cut by the same
    draws. An empty table gives an empty result, and columns other than doc_id
    and text are not read.

    Returns doc_id, n (tokens), form, prefix_chars and middle_chars (characters;
    null if plain), output.
    """
    cut = F.arrow_udf(_cut, "n long, first long, second long")
    h = draws(seed=seed)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), *(d.alias(f"h{i}") for i, d in enumerate(h, 1))).withColumn("cut", cut("text", "h1", "h2"))
    plain = (F.col("text") == "") | (F.col("h3") % 100 >= 100 - plain_percent)
    for sentinel in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.col("text").contains(sentinel)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.substring("text", F.lit(1), first.cast("int"))
    middle = F.substring("text", (first + 1).cast("int"), (second - first).cast("int"))
    suffix = F.substring("text", (second + 1).cast("int"), F.length("text"))
    parts = {"psm": (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), "spm": (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)}
    output = F.col("text")
    for name, pieces in parts.items():
        output = F.when(F.col("form") == name, F.concat(*(F.lit(p) if isinstance(p, str) else p for p in pieces))).otherwise(output)
    return rows.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        F.when(F.col("form") != "plain", first).alias("prefix_chars"),
        F.when(F.col("form") != "plain", second - first).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(F.col(output), end, 1), start, -1)

    middle = F.substring_index(F.col(output), MIDDLE, -1)
    return (
        F.when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(F.col(form) == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(F.col(output))
    )
