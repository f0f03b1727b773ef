"""Text quality by compression: which dictionary, of good or of bad text, suits a document better."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.llm.labelled import LogisticCurve, fit_curve, labelled_sample
from peloton.llm.tokens import free_worker_memory
from peloton.session import ship_with_tasks

ship_with_tasks(__name__)

#: Bytes of a text's outline: a for small letters and all beyond ASCII, A for capitals, 0 for digits.
OUTLINE = bytes(97 if chr(c).islower() or c > 127 else 65 if chr(c).isupper() else 48 if chr(c).isdigit() else c for c in range(256))


@dataclass
class CompressionClassifier:
    """zstandard dictionaries of good and bad text, and the curve that calibrates their difference.

    There are two pairs (good, bad): of the texts themselves, and of their
    outlines, in which only the kinds of characters are left.
    """

    dictionaries: list[tuple[bytes, bytes]]
    curve: LogisticCurve
    level: int = 3

    def values(self, texts: list[str]) -> np.ndarray:
        """Per text and pair: the normalised size difference (above 0: nearer to good text), and the size without a dictionary per byte; then the log of the length."""
        import zstandard as zstd

        def compressor(dictionary: bytes | None = None):
            known = {"dict_data": zstd.ZstdCompressionDict(dictionary)} if dictionary else {}
            return zstd.ZstdCompressor(level=self.level, write_content_size=False, write_dict_id=False, **known)

        plain, pairs = compressor(), [tuple(map(compressor, pair)) for pair in self.dictionaries]
        out = np.zeros((len(texts), 5))
        for row, text in zip(out, texts, strict=True):
            data = text.encode("utf-8", "replace")
            row[4] = np.log1p(len(data))
            for k, (form, (with_good, with_bad)) in enumerate(zip((data, data.translate(OUTLINE)), pairs, strict=True)):
                good, bad = len(with_good.compress(form)), len(with_bad.compress(form))
                row[2 * k : 2 * k + 2] = (bad - good) / max(bad, good), len(plain.compress(form)) / (len(form) + 20)
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality, 0 to 1."""
        return self.curve(self.values(texts)) if self.dictionaries else np.full(len(texts), 0.5)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 2000, max_chars: int = 20_000) -> CompressionClassifier:
    """Train the dictionaries on labelled texts and calibrate the curve on other labelled texts.

    Uses at most `per_class` texts of each class, none longer than
    `max_chars`: half for the dictionaries, half for the curve. With fewer than
    20 texts of a class every document scores 0.5.
    """
    import zstandard as zstd

    sample = labelled_sample(docs, labels, label, per_class, max_chars)
    if min(map(len, sample.texts)) < 20:
        return CompressionClassifier([], LogisticCurve([], 0.0))
    learn, rest = sample.split(0.5)
    pairs = []
    for size, form in ((112_640, lambda d: d), (32_768, lambda d: d.translate(OUTLINE))):
        bad, good = ([form(t.encode("utf-8", "replace")) for t in texts] for texts in learn.texts)
        size = min(size, *(max(1024, sum(map(len, x)) // 4) for x in (bad, good)))
        pairs.append(tuple(zstd.train_dictionary(size, x).as_bytes() for x in (good, bad)))
    model = CompressionClassifier(pairs, LogisticCurve([], 0.0))
    model.curve = fit_curve(tuple(model.values(t) for t in rest.texts), rest.totals)
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier, threshold: float = 0.7) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from the threshold on).

    A null text counts as empty, and empty texts are scored like any other.
    An empty table gives an empty result, repeated rows are scored one by one,
    and columns other than doc_id and text are not read.
    """

    def score(batches: Iterable) -> Iterator:
        free_worker_memory()
        for batch in batches:
            scores = model.scores([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: CompressionClassifier, threshold: float = 0.7) -> DataFrame:
    """The documents whose whole text scores at least `threshold`, with all their columns.

    Only the texts go through Python, and only one truth value each comes back. Null
    and empty texts are judged like any other, and repeated rows one by one.
    """

    def good(texts: pa.Array) -> pa.Array:
        free_worker_memory()
        return pa.array(model.scores([t or "" for t in texts.to_pylist()]) >= threshold)

    return docs.where(F.arrow_udf(good, "boolean")("text"))
