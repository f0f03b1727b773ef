"""Toxicity by a weighted lexicon, matched after undoing look-alike letters and digits."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.llm.labelled import LogisticCurve, fit_curve, labelled_sample
from peloton.session import ship_with_tasks

ship_with_tasks(__name__)

#: Letters of other scripts that look like Latin ones.
HOMOGLYPHS = str.maketrans("аеорсухівкмнтѕјԁɡαεικνορτυχ", "aeopcyxibkmhtsjdgaeiknoptux")
#: Digits and signs that stand for letters inside a word.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
INSIDE_WORD = re.compile(r"(?<=[^\W\d_])[013457@$]+(?=[^\W\d_])|\b[013457]+(?=[^\W\d_]{2})")
BREAKS = re.compile(r"[\W\d_]+")


def fold(text: str) -> str:
    """Small Latin letters and single spaces: ` 1D10T! ` and `іdiot` (with a Cyrillic і) both become ` idiot `."""
    text = text.lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).translate(HOMOGLYPHS)
    text = INSIDE_WORD.sub(lambda m: "".join(SUBSTITUTES[c] for c in m[0]), text)
    return f" {BREAKS.sub(' ', text)} "


@dataclass
class ToxicLexicon:
    """Weighted entries, phrases that excuse an entry, and the calibrating curve.

    Entries and phrases are folded and start with a space: they match where a
    word starts. An entry that ends with a space matches whole words only. An
    exception phrase takes back the weight of the entries within it.
    """

    entries: dict[str, float]
    exceptions: dict[str, float] = field(default_factory=dict)
    curve: LogisticCurve = field(default_factory=lambda: LogisticCurve([0.0, 0.0], 0.0))

    def values(self, texts: list[str]) -> np.ndarray:
        """Per text: the log of the matched weight per root of its words, and whether anything matched."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase, weight in self.entries.items():
            automaton.add_word(phrase, weight)
        for phrase, weight in self.exceptions.items():
            automaton.add_word(phrase, automaton.get(phrase, 0.0) - weight)
        out = np.zeros((len(texts), 2))
        if not len(automaton):
            return out
        automaton.make_automaton()
        for row, text in zip(out, texts, strict=True):
            folded = fold(text)
            weight = sum(w for _, w in automaton.iter(folded))
            if weight > 1e-9:
                row[:] = math.log1p(weight / math.sqrt(folded.count(" "))), 1
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that a text is toxic, 0 to 1."""
        return self.curve(self.values(texts))


def learn_lexicon(toxic: list[str], clean: list[str], min_texts: int = 5, min_odds: float = 20.0, size: int = 2000) -> dict[str, float]:
    """Word beginnings and words that mark toxic texts, weighted by their log-odds.

    An entry occurs in at least `min_texts` toxic texts, and in one of a
    hundred of them. A longer beginning is left out where a shorter one in the
    lexicon already stands for it.
    """
    min_texts = max(min_texts, len(toxic) // 100)
    seen = []
    for texts in (clean, toxic):
        counts: Counter[str] = Counter()
        for text in texts:
            words = set(fold(text).split())
            counts.update({f" {w[:n]}" for w in words for n in range(4, min(len(w), 12) + 1)} | {f" {w} " for w in words if len(w) > 2})
        seen.append(counts)
    entries: dict[str, float] = {}
    for entry in sorted((e for e, n in seen[1].items() if n >= min_texts), key=lambda e: (len(e), e)):
        odds = (seen[1][entry] + 0.5) / (len(toxic) + 1) / ((seen[0][entry] + 0.5) / (len(clean) + 1))
        if odds >= min_odds and not any(entry[:n] in entries for n in range(5, len(entry))):
            entries[entry] = math.log(odds)
    return dict(sorted(entries.items(), key=lambda e: (-e[1], e[0]))[:size])


def learn_exceptions(entries: dict[str, float], clean: list[str], toxic: list[str], min_texts: int = 3) -> dict[str, float]:
    """Two-word phrases around an entry that occur in clean texts, and there only; each takes back the entry's weight."""
    seen = []
    starts = tuple(e.strip() for e in entries)
    for texts in (clean, toxic):
        counts: Counter[str] = Counter()
        for text in texts:
            words = fold(text).split()
            hits = [i for i, w in enumerate(words) if w.startswith(starts)] if starts else []
            pairs = (words[j : j + 2] for i in hits for j in (i - 1, i) if j >= 0)
            counts.update({f" {' '.join(pair)} " for pair in pairs if len(pair) == 2})
        seen.append(counts)
    out = {}
    for phrase, n in seen[0].items():
        if n >= min_texts and not seen[1][phrase]:
            out[phrase] = sum(w for e, w in entries.items() if e in phrase)
    return out


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 2000, max_chars: int = 20_000) -> ToxicLexicon:
    """Learn lexicon and exceptions from labelled texts and calibrate on other labelled texts.

    Uses at most `per_class` texts of each class, none longer than `max_chars`.
    """
    learn, rest = labelled_sample(docs, labels, label, per_class, max_chars).split(0.6)
    clean, toxic = learn.texts
    entries = learn_lexicon(toxic, clean)
    model = ToxicLexicon(entries, learn_exceptions(entries, clean, toxic))
    model.curve = fit_curve(tuple(model.values(t) for t in rest.texts), rest.totals)
    return model


def score_toxicity(docs: DataFrame, model: ToxicLexicon, threshold: float = 0.5) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from the threshold on).

    A null text counts as empty, and an empty text matches nothing. An empty
    table gives an empty result, repeated rows are scored one by one, and
    columns other than doc_id and text are not read.
    """

    def score(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            scores = model.scores([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
