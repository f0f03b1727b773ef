"""Fill-in-the-middle texts against a plain version, and the rank index."""

import hashlib
import re

import numpy as np

from peloton.llm.fill_in_middle import RankIndex, fill_in_middle, restored


def _plain_version(doc_id, text):
    text = text or ""
    places = [m.start() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)] + [len(text)]
    n = len(places) - 1
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    first, second = sorted(places[x % (n + 1)] for x in h[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return n, form, len(prefix), len(middle), output


def test_equals_the_plain_version_and_can_be_put_together_again(spark):
    texts = [None, "", " ", "one", "a <P> b", "<", "<<S", "P>", "é🚲 Tour\n\n2026", "x" * 5000, "one two " * 400_000]
    texts += [f"Stage {i}: <b>climb</b> to {'summit ' * (i % 7)}é" for i in range(300)]
    rows = [(i, t, "f", 1) for i, t in enumerate(texts)] + [(7, "P>", "f", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    got = fill_in_middle(docs).withColumn("again", restored()).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:6] == _plain_version(r.doc_id, texts[r.doc_id]) and r.again == (texts[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "road and rain")], "doc_id long, text string")
    assert fill_in_middle(unnamed).withColumn("again", restored()).first().again == "road and rain"


def test_rank_index_is_exact_within_its_bound():
    rng = np.random.default_rng(3)
    steps = np.where(rng.random(50_000) < 0.001, rng.integers(1, 100_000, 50_000), rng.integers(1, 9, 50_000))
    for offsets in (np.cumsum(steps), np.arange(10), np.array([0]), np.array([0, 10**12])):
        index = RankIndex.fit(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all() and index.residual.dtype == np.int8
        assert len(index.first) < max(2, len(offsets) / 50)
