"""Near duplicates in large groups, against comparing all pairs."""

import random

import pytest

from peloton.llm.near_dedup import NearDuplicates, drop_near_duplicates


def _components(texts, width=5):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(a & b)
            if common and 100 * common >= 80 * (len(a) + len(b) - common):
                one, two = sorted((find(i), find(j)))
                root[two] = one
    return [find(i) for i in range(len(texts))]


def _changed(rng, words, edits, vocabulary=10**6):
    words = list(words)
    for place in rng.sample(range(len(words)), edits):
        words[place] = f"w{rng.randrange(vocabulary)}"
    return words


@pytest.mark.parametrize("original", [True, False])
def test_a_large_group_around_the_limit(spark, monkeypatch, original):
    rng = random.Random(11)
    base = [f"b{i}" for i in range(150)]
    few = rng.choices(range(1, 4), k=60)
    copies = [_changed(rng, base, n) for n in few] + [_changed(rng, base, rng.choice([3, 4, 5, 6])) for _ in range(500)]
    copies += [_changed(rng, copies[-1], 2) for _ in range(5)] + [base[:125], base[:120] + ["end"] * 3, base[30:]]  # links beside the main group
    copies += [_changed(rng, base, 4, vocabulary=3) for _ in range(40)]  # changes that coincide
    texts = [" ".join(c) for c in ([base] if original else []) + copies]
    rng.shuffle(texts)
    compared = []
    confirmed = NearDuplicates.confirmed

    def counted(self, pairs, sets):
        compared.append(pairs.count())
        return confirmed(self, pairs, sets)

    monkeypatch.setattr(NearDuplicates, "confirmed", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in NearDuplicates().find(docs).collect()}
    want = _components(texts)
    assert [got[i] for i in range(len(texts))] == want
    assert 100 < len(set(want)) < len(texts)
    if original:
        assert sum(compared) < 20 * len(texts)


def test_rows_without_an_id_or_repeated(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text + " end"), (None, text), (None, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in NearDuplicates().find(docs).collect())
    assert [g[:2] for g in got if g[0]] == [(1, 1), (1, 1), (2, 1), (3, 3)]
    left = sorted((r.doc_id or 0, r.text is None) for r in drop_near_duplicates(docs).collect())
    assert left == [(0, False), (0, True), (1, False), (1, False), (3, True)]
