"""Document operators against brute force, exact round trips and held-out labels, on small invented rows."""

import hashlib
import os
import random
import re
import struct
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from peloton.llm import exact_dedup, near_dedup, neighbours, packing, personal_data, pieces, quality, repeats, suffixes, token_files, toxicity
from peloton.llm.tokens import tokenizer_file

WORDS = ["road", "stage", "climb", "finish", "rider", "team", "sprint", "Étape", "crowd", "wheel", "rain", "valley", "gear", "pace"]
SCHEMA = "doc_id long, text string, hash string, rank int, n long"  # extra columns with names that operators use themselves
OPERATORS = {
    "exact": exact_dedup.identical_texts,
    "exact_kept": exact_dedup.drop_identical_texts,
    "near": lambda d: near_dedup.NearDuplicates().find(d),
    "near_kept": near_dedup.drop_near_duplicates,
    "pack": lambda d: packing.pack(d, tokenizer_file(), size=64),
    "personal": personal_data.find_personal_data,
    "masked": personal_data.mask_personal_data,
    "pieces": lambda d: pieces.encode_pieces(d, tokenizer_file("piece_bpe_32k.model")),
    "repeats": repeats.remove_repeats,
    "quality": lambda d: quality.score_quality(d, quality.fit(d, d.select("doc_id", F.lit(1).alias("quality")))),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit(d, d.select("doc_id", F.lit(0).alias("toxic")))),
}


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    base, passage = prose(rng, 120), prose(rng, 90)
    edited = base.split(" ")
    edited[40] = "different"
    texts = [None, "", " ", "one", "a  b \n c", base, base, base, " ".join(edited), base.upper(), "x" * 30_000, "road " * 3000]
    texts += [f"{prose(rng, 40)} {passage} {prose(rng, 30)}" for _ in range(6)] + [prose(rng, 60) for _ in range(6)]
    texts += ["road <|endoftext|> climb", "gear<|endoftext|><|endoftext|>\n pace  <|endoftext|>"]  # made up, with an added token
    return [(i * 3, t, "h", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_identical_texts_even_when_all_hashes_collide(docs, rows):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(t or "", []).append(i)
    for content_hash in (F.md5, lambda text: F.lit("same")):
        for r in exact_dedup.identical_texts(docs, content_hash).collect():
            text = next(t or "" for i, t, *_ in rows if i == r.doc_id)
            assert (r.keep_id, r.group_size, r.kept) == (max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_identical_texts(docs).columns == docs.columns


def test_one_row_of_identical_texts_stays_whatever_its_id(spark):
    rows = [(None, "a"), (None, "a"), (1, "b"), (1, "b"), (None, "b"), (2, "c"), (2, "d"), (3, "c"), (None, None), (4, ""), (None, "e")]
    kept = exact_dedup.drop_identical_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, "a"), (1, "b"), (2, "d"), (3, "c"), (4, ""), (None, "e")], key=str)


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = near_dedup.NearDuplicates().find(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_suffix_arrays_match_sorting():
    rng = random.Random(1)
    for _ in range(200):
        text = np.array([rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(1, 50))] * rng.choice([1, 3]) + [0])
        array = suffixes.suffix_array(text)
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        common, before = suffixes.permuted_common_prefixes(text, array)
        for a, b in zip(array[1:], array, strict=False):
            assert before[a] == b
            assert text[a : a + common[a]].tolist() == text[b : b + common[a]].tolist() and text[a + common[a]] != text[b + common[a]]


@pytest.mark.parametrize("stretches", [2000, 1])
def test_repeats_match_brute_force(docs, rows, stretches, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", stretches)  # 1 sends all shared anchors through the longer ones
    length, texts = 400, {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(t[x : x + length] for t in texts.values() for x in range(len(t) - length + 1))
    for r in repeats.remove_repeats(docs, length).collect():
        text = texts[r.doc_id]
        cut = np.zeros(len(text) + 1, np.int8)
        for x in range(len(text) - length + 1):
            if seen[text[x : x + length]] > 1:
                cut[x : x + length] = 1
        kept = bytes(b for b, c in zip(text, cut, strict=False) if not c)
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(text), cut.sum(), (np.diff(np.r_[0, cut]) == 1).sum(), kept)


def token_ids(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}


def test_token_files_round_trip(spark, docs, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    token_files.write_token_files(docs, folder, tokenizer_file())
    ids, start = token_ids(rows), 0
    got = {r.doc_id: r for r in token_files.read_in_order(spark, folder).collect()}
    for i in sorted(ids):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids[i]), zlib.crc32(np.array(ids[i], "<u4").tobytes()))
        start += len(ids[i])
    shuffled = token_files.read_index(spark, folder).orderBy(F.rand(1))
    assert {r.doc_id: r.ids for r in token_files.fetch(shuffled).collect()} == ids


def test_damaged_records_are_found(tmp_path):
    record = token_files.frame(struct.pack("<q", 5) + b"abcd")
    for place in range(len(record)):
        path = tmp_path / f"{place}"
        path.write_bytes(record[:place] + bytes([record[place] ^ 1]) + record[place + 1 :])
        with open(path, "rb") as stream, pytest.raises(ValueError):
            token_files.read_frame(stream)


def test_packing_fills_sequences_without_gaps(docs, rows):
    packed = packing.pack(docs, tokenizer_file(), size=64, with_ids=True)
    ids = token_ids(rows)
    found, places = {i: {} for i in ids}, {}
    for r in packed.collect():
        found[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length <= 64 and (r.length == 64 or r.piece == 0)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: [t for _, p in sorted(parts.items()) for t in p] for i, parts in found.items()} == ids
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r.n_tokens for r in packing.sequences(packed).collect()) == sum(map(len, ids.values()))


def test_pipeline_gives_the_ids_of_whole_sequences(spark, docs, rows):
    sequences = packing.sequences(corpus_pipeline.pack_sequences(spark, docs, "")).collect()
    packed = Counter(t for r in sequences for t in np.frombuffer(r.ids, "<u4").tolist())
    assert packed == Counter(t for ids in token_ids(rows).values() for t in ids)


def test_pieces_equal_the_library(docs, rows):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    got = pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    assert all(r.restored for r in got.collect())
    assert {r.doc_id: r.ids for r in got.collect()} == {i: model.encode(t or "") for i, t, *_ in rows}
    back = pieces.decode_pieces(got, tokenizer_file("piece_bpe_32k.model"))
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t, *_ in rows}


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf", "identity"])
@pytest.mark.parametrize("mark", [True, False])
def test_pieces_follow_the_normaliser_of_the_model(tmp_path, rows, rules, mark):
    from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

    texts = [t for _, t, *_ in rows if t and len(t) < 10_000]
    texts += ["  Ｒｏａｄ\u3000ﬁnish \t 1½ ", "E\u0301tape ㌔ ①  ", " ▁ ", "\u200b", "road ▁", "¨ \u00a0x\u0308"]  # made-up odd characters
    options = {"normalization_rule_name": rules, "add_dummy_prefix": mark, "model_type": "bpe", "byte_fallback": True, "minloglevel": 2}
    SentencePieceTrainer.train(sentence_iterator=iter(texts), model_prefix=f"{tmp_path}/m", vocab_size=400, hard_vocab_limit=False, **options)
    model, own = SentencePieceProcessor(model_file=f"{tmp_path}/m.model"), pieces.PieceTransducer.load(f"{tmp_path}/m.model")
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<i4").tolist()
        assert ids == model.encode(text), text
        assert own.decode(ids) == model.decode(ids)


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, v) for i, v in enumerate(rng.normal(size=(300, 8)).round(1).tolist())] + [(400 + i, [0.5] * 8) for i in range(60)]
    odd = [(500, None), (501, [0.0] * 8), (502, [float("nan")] + [1.0] * 7), (503, [None] + [1.0] * 7), (504, [float("inf")] * 8), (505, [])]
    usable = neighbours.usable_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"))
    got = {}
    for r in neighbours.nearest(usable.where("vec_id % 20 = 0"), usable, k=20, query_block=7, vector_block=50).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    ids, table = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    for q in ids[ids % 20 == 0]:
        score = (table * table[ids == q][0]).sum(1)
        order = [int(i) for i in ids[np.lexsort((ids, -score))] if i != q][:20]
        assert [got[q][k] for k in range(1, 21)] == order
    assert len(got) == (ids % 20 == 0).sum()


def test_nearest_among_copies_and_without_rows(spark):
    # Equal and almost equal vectors, more of them than fit one block, with a repeated id.
    rng = np.random.default_rng(6)
    table = np.concatenate([np.ones((150, 4)), 1 + 1e-6 * rng.normal(size=(150, 4)), rng.normal(size=(100, 4))])
    vectors = spark.createDataFrame([*enumerate(table.tolist()), (7, [1.0] * 4), (7, [2.0] * 4)], "vec_id long, embedding array<double>")
    usable, ids = neighbours.usable_vectors(vectors), np.arange(400)
    found = neighbours.nearest(usable.where("vec_id % 20 = 0"), usable, k=5, query_block=8, vector_block=64).collect()
    for q in ids[::20]:
        score = (table * table[q]).sum(1)
        want = [int(i) for i in np.lexsort((ids, -score)) if i != q][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert neighbours.nearest(usable.where("vec_id < 0"), usable).count() == 0
    assert neighbours.nearest(usable, usable.where("vec_id < 0")).count() == 0


def test_personal_data(spark):
    # Invented addresses, numbers and keys.
    text = "é a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1 007.0.0.255 c 4111 1111 1111 1111 c 4111111111111112 +1 (555) 010-99 99 +12 3"
    secrets = [f'x token = "{hashlib.sha1(bytes([i])).hexdigest()}" y' for i in range(40)]
    plain = [f"order 2024-01-{i:02d}-0000000 and stage1finish2road3" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate([text, None, "", *secrets, *plain])), "doc_id long, text string")
    got = {r.doc_id: [(s["kind"], s["value"]) for s in r["_spans"]] for r in personal_data.find_personal_data(docs).collect()}
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}"}
    for kind, pattern in patterns.items():
        want = [m[0] for m in re.finditer(pattern, text) if kind != "ip" or all(int(p) < 256 for p in m[0].split("."))]
        assert [v for k, v in got[0] if k == kind] == want
    assert [v for k, v in got[0] if k in ("card", "phone")] == ["4111 1111 1111 1111", "+1 (555) 010-99 99"]
    assert all([k for k, _ in got[i]] == ["secret"] for i in range(3, 43))
    assert not any(k == "secret" for i in (1, 2, *range(43, 83)) for k, _ in got[i])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[3] == 'x token = "<secret>" y' and masked[1] is None and masked[0].startswith("é <email><email> <ip>.<ip> 999")


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_classifiers_on_held_out_rows(spark, kind):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words, label = prose(rng, 60).split(" "), rng.random() < 0.5
        if kind == "quality" and not label:
            words = [w + rng.choice(["###", "$$$"]) for w in words]
        if kind == "toxic" and label:  # made-up insults, some disguised with digits or a Cyrillic letter
            words[rng.randrange(60)] = rng.choice(["grumblewort", "Grumbl3wort", "snarlpate", "snаrlpate"])
        rows.append((i, " ".join(words), int(label)))
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0)], "doc_id long, text string, label int")
    labels = docs.where("doc_id % 3 > 0").withColumnRenamed("label", kind)
    fit, score = (quality.fit, quality.score_quality) if kind == "quality" else (toxicity.fit, toxicity.score_toxicity)
    scored = score(docs, fit(docs, labels, label=kind)).join(docs.select("doc_id", "label"), "doc_id").collect()
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.doc_id % 3 == 0 and r.doc_id < 900]
    assert np.mean([r.predicted == r.label for r in held_out]) > 0.95


def test_tokenizer_folder_is_an_argument():
    assert tokenizer_file("a.json", "/some/folder") == os.path.join("/some/folder", "a.json")
