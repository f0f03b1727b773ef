"""Tables with missing ids, repeated rows, and columns named like those that operators use inside; the pipeline as a whole."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from peloton.llm import exact_dedup, packing, personal_data, token_files
from peloton.llm.tokens import tokenizer_file
from peloton.session import work_path

CLASHING = "doc_id long, text string, _known string, _spans string, _secrets string, _no_text string, _hash string, _row string"


@pytest.fixture(scope="module")
def docs(spark):
    own = ("a", "b", "c", "d", "e", "f")
    texts = [(1, "write to kim@example.com"), (1, "write to kim@example.com"), (None, "rain"), (2, None), (None, "rain")]  # made up
    return spark.createDataFrame([(i, t, *own) for i, t in texts], CLASHING)


def test_own_columns_stay(docs):
    for change in (exact_dedup.drop_identical_texts, personal_data.mask_personal_data):
        got = change(docs)
        assert got.columns == docs.columns
        assert {tuple(r)[2:] for r in got.collect()} == {("a", "b", "c", "d", "e", "f")}
    masked = [r.text for r in personal_data.mask_personal_data(docs).where("doc_id = 1").collect()]
    assert masked == ["write to <email>"] * 2
    assert exact_dedup.drop_identical_texts(docs).count() == 3


def test_token_files_of_rows_without_ids_and_of_none(spark, docs):
    for table, want in ((docs, [None, None, 1, 1, 2]), (docs.limit(0), [])):
        path = work_path(spark, "token-files")
        token_files.write_token_files(table, path, tokenizer_file())
        assert [r.doc_id for r in token_files.read_in_order(spark, path).orderBy("start").collect()] == want


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("ro", "cli", "sta", "whe", "val", "pa") for b in ("ad", "mb", "ge", "el", "ley", "ce")]
    good = [" ".join(rng.choices(words, k=80)).capitalize() + "." for _ in range(60)]
    junk = ["".join(rng.choices("#$%&*0123456789 ", k=400)) for _ in range(60)]
    near = good[0].replace(" ", " ", 1).rsplit(" ", 1)[0] + " end."
    texts = good + junk + [good[1], near, good[2] + " Mail kim@example.com"]  # an address made up for the test
    folder = f"file://{tmp_path}"
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len(kept) == 60 and not kept & set(range(60, 120))  # one of each pair of copies and of near copies
    assert len(kept & {0, 121}) == len(kept & {1, 120}) == len(kept & {2, 122}) == 1
    assert packing.sequences(packed).agg(F.count(F.lit(1))).first()[0] >= 1
