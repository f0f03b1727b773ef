"""One job per operator over a folder of tables; each takes (spark, tables_folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peloton.llm import (
    exact_dedup, fill_in_middle, main_text, near_dedup, neighbours, packing, personal_data, pieces, quality, repeats, token_files, toxicity, whitening,
)
from peloton.llm.tokens import tokenizer_file
from peloton.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold_of(folds: int) -> Column:
    """A stable fold of each document, from 0 to folds - 1."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _fold_of(5) == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and summarise what is read back from them."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file())
    return token_files.read_in_order(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near duplicates: 4-word shingles, similarity of 0.8 or more."""
    return near_dedup.NearDuplicates(width=4, percent=80).find(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = neighbours.usable_vectors(_table(spark, folder, "embeddings"))
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [personal_data.count_of("_known", kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    known = F.sha2(personal_data.written(F.col("_known")), 256)
    return found.select("doc_id", *counts, known.alias("base_sha256"), personal_data.written(F.col("_spans")).alias("spans"))


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of identical texts."""
    return exact_dedup.identical_texts(_table(spark, folder, "documents"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them again."""
    return pieces.encode_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; fold 2 of 4 is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _fold_of(4) == 2
    model = quality.fit(docs, labels.where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file(), size=2048)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as digests of the new text and of the text put together again."""
    cut = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first 32 whitened components, with the share of variance that each explains."""
    vectors = whitening.fixed_point(_table(spark, folder, "embeddings"))
    model = whitening.fit(vectors, k=32)
    error = whitening.identity_error(vectors, model) if model else None
    explained = F.array(*(F.lit(float(e)) for e in (model.explained if model else []))).cast("array<double>")
    each = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else None).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
