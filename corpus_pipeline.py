"""From raw documents to packed training sequences, in stages that are each stored before the next one starts.

Every stage takes (spark, docs, tables_folder) and returns a DataFrame. All but
the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peloton.llm import exact_dedup, near_dedup, packing, personal_data, quality
from peloton.llm.tokens import tokenizer_file
from peloton.session import stored


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier, trained on the labelled ones, does not reject."""
    return quality.keep_good(docs, quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet")), threshold=0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dedup.drop_identical_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place their pieces, with their ids, in sequences of 2048 tokens.

    `packing.sequences` joins the pieces to whole sequences.
    """
    return packing.pack(docs, tokenizer_file(), size=2048, with_ids=True)


STAGES = [
    ("quality", drop_bad_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
