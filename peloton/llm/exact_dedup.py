"""Documents with identical texts, found by content hash and byte comparison."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peloton.llm.names import free_name


def identical_texts(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group documents by text; of equal texts the row with the largest doc_id stays.

    Texts meet by their 128-bit content hash; grouping by the text itself
    inside a hash group compares the bytes, so that colliding hashes never
    join different texts. Copies collapse before the shuffle, however many
    there are. A null text counts as empty and equals other empty texts.
    Rows repeated with the same doc_id are one document and share its fate;
    an empty table gives an empty result. Columns other than doc_id and text
    are not read.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = (
        texts.groupBy(content_hash(F.col("text")).alias("hash"), "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # The second digest tells texts apart whose content hashes collide.
    members = texts.select("doc_id", content_hash(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_identical_texts(docs: DataFrame) -> DataFrame:
    """One row of each group of identical texts, with all its columns: the one with the largest doc_id.

    Rows count one by one, so copies go also where doc_id is null or repeated,
    and different texts under one doc_id stay. A row without a doc_id stays
    only if no copy has one. A null text equals empty texts.
    """
    text = F.coalesce("text", F.lit(""))
    no_text = free_name(docs, "_no_text")
    others = F.struct(F.col("text").isNull().alias(no_text), *(F.col(c) for c in docs.columns if c != "text"))
    # The order is a struct because rows whose order is null would be passed over.
    groups = docs.groupBy(F.md5(text).alias("_hash"), text.alias("_text")).agg(F.max_by(others, F.struct("doc_id")).alias("_row"))
    own_text = F.when(~F.col("_row")[no_text], F.col("_text")).alias("text")
    return groups.select(*(own_text if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))
