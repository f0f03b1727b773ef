"""Join helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aliases_of(aliases: DataFrame, kind: str) -> DataFrame:
    """One (label, category) row per label of one kind of the category alias table."""
    return (
        aliases.filter(F.col("kind") == kind)
        .select("label", "category")
        .dropDuplicates(["label"])
    )
