"""Names for intermediate columns that no table's own columns clash with."""

from pyspark.sql import DataFrame


def free_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as it takes for df to have no such column, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
