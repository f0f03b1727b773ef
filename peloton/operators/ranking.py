"""Positions within groups and best-N selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def _sort_keys(order: list[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def _neighbourhood(df: DataFrame, column: str) -> Column:
    """A coarser value that sorts like the column: a few thousand neighbouring numbers, or texts with one beginning."""
    if isinstance(df.schema[column].dataType, NumericType):
        return F.floor(F.col(column) / 4096)
    return F.substring(F.col(column).cast("string"), 1, 2)


def assign_positions(df: DataFrame, by: list[str], order: list[tuple[str, bool]],
                     position: str = "position") -> DataFrame:
    """Number rows 1..n per group in the given order; ties never share a number.

    `order` is a list of (column, ascending) pairs whose last entry, a number or
    a text, breaks ties (bib or team).

    Rows are numbered in slices: those of one group that tie but for the last
    column and are neighbours in it. So a large group is spread over many tasks,
    also where most of its rows tie. A row's position is its number in its slice
    plus the sizes of the slices before it; these are added up per group over
    one row per slice, which are as few as the different times or points.
    """
    *leading, (last, ascending) = order
    places = [(c, asc) for c, asc in leading] + [("_near", ascending)]
    rows = df.withColumn("_slice", F.struct(*by, *(c for c, _ in leading), _neighbourhood(df, last).alias("_near")))
    earlier = (
        Window.partitionBy(*(F.col(f"_slice.{c}") for c in by))
        .orderBy(*_sort_keys([(f"_slice.{c}", asc) for c, asc in places]))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = rows.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_slice").orderBy(*_sort_keys(order)))
    numbered = rows.withColumn("_own", own).join(before, "_slice")
    return numbered.select(*df.columns, (F.col("_own") + F.col("_before")).cast("int").alias(position))


def assign_positions_simple(df: DataFrame, by: list[str], order: list[tuple[str, bool]],
                            position: str = "position") -> DataFrame:
    """Number rows 1..n per group with one window per group."""
    w = Window.partitionBy(*by).orderBy(*_sort_keys(order))
    return df.withColumn(position, F.row_number().over(w))


def best_n(df: DataFrame, by: list[str], order: list[tuple[str, bool]], n_col: str, max_n: int,
           rank_col: str = "rank_in_team") -> DataFrame:
    """Keep each group's first n rows, n taken per row from `n_col`.

    The literal bound max_n (the largest n) lets Spark insert a partial
    WindowGroupLimit before the shuffle, so even a huge group sends at most
    max_n rows per task to its window.
    """
    w = Window.partitionBy(*by).orderBy(*_sort_keys(order))
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .filter(F.col(rank_col) <= F.lit(max_n))
        .filter(F.col(rank_col) <= F.col(n_col))
    )
