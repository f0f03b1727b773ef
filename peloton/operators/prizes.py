"""Prize matching, points totals and time bonuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.rules import MICROS

AWARD_COLUMNS = [
    "race_id", "stage", "category", "prize_type", "lap", "place", "bib", "credit", "unit",
    "first_name", "last_name",
]


def award_prizes(schedule: DataFrame, placings: DataFrame, roster: DataFrame,
                 match_prize_type: bool = False) -> DataFrame:
    """One award row per matching schedule row, resolved placing and roster row.

    By default prize type is not a matching key: a placing on a lap shared by
    two prize types earns both, and filling both types' rows doubles them.
    With match_prize_type, each form row earns only its own prize type.
    Bibs without a current roster row earn nothing.

    Stored schedules repeat so much that their files are a hundredth of their
    rows in memory. Spark judges by the files and would send all rows to every
    executor through the driver, so the join is by sorted partitions.
    """
    keys = ["race_id", "stage", "category", "lap", "place"]
    p = placings.select(*keys, "bib", *(["prize_type"] if match_prize_type else []))
    if match_prize_type:
        keys = keys + ["prize_type"]
    names = roster.select("race_id", "bib", "first_name", "last_name")
    return (
        schedule.select(*keys, *(["prize_type"] if not match_prize_type else []), "credit", "unit")
        .join(p.hint("merge"), keys, "inner")
        .join(names, ["race_id", "bib"], "inner")
        .select(*AWARD_COLUMNS)
    )


def points_totals(awards: DataFrame, by: tuple[str, ...] = ("race_id", "category", "prize_type")) -> DataFrame:
    """Summed credits per rider within the groups of `by`; unit is ignored."""
    return awards.groupBy(*by, "bib").agg(
        F.first("first_name").alias("first_name"),
        F.first("last_name").alias("last_name"),
        F.sum("credit").alias("points"),
    ).select(*by, "bib", "first_name", "last_name", "points")


def unclaimed_prizes(schedule: DataFrame, awards: DataFrame, raw_placings: DataFrame) -> DataFrame:
    """Offered prizes without an award, with the number of filled form rows for them.

    No entries mean an open or missing form line; entries without an award name
    an unknown chip or a bib that is not on the roster.
    """
    keys = ["race_id", "stage", "category", "prize_type", "lap", "place"]
    entries = (
        raw_placings.filter(F.col("bib").isNotNull() | F.col("chip").isNotNull())
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("entries"))
    )
    open_ = schedule.select(*keys).distinct().join(awards.select(*keys), keys, "left_anti")
    return open_.join(entries, keys, "left").select(*keys, F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"))


def _time_awards(awards: DataFrame, time_prize_type: str) -> DataFrame:
    return awards.filter(F.col("prize_type") == time_prize_type)


def stage_bonuses(awards: DataFrame, time_prize_type: str = "Zeit") -> DataFrame:
    """Time bonus per race, stage and bib, summed over categories, in microseconds."""
    return (
        _time_awards(awards, time_prize_type)
        .groupBy("race_id", "stage", "bib")
        .agg((F.sum("credit") * F.lit(MICROS)).alias("bonus_us"))
    )


def rider_bonuses(awards: DataFrame, time_prize_type: str = "Zeit") -> DataFrame:
    """Time bonus per race and bib over all stages and categories, in microseconds."""
    return (
        _time_awards(awards, time_prize_type)
        .groupBy("race_id", "bib")
        .agg((F.sum("credit") * F.lit(MICROS)).alias("bonus_us"))
    )
