"""Season views across races: persons, series points and participation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.operators.ranking import assign_positions


def roster_persons(roster: DataFrame, persons: DataFrame) -> DataFrame:
    """Current roster rows (race_id, bib) with the person of their registration."""
    return roster.select("race_id", "bib", "rider_id").join(persons, "rider_id", "inner")


def series_points_standings(points_totals: DataFrame, roster: DataFrame, persons: DataFrame) -> DataFrame:
    """Season points per category, prize type and person, ranked by points, then races, then person."""
    totals = (
        points_totals.join(roster_persons(roster, persons), ["race_id", "bib"], "inner")
        .groupBy("category", "prize_type", "person_id")
        .agg(F.sum("points").alias("points"), F.countDistinct("race_id").alias("races"))
    )
    ranked = assign_positions(
        totals, ["category", "prize_type"], [("points", False), ("races", False), ("person_id", True)]
    )
    return ranked.select("category", "prize_type", "position", "person_id", "points", "races")


def rider_season_summary(current: DataFrame, roster: DataFrame, persons: DataFrame) -> DataFrame:
    """Per person: races entered, stages with a current result, DNF and DNS counts."""
    entries = roster_persons(roster, persons)
    races = entries.groupBy("person_id").agg(F.countDistinct("race_id").alias("races"))
    results = (
        current.select("race_id", "bib", "status")
        .join(entries, ["race_id", "bib"], "inner")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("stages"),
            F.sum(F.when(F.col("status") == "DNF", 1).otherwise(0)).cast("bigint").alias("dnf"),
            F.sum(F.when(F.col("status") == "DNS", 1).otherwise(0)).cast("bigint").alias("dns"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return races.join(results, "person_id", "left").select(
        "person_id", "races",
        F.coalesce("stages", zero).alias("stages"),
        F.coalesce("dnf", zero).alias("dnf"),
        F.coalesce("dns", zero).alias("dns"),
    )
