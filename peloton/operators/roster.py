"""Roster registrations to the current roster, and chip-to-bib resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.functions.text import normal_team_name
from peloton.operators.joins import aliases_of
from peloton.operators.results import latest_per_key

ROSTER_COLUMNS = [
    "race_id", "bib", "rider_id", "chip", "first_name", "last_name", "team", "uci_id",
    "rider_class", "category", "registered_at",
]


def current_roster(riders: DataFrame, aliases: DataFrame) -> DataFrame:
    """One registration per (race_id, bib): the latest, ties to the greatest rider_id.

    The rider class is recoded to a rating category through the 'roster'
    aliases; an unknown class passes through unchanged.
    """
    latest = latest_per_key(
        riders.filter(F.col("bib").isNotNull()),
        ["race_id", "bib"],
        [F.desc("registered_at"), F.desc("rider_id")],
    )
    roster_map = aliases_of(aliases, "roster").withColumnRenamed("category", "_mapped")
    return (
        latest.join(roster_map, latest["rider_class"] == roster_map["label"], "left")
        .withColumn("category", F.coalesce(F.col("_mapped"), F.col("rider_class")))
        .select(*ROSTER_COLUMNS)
    )


def drop_unfilled_placings(raw_placings: DataFrame) -> DataFrame:
    """Drop prize-form rows in which neither a bib nor a chip was entered."""
    return raw_placings.dropna(how="all", subset=["bib", "chip"])


def chip_owners(roster: DataFrame) -> DataFrame:
    """Per (race_id, chip): the number of bibs carrying it and the highest of them."""
    return (
        roster.filter(F.col("chip").isNotNull())
        .groupBy("race_id", "chip")
        .agg(F.count(F.lit(1)).alias("n_bibs"), F.max("bib").alias("chosen_bib"))
    )


def duplicate_chips(roster: DataFrame) -> DataFrame:
    """Chips shared by two or more bibs of one race."""
    return chip_owners(roster).filter(F.col("n_bibs") >= 2)


def resolve_bibs(raw_placings: DataFrame, roster: DataFrame) -> DataFrame:
    """Placings by bib: a given bib wins, otherwise the chip's owner in the race.

    Rows with an unknown chip and no bib are dropped (they are validation
    findings); repeated rows stay repeated.
    """
    columns = ["race_id", "stage", "category", "prize_type", "lap", "place", "bib"]
    by_chip = raw_placings.filter(F.col("bib").isNull() & F.col("chip").isNotNull()).drop("bib")
    owners = chip_owners(roster).select("race_id", "chip", F.col("chosen_bib").alias("bib")).filter(F.col("bib").isNotNull())
    given = raw_placings.filter(F.col("bib").isNotNull())
    return given.select(*columns).unionByName(by_chip.join(owners, ["race_id", "chip"], "inner").select(*columns))


def with_unknown_chip(placings: DataFrame, roster: DataFrame) -> DataFrame:
    """Placings given only by a chip that no current roster row of the race carries."""
    chips = roster.filter(F.col("chip").isNotNull()).select("race_id", "chip").distinct()
    return placings.filter(F.col("bib").isNull() & F.col("chip").isNotNull()).join(chips, ["race_id", "chip"], "left_anti")


def unknown_chip_placings(raw_placings: DataFrame, roster: DataFrame) -> DataFrame:
    """Form rows given only by an unknown chip."""
    return with_unknown_chip(raw_placings, roster).select(
        "race_id", "stage", "category", "prize_type", "lap", "place", "chip", "entered_at"
    )


def team_name_variants(roster: DataFrame) -> DataFrame:
    """Team names of one race that differ only in case or white space."""
    return (
        roster.filter(F.col("team").isNotNull())
        .withColumn("team_normal", normal_team_name("team"))
        .groupBy("race_id", "team_normal")
        .agg(F.countDistinct("team").alias("variants"), F.count(F.lit(1)).alias("riders"))
        .filter(F.col("variants") >= 2)
    )
