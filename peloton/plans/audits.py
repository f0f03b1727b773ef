"""Audits of results and roster: what corrections changed, lists out of order, riders missing from the roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peloton.functions.durations import duration_us
from peloton.operators.results import RESULT_KEY
from peloton.plans.season import roster_persons

#: Result columns that a correction can change, in the order in which changes are listed.
CORRECTED = ["category", "place", "last_name", "first_name", "laps", "time_text", "status"]


def correction_audit(stage_results: DataFrame, delivery_sources: DataFrame) -> DataFrame:
    """One row per later delivery of a rider's stage result: who sent it, and what it changed.

    Deliveries are compared with the one directly before them by time received.
    Text compares exactly, and null differs from an empty text. The change of time
    is null where either time is missing or unreadable.
    """
    sources = delivery_sources.dropDuplicates(["result_id"])
    deliveries = stage_results.dropDuplicates(["result_id"]).join(sources, "result_id", "left")
    order = Window.partitionBy(*RESULT_KEY).orderBy("received_at", "result_id")
    kept = F.struct("result_id", "source", *CORRECTED)
    pairs = deliveries.withColumns({"before": F.lag(kept).over(order), "is_current": F.lead("result_id").over(order).isNull()})
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), c) for c in CORRECTED)))
    return pairs.where("before is not null").select(
        "result_id", *RESULT_KEY, "received_at", "source", F.col("before.result_id").alias("previous_result_id"),
        F.col("before.source").alias("previous_source"), changed.alias("changes"),
        (duration_us("time_text") - duration_us(F.col("before.time_text"))).alias("time_change_us"), "is_current",
    )


def misplaced_finishers(current: DataFrame) -> DataFrame:
    """Finishers with the place they earned who have someone of equal or less performance before them, or of equal or more behind.

    Both riders of every conflict are among them, so conflicts can be counted on these rows alone.
    """
    group = ["race_id", "stage", "category"]
    finished = F.col("status").isNull() | ~F.col("status").isin("DNF", "DNS")
    rows = current.withColumn("_us", duration_us("time_text")).where(
        finished & F.col("place").isNotNull() & F.col("laps").isNotNull() & F.col("_us").isNotNull()
    )
    best_first = Window.partitionBy(*group).orderBy(F.desc("laps"), "_us")
    worst_first = Window.partitionBy(*group).orderBy(F.desc("earned_place"))
    earned = rows.select(*group, "bib", "place", F.rank().over(best_first).cast("long").alias("earned_place"),
                         F.max("place").over(best_first).alias("_last_of_better"))
    compared = earned.withColumn("_first_of_worse", F.min("place").over(worst_first))
    return compared.where("_last_of_better > place or _first_of_worse < place").drop("_last_of_better", "_first_of_worse")


def printed_place_conflicts(current: DataFrame) -> DataFrame:
    """Finishers whose printed place contradicts their laps and time, with the place they earned.

    More laps beat fewer, then less time beats more. `slower_ahead` counts riders
    with a smaller place whom the rider beats, `faster_behind` those with a greater
    place who beat the rider.

    Pairs are counted, not formed: of two places, the smaller has a 0 in the first
    binary digit in which they differ. So for each digit, riders whose places agree
    before it are put in order of performance, and those with the other digit are
    counted on the better or the worse side. Riders without a conflict are left out
    first, as they would only add a row per digit.
    """
    group = ["race_id", "stage", "category"]
    placed = misplaced_finishers(current).withColumn("_digits", F.max(F.length(F.bin("place"))).over(Window.partitionBy(*group)))
    digit = F.expr("shiftright(place, _digit)")
    by_digit = placed.withColumn("_digit", F.explode(F.sequence(F.lit(0), F.col("_digits") - 1))).select(
        *group, "bib", "place", "earned_place", "_digit", (digit % 2).alias("_one"), F.floor(digit / 2).alias("_before")
    )
    alike = Window.partitionBy(*group, "_digit", "_before")
    in_order = alike.orderBy("earned_place")
    up_to = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    better = in_order.rangeBetween(Window.unboundedPreceding, -1)
    ahead = F.sum(1 - F.col("_one")).over(alike) - F.sum(1 - F.col("_one")).over(up_to)
    behind = F.coalesce(F.sum("_one").over(better), F.lit(0))
    counted = by_digit.withColumns({"_ahead": F.when(F.col("_one") == 1, ahead).otherwise(0), "_behind": F.when(F.col("_one") == 0, behind).otherwise(0)})
    return (
        counted.groupBy(*group, "bib", "place", "earned_place")
        .agg(F.sum("_ahead").alias("slower_ahead"), F.sum("_behind").alias("faster_behind"))
        .where("slower_ahead > 0 or faster_behind > 0")
    )


def plain_name(name: str) -> Column:
    """A name as it is compared: lower case, umlauts spelled out, white space trimmed and single."""
    text = F.lower(name)
    for umlaut, letters in {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}.items():
        text = F.replace(text, F.lit(umlaut), F.lit(letters))
    return F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), "^ | $", "")


def roster_gap_candidates(current: DataFrame, roster: DataFrame, riders: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons who may be riding under bibs that have results but no roster entry: those of the same name.

    Persons who already have a bib in the race are left out. `registered` tells
    whether the person registered for the race without being given a bib.
    """
    first = F.min(F.struct("stage", "first_name", "last_name")).alias("row")
    gaps = current.join(roster.select("race_id", "bib"), ["race_id", "bib"], "left_anti").groupBy("race_id", "bib").agg(first)
    names = [plain_name("first_name").alias("_first"), plain_name("last_name").alias("_last")]
    gaps = gaps.select("race_id", "bib", "row.*").select("race_id", "bib", *names)
    known = riders.join(persons, "rider_id").select("person_id", "rider_id", "registered_at", *names)
    latest = known.groupBy("_first", "_last", "person_id").agg(F.max(F.struct("registered_at", "rider_id"))["rider_id"].alias("rider_id"))
    placed = roster_persons(roster, persons).select("race_id", "person_id").distinct()
    waiting = riders.where("bib is null").join(persons, "rider_id").select("race_id", "person_id", F.lit(True).alias("_waiting")).distinct()
    found = (
        gaps.join(latest, ["_first", "_last"]).join(placed, ["race_id", "person_id"], "left_anti")
        .join(waiting, ["race_id", "person_id"], "left")
    )
    return found.select(
        "race_id", "bib", "person_id", "rider_id", F.coalesce("_waiting", F.lit(False)).alias("registered"),
        F.count(F.lit(1)).over(Window.partitionBy("race_id", "bib")).alias("candidates"),
    )
