"""Standings straight from race workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.functions.durations import duration_text, duration_us
from peloton.operators import prizes, roster, sheets
from peloton.operators.ranking import assign_positions
from peloton.rules import Rules
from peloton.tables import RaceTables


def workbook_standings(t: RaceTables, rules: Rules = Rules()) -> DataFrame:
    """Individual overall standings of the races whose results, prizes and forms come as workbooks.

    A missing time counts as the penalty of the rules, and rows with an
    unreadable time are left out. Every remaining row of a rider counts. Names
    and category come from the first row by stage name, file, sheet and row.
    """
    rows = sheets.parse_stage_results(t.cells, t.stages, t.category_aliases)
    time = F.when(F.col("time_text").isNull(), F.lit(rules.missing_time_us)).otherwise(duration_us("time_text"))
    first = F.min(F.struct("stage", "file", "sheet", "row", "category", "last_name", "first_name"))
    totals = (
        rows.withColumn("time_us", time).filter(F.col("time_us").isNotNull())
        .groupBy("race_id", "bib")
        .agg(first.alias("first"), F.sum("time_us").alias("total_us"), F.count(F.lit(1)).cast("int").alias("stages_counted"))
    )
    riders = roster.current_roster(t.riders, t.category_aliases)
    schedule = sheets.parse_prize_schedule(t.cells, t.races, t.stages, t.category_aliases)
    placings = roster.resolve_bibs(sheets.parse_prize_forms(t.cells, t.races), riders)
    bonuses = prizes.rider_bonuses(prizes.award_prizes(schedule, placings, riders), rules.time_prize_type)
    net = totals.join(bonuses, ["race_id", "bib"], "left").select(
        "race_id", "bib", "first.category", "first.last_name", "first.first_name",
        (F.col("total_us") - F.coalesce("bonus_us", F.lit(0))).alias("time_us"), "stages_counted",
    )
    ranked = assign_positions(net, ["race_id", "category"], [("time_us", True), ("bib", True)])
    return ranked.select(
        "race_id", "category", "position", "bib", "last_name", "first_name", "time_us",
        duration_text("time_us").alias("time_text"), "stages_counted",
    )
