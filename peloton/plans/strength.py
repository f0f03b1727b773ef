"""Riders' speed on one scale across races in which most of them never meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.functions.durations import duration_us
from peloton.plans.season import roster_persons
from peloton.session import remove_made, stored, work_path, written


def lap_times(current: DataFrame, roster: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per finished stage of a person: person_id, course, y.

    A course is what riders of one stage and category share, and y is the
    natural logarithm of the time per lap. Results without laps, a readable time
    or a roster entry are left out.
    """
    time_us = duration_us("time_text")
    finished = F.col("status").isNull() | ~F.col("status").isin("DNF", "DNS")
    rows = current.where(finished & (F.col("laps") > 0) & (time_us > 0)).select(
        "race_id", "bib", F.struct("race_id", "stage", "category").alias("course"), F.log(time_us / 1e6 / F.col("laps")).alias("y")
    )
    return rows.join(roster_persons(roster, persons), ["race_id", "bib"]).select("person_id", "course", "y")


def _course_means(rows: DataFrame, value: str) -> DataFrame:
    """Per person, the sum over their rows of the course's mean value."""
    means = rows.groupBy("course").agg(F.avg(value).alias("mean"))
    return rows.select("person_id", "course").join(means, "course").groupBy("person_id").agg(F.sum("mean").alias("means"))


def rider_strength(times: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Each person's time relative to others on the same course: person_id, time_factor, stages.

    A time is taken as the course's level times the person's factor. Levels a and
    log-factors b minimise the sum of (y - a - b)² over all rows plus the sum of b²
    over all persons, so persons with few stages stay close to 1. With each
    level put at the mean of what its riders leave, one linear equation per
    person remains. They are solved by conjugate gradients: a step passes values
    from persons to courses and back, as two joins and two sums, and the driver
    sees only four totals. The steps needed grow with the square root of the most
    stages that one person has, not with the number of persons. They end when the
    remaining error, relative to the first, is below the tolerance.
    """
    spark, weight = times.sparkSession, F.col("stages") + 1
    rows = stored(times, "lap-times")
    sums = rows.groupBy("person_id").agg(F.count(F.lit(1)).alias("stages"), F.sum("y").alias("total"))
    rest = F.col("total") - F.col("means")
    start = sums.join(_course_means(rows, "y"), "person_id")
    state = stored(start.select("person_id", "stages", F.lit(0.0).alias("b"), rest.alias("rest"), (rest / weight).alias("step")), "rider-strength")
    first, path = None, None
    while True:
        moved = _course_means(rows.join(state.select("person_id", "step"), "person_id"), "step")
        change = (weight * F.col("step") - F.col("means")).alias("change")
        previous, path = path, work_path(spark, "rider-strength")
        written(state.join(moved, "person_id").select(*state.columns, change), path)
        if previous:
            remove_made(spark, previous)
        state = spark.read.parquet(path)
        error, along, cross, square = state.agg(
            F.sum(F.col("rest") ** 2 / weight), F.sum(F.col("step") * F.col("change")),
            F.sum(F.col("rest") * F.col("change") / weight), F.sum(F.col("change") ** 2 / weight),
        ).first()
        first = first or error
        if not error or error <= tolerance**2 * first:
            return state.select("person_id", F.exp("b").alias("time_factor"), "stages")
        length = error / along
        turn = max(1 - 2 * length * cross / error + length**2 * square / error, 0.0)
        left = F.col("rest") - length * F.col("change")
        state = state.select(
            "person_id", "stages", (F.col("b") + length * F.col("step")).alias("b"), left.alias("rest"),
            (left / weight + turn * F.col("step")).alias("step"),
        )
