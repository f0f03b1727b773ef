"""Result deliveries to current results, stage times and overall times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peloton.functions.durations import duration_us, is_duration
from peloton.rules import Rules

RESULT_KEY = ["race_id", "stage", "bib"]


def latest_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """Keep one row per key: the first by `order` (give descending columns for 'latest').

    Rows are dealt out by key before they are sorted. Sorting them where they are
    read would thin out repeated keys earlier, but most keys come once, and a task
    would have to hold a whole part of a file, whose rows take ten times as much
    memory as on disk.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.repartition(*key).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_result_corrections(stage_results: DataFrame) -> DataFrame:
    """Current results: per (race_id, stage, bib) the latest delivery.

    The delivery with the greatest received_at wins, ties going to the
    greatest result_id. Repeats of a delivery are identical, so which copy
    survives does not matter. The merge is idempotent: merging its own output
    with any already-applied rows gives the same table.
    """
    return latest_per_key(stage_results, RESULT_KEY, [F.desc("received_at"), F.desc("result_id")])


def parse_result_times(stage_results: DataFrame) -> DataFrame:
    """One row per delivery with its time parsed to microseconds and a validity flag."""
    return (
        stage_results.select("result_id", "time_text")
        .dropDuplicates(["result_id"])
        .select("result_id", "time_text", duration_us("time_text").alias("time_us"),
                is_duration("time_text").alias("valid"))
    )


def unparseable_result_times(current: DataFrame) -> DataFrame:
    """Current result rows whose time text is present but not a valid duration."""
    return current.filter(F.col("time_text").isNotNull() & ~is_duration("time_text")).select(
        "race_id", "stage", "bib", "result_id", "time_text"
    )


def stage_times(current: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Every current result row with its stage time in microseconds.

    A missing time text becomes the penalty whatever the status; malformed
    text gives a null time (the row is then left out of the standings).
    """
    time_us = F.when(F.col("time_text").isNull(), F.lit(rules.missing_time_us)).otherwise(
        duration_us("time_text")
    )
    return current.select(
        "race_id", "stage", "bib", "category", "laps", "status", "last_name", "first_name",
        time_us.alias("time_us"),
    )


def stage_benchmarks(times: DataFrame) -> DataFrame:
    """Best time and most laps per race, stage and category, each taken on its own."""
    return (
        times.filter(F.col("time_us").isNotNull())
        .groupBy("race_id", "stage", "category")
        .agg(F.min("time_us").alias("best_us"), F.max("laps").alias("best_laps"))
    )


def lap_adjusted_times(times: DataFrame) -> DataFrame:
    """Add the lap-deficit penalty: each missing lap costs the best time per lap.

    The penalty deficit * best_us / best_laps is rounded half up to a whole
    microsecond in integer arithmetic. The benchmarks are a small aggregate
    joined back on the group key (AQE broadcasts it when it is small), which
    keeps a crowded stage from landing in one window partition.
    """
    timed = times.filter(F.col("time_us").isNotNull())
    bench = stage_benchmarks(timed)
    joined = timed.join(
        bench,
        (timed["race_id"] == bench["race_id"]) & (timed["stage"] == bench["stage"])
        & timed["category"].eqNullSafe(bench["category"]),
        "inner",
    ).select(timed["*"], bench["best_us"], bench["best_laps"])
    deficit = (F.col("best_laps") - F.col("laps")).cast("bigint")
    penalty = F.floor(
        (F.lit(2) * deficit * F.col("best_us") + F.col("best_laps")).cast("decimal(38,0)")
        / (F.lit(2) * F.col("best_laps")).cast("decimal(38,0)")
    ).cast("bigint")
    adjusted = F.when(
        F.col("laps").isNotNull() & (F.col("laps") < F.col("best_laps")),
        F.col("time_us") + penalty,
    ).otherwise(F.col("time_us"))
    return joined.select(
        "race_id", "stage", "bib", "category", "laps", "status", "last_name", "first_name",
        "time_us", adjusted.alias("adjusted_us"),
    )


def unadjusted_times(times: DataFrame) -> DataFrame:
    """The rows of `lap_adjusted_times` without a penalty, for standings that ignore laps: no benchmarks are needed."""
    return times.dropna(subset=["time_us", "race_id", "stage"]).withColumn("adjusted_us", F.col("time_us"))


def stage_net_times(adjusted: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Stage times less the stage's time bonus (zero when there is none)."""
    b = bonuses.select("race_id", "stage", "bib", "bonus_us")
    bonus = F.coalesce(F.col("bonus_us"), F.lit(0).cast("bigint"))
    return adjusted.join(b, RESULT_KEY, "left").select(
        "race_id", "stage", "bib", "category", "last_name", "first_name", "time_us", "adjusted_us",
        bonus.alias("bonus_us"),
        (F.col("time_us") - bonus).alias("net_us"),
        (F.col("adjusted_us") - bonus).alias("net_laps_us"),
    )


def overall_times(adjusted: DataFrame) -> DataFrame:
    """Summed stage times per race and bib, raw and lap-adjusted, before bonuses.

    Category and names come from the bib's row with the smallest stage name.
    """
    first = F.min(F.struct("stage", "category", "last_name", "first_name")).alias("first")
    return (
        adjusted.groupBy("race_id", "bib")
        .agg(
            F.sum("time_us").alias("total_us"),
            F.sum("adjusted_us").alias("total_laps_us"),
            F.count(F.lit(1)).cast("int").alias("stages_counted"),
            first,
        )
        .select(
            "race_id", "bib", "first.category", "first.last_name", "first.first_name",
            "total_us", "total_laps_us", "stages_counted",
        )
    )


def overall_net_times(totals: DataFrame, rider_bonuses: DataFrame) -> DataFrame:
    """Race totals less the rider's whole-race time bonus."""
    b = rider_bonuses.select("race_id", "bib", "bonus_us")
    bonus = F.coalesce(F.col("bonus_us"), F.lit(0).cast("bigint"))
    return totals.join(b, ["race_id", "bib"], "left").select(
        "race_id", "bib", "category", "last_name", "first_name", "total_us", "total_laps_us",
        bonus.alias("bonus_us"),
        (F.col("total_us") - bonus).alias("net_us"),
        (F.col("total_laps_us") - bonus).alias("net_laps_us"),
        "stages_counted",
    )


def stage_time_quantiles(times: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of finishers' stage times.

    Finishers are rows with a time and a status other than DNF or DNS. The
    percentile sketch merges map-side, so a crowded stage costs no more than
    any other.
    """
    finished = times.filter(
        F.col("time_us").isNotNull()
        & (F.col("status").isNull() | ~F.col("status").isin("DNF", "DNS"))
    )
    q = F.percentile_approx("time_us", [0.5, 0.9], accuracy)
    return (
        finished.groupBy("race_id", "stage", "category")
        .agg(F.count(F.lit(1)).alias("finishers"), q.alias("q"))
        .select("race_id", "stage", "category", "finishers",
                F.col("q")[0].alias("p50_us"), F.col("q")[1].alias("p90_us"))
    )

