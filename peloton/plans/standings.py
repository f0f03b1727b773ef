"""Individual, points and team classifications of all races at once.

`RaceStandings` wires the operators into one lazy plan per classification.
Shared intermediate frames (current results, current roster, awards, net
times) are defined once, so a job that builds several classifications reuses
the same plan fragments.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peloton.functions.durations import duration_text
from peloton.operators import prizes, results, roster
from peloton.operators.ranking import assign_positions, best_n
from peloton.rules import Rules
from peloton.tables import RaceTables


class RaceStandings:
    """Derived tables and classifications over one set of race tables."""

    def __init__(self, tables: RaceTables, rules: Rules = Rules(), current_results: DataFrame | None = None):
        """current_results: an already merged current results table; by default the
        deliveries in tables.stage_results are merged."""
        self.t = tables
        self.rules = rules
        self._current = current_results

    # Inputs made current -------------------------------------------------

    @cached_property
    def current_results(self) -> DataFrame:
        if self._current is not None:
            return self._current
        return results.merge_result_corrections(self.t.stage_results)

    @cached_property
    def current_roster(self) -> DataFrame:
        return roster.current_roster(self.t.riders, self.t.category_aliases)

    @cached_property
    def placings(self) -> DataFrame:
        return roster.resolve_bibs(self.t.raw_placings, self.current_roster)

    # Times ---------------------------------------------------------------

    @cached_property
    def stage_times(self) -> DataFrame:
        return results.stage_times(self.current_results, self.rules)

    @cached_property
    def stage_benchmarks(self) -> DataFrame:
        return results.stage_benchmarks(self.stage_times)

    @cached_property
    def lap_adjusted(self) -> DataFrame:
        return results.lap_adjusted_times(self.stage_times)

    # Prizes --------------------------------------------------------------

    def awards(self, match_prize_type: bool | None = None) -> DataFrame:
        if match_prize_type is None:
            match_prize_type = self.rules.match_prize_type
        return prizes.award_prizes(self.t.prize_schedule, self.placings, self.current_roster, match_prize_type)

    def points_totals(self, match_prize_type: bool | None = None) -> DataFrame:
        return prizes.points_totals(self.awards(match_prize_type))

    @cached_property
    def stage_bonuses(self) -> DataFrame:
        return prizes.stage_bonuses(self.awards(), self.rules.time_prize_type)

    @cached_property
    def rider_bonuses(self) -> DataFrame:
        return prizes.rider_bonuses(self.awards(), self.rules.time_prize_type)

    # Net times -----------------------------------------------------------

    @cached_property
    def stage_net_times(self) -> DataFrame:
        return results.stage_net_times(self.lap_adjusted, self.stage_bonuses)

    @cached_property
    def _stage_net_times_without_laps(self) -> DataFrame:
        return results.stage_net_times(results.unadjusted_times(self.stage_times), self.stage_bonuses)

    @cached_property
    def overall_times(self) -> DataFrame:
        return results.overall_times(self.lap_adjusted)

    @cached_property
    def overall_net_times(self) -> DataFrame:
        return results.overall_net_times(self.overall_times, self.rider_bonuses)

    @cached_property
    def _overall_net_times_without_laps(self) -> DataFrame:
        totals = results.overall_times(results.unadjusted_times(self.stage_times))
        return results.overall_net_times(totals, self.rider_bonuses)

    @cached_property
    def with_team(self) -> DataFrame:
        """Overall net times with the roster team; bibs without a roster row drop out."""
        teams = self.current_roster.select("race_id", "bib", "team")
        return self.overall_net_times.join(teams, ["race_id", "bib"], "inner").select(
            "race_id", "bib", "category", "team", "net_us", "net_laps_us", "stages_counted"
        )

    # Classifications -----------------------------------------------------

    def _time_column(self, with_laps: bool | None) -> str:
        if with_laps is None:
            with_laps = self.rules.with_laps
        return "net_laps_us" if with_laps else "net_us"

    def general_classification(self, with_laps: bool | None = None) -> DataFrame:
        """Riders ranked per race and category by total time less bonuses, ties by bib."""
        t = self._time_column(with_laps)
        net = self.overall_net_times if t == "net_laps_us" else self._overall_net_times_without_laps
        ranked = assign_positions(
            net.withColumn("time_us", F.col(t)),
            ["race_id", "category"], [("time_us", True), ("bib", True)],
        )
        return ranked.select(
            "race_id", "category", "position", "bib", "last_name", "first_name", "time_us",
            duration_text("time_us").alias("time_text"), "stages_counted",
        )

    def general_classification_gaps(self, with_laps: bool | None = None) -> DataFrame:
        """Overall standings with each rider's gap to the category leader."""
        gc = self.general_classification(with_laps)
        leaders = gc.groupBy("race_id", "category").agg(F.min("time_us").alias("_lead_us"))
        joined = gc.alias("g").join(
            leaders.alias("l"),
            (F.col("g.race_id") == F.col("l.race_id")) & F.col("g.category").eqNullSafe(F.col("l.category")),
        )
        gap = (F.col("g.time_us") - F.col("l._lead_us")).alias("gap_us")
        return joined.select("g.race_id", "g.category", "g.position", "g.bib", "g.time_us", gap).withColumn(
            "gap_text", duration_text("gap_us")
        )

    def points_classification(self, match_prize_type: bool | None = None) -> DataFrame:
        """Riders ranked per race, category and prize type by points, highest first, ties by bib."""
        ranked = assign_positions(
            self.points_totals(match_prize_type),
            ["race_id", "category", "prize_type"], [("points", False), ("bib", True)],
        )
        return ranked.select(
            "race_id", "category", "prize_type", "position", "bib", "first_name", "last_name", "points"
        )

    def stage_positions(self) -> DataFrame:
        """Riders ranked per race, stage and category by stage net time, ties by bib."""
        ranked = assign_positions(
            self._stage_net_times_without_laps, ["race_id", "stage", "category"], [("net_us", True), ("bib", True)]
        )
        return ranked.select(
            "race_id", "stage", "category", "position", "bib", "last_name", "first_name", "net_us",
            duration_text("net_us").alias("time_text"),
        )

    def stage_points(self) -> DataFrame:
        """Riders ranked on every stage per category and prize type by points, highest first, ties by bib."""
        by = ("race_id", "stage", "category", "prize_type")
        ranked = assign_positions(prizes.points_totals(self.awards(), by), list(by), [("points", False), ("bib", True)])
        return ranked.select(*by, "position", "bib", "first_name", "last_name", "points")

    @cached_property
    def _team_sizes(self) -> tuple[DataFrame, int]:
        sizes = self.t.team_sizes.select("category", "n")
        max_n = self.t.team_sizes.agg(F.max("n")).first()[0] or 0
        return sizes, int(max_n)

    def best_n_riders(self, with_laps: bool | None = None) -> DataFrame:
        """Each team's n fastest riders per race and category, n from the team sizes."""
        t = self._time_column(with_laps)
        sizes, max_n = self._team_sizes
        counted = best_n(
            self.with_team.filter(F.col("team").isNotNull()).join(sizes, "category", "inner"),
            ["race_id", "category", "team"], [(t, True), ("bib", True)], "n", max_n,
        )
        return counted.select("race_id", "category", "team", "rank_in_team", "bib", F.col(t).alias("net_us"))

    def team_totals(self, with_laps: bool | None = None) -> DataFrame:
        """Summed counting times per race, category and team."""
        return self.best_n_riders(with_laps).groupBy("race_id", "category", "team").agg(
            F.sum("net_us").alias("time_us"), F.count(F.lit(1)).cast("int").alias("times_counted")
        )

    def _rank_teams(self, totals: DataFrame, by: Sequence[str] = ("race_id", "category")) -> DataFrame:
        ranked = assign_positions(totals, list(by), [("time_us", True), ("team", True)])
        return ranked.select(
            *by, "position", "team", "time_us",
            duration_text("time_us").alias("time_text"), "times_counted",
        )

    def team_classification_overall(self, with_laps: bool | None = None) -> DataFrame:
        """Teams ranked by the sum of their n best overall net times."""
        return self._rank_teams(self.team_totals(with_laps))

    def _daily_team_totals(self, by: list[str], with_laps: bool | None) -> DataFrame:
        """The n best net times of each team on every stage, summed within the groups of `by`."""
        t = self._time_column(with_laps)
        sizes, max_n = self._team_sizes
        teams = self.current_roster.filter(F.col("team").isNotNull()).select("race_id", "bib", "team")
        rows = self.stage_net_times.join(teams, ["race_id", "bib"], "inner").join(sizes, "category", "inner")
        counted = best_n(rows, ["race_id", "category", "team", "stage"], [(t, True), ("bib", True)],
                         "n", max_n, rank_col="_rank")
        return counted.groupBy(*by).agg(
            F.sum(t).alias("time_us"), F.count(F.lit(1)).cast("int").alias("times_counted")
        )

    def team_classification_daily(self, with_laps: bool | None = None) -> DataFrame:
        """Teams ranked by the sum of their n best net times on every stage."""
        return self._rank_teams(self._daily_team_totals(["race_id", "category", "team"], with_laps))

    def team_stage_positions(self, with_laps: bool | None = None) -> DataFrame:
        """Teams ranked on every stage by the sum of their n best net times of that stage."""
        totals = self._daily_team_totals(["race_id", "stage", "category", "team"], with_laps)
        return self._rank_teams(totals, ["race_id", "stage", "category"])

    def team_classification(self, with_laps: bool | None = None) -> DataFrame:
        """Team standings by the configured team method."""
        if self.rules.team_method == "overall":
            return self.team_classification_overall(with_laps)
        return self.team_classification_daily(with_laps)

    @cached_property
    def _listed_stages(self) -> DataFrame:
        return self.t.stages.select("race_id", "stage", "stage_no").dropDuplicates(["race_id", "stage"])

    def _running_totals(self, rows: DataFrame, value: str, by: list[str]) -> DataFrame:
        """Totals of a value after every listed stage, per race and the columns of `by`, which name a rider.

        Returns race_id, those of `by`, stage_no, total, rows_counted and the category of
        the first row. A total stands until the stage of the rider's next row.
        """
        stages = self._listed_stages
        listed = stages.groupBy("race_id").agg(F.collect_set("stage_no").alias("_listed"))
        rider = Window.partitionBy("race_id", *by).orderBy("_from", "category")
        so_far = rider.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = rows.join(stages.withColumnRenamed("stage_no", "_from"), ["race_id", "stage"]).select(
            "race_id", *by, "_from", F.lead("_from").over(rider).alias("_next"),
            F.sum(value).over(so_far).alias("total"), F.count(F.lit(1)).over(so_far).cast("int").alias("rows_counted"),
            F.first("category").over(so_far).alias("first_category"),
        )
        holds = F.filter("_listed", lambda no: (no >= F.col("_from")) & (F.col("_next").isNull() | (no < F.col("_next"))))
        return running.join(listed, "race_id").withColumn("stage_no", F.explode(holds)).drop("_from", "_next", "_listed")

    @cached_property
    def _times_after_each_stage(self) -> DataFrame:
        totals = self._running_totals(self._stage_net_times_without_laps, "net_us", ["bib"])
        names = {"total": "time_us", "rows_counted": "stages_counted", "first_category": "category"}
        return totals.withColumnsRenamed(names)

    def standings_after_each_stage(self) -> DataFrame:
        """Virtual overall standings after every listed stage, from cumulative net times."""
        order = [("time_us", True), ("bib", True)]
        ranked = assign_positions(self._times_after_each_stage, ["race_id", "stage_no", "category"], order)
        return ranked.select("race_id", "stage_no", "category", "position", "bib", "time_us", "stages_counted")

    def leaders_after_each_stage(self) -> DataFrame:
        """Who wears each leader's jersey after every stage: the least time of a category, and the most points of a prize type.

        Ties go to the lowest bib. `stages_led` counts the stages so far after which
        the rider led the same standings.
        """
        fastest = F.min(F.struct("time_us", "bib")).alias("top")
        by_time = self._times_after_each_stage.groupBy("race_id", "stage_no", "category").agg(fastest).select(
            "race_id", "stage_no", "category", F.lit("time").alias("kind"), F.lit(None).cast("string").alias("prize_type"),
            "top.bib", "top.time_us", F.lit(None).cast("bigint").alias("points"),
        )
        points = self._running_totals(self.awards(), "credit", ["category", "prize_type", "bib"])
        most = F.min(F.struct((-F.col("total")).alias("below"), "bib")).alias("top")
        by_points = points.groupBy("race_id", "stage_no", "category", "prize_type").agg(most).select(
            "race_id", "stage_no", "category", F.lit("points").alias("kind"), "prize_type",
            "top.bib", F.lit(None).cast("bigint").alias("time_us"), (-F.col("top.below")).alias("points"),
        )
        names = self.current_roster.select("race_id", "bib", "first_name", "last_name")
        leaders = by_time.unionByName(by_points).join(self._listed_stages, ["race_id", "stage_no"]).join(names, ["race_id", "bib"], "left")
        same = Window.partitionBy("race_id", "category", "kind", "prize_type", "bib").orderBy("stage_no")
        led = F.count(F.lit(1)).over(same.rangeBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
        return leaders.select(
            "race_id", "stage", "stage_no", "category", "kind", "prize_type", "bib", "first_name", "last_name",
            "time_us", "points", led.alias("stages_led"),
        )

    def standings(self) -> dict[str, DataFrame]:
        """Individual, points and team standings by the configured rules."""
        return {
            "individual": self.general_classification(),
            "points": self.points_classification(),
            "teams": self.team_classification(),
        }
