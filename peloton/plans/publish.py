"""Publishing: standings reports, blank prize forms, stored standings and SQL views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peloton.operators import sheets
from peloton.plans.standings import RaceStandings
from peloton.session import mounted_path
from peloton.sources.reports import read_report_files, read_reports, titled, write_report_files, write_reports
from peloton.sources.tables import TableStore, in_order

REPORT_COLUMNS = ["title", "race_id", "category", "position", "bib", "last_name", "first_name", "time_text"]


def _publish(rows: DataFrame, path: str, report: str, order: list[str]) -> DataFrame:
    """Write one output per value of the column `report`, replacing earlier ones of the same value; returns what was written.

    Outputs that earlier runs wrote for other values stay in place. Every row says which run wrote it.
    """
    run = uuid.uuid4().hex
    rows = rows.withColumn("run", F.lit(run))
    folder = mounted_path(rows.sparkSession, path)
    if folder:
        return read_report_files(write_report_files(rows, folder, report, order), report, rows.schema)
    write_reports(rows, path, [report], order)
    return read_reports(rows.sparkSession, path).where(F.col("run") == run)


def standings_reports(gc: DataFrame) -> DataFrame:
    """Individual standings titled `<race_id>_<category>` for one output per title."""
    return titled(gc, ["race_id", "category"]).select(*REPORT_COLUMNS)


def publish_standings_reports(s: RaceStandings, path: str) -> DataFrame:
    """Write one output per race and category ordered by position; returns what was written."""
    return _publish(standings_reports(s.general_classification()), path, "title", ["position"]).select(*REPORT_COLUMNS)


def _publish_groups(ranked: DataFrame, path: str, by: list[str], columns: list[str]) -> DataFrame:
    """Write one titled output per group, ordered by position; returns what was written.

    Folders are named by the group's values as JSON, so groups whose titles are equal stay apart.
    """
    rows = titled(ranked, by).withColumn("report", F.to_json(F.struct(*by)))
    return _publish(rows.select("report", *columns), path, "report", ["position"]).select(*columns)


def publish_points_reports(s: RaceStandings, path: str) -> DataFrame:
    """One output per race, category and prize type with the points standings."""
    columns = ["title", "race_id", "category", "prize_type", "position", "bib", "first_name", "last_name", "points"]
    return _publish_groups(s.points_classification(), path, ["race_id", "category", "prize_type"], columns)


def publish_team_reports(s: RaceStandings, path: str) -> DataFrame:
    """One output per race and category with the team standings."""
    columns = ["title", "race_id", "category", "position", "team", "time_text"]
    return _publish_groups(s.team_classification(), path, ["race_id", "category"], columns)


def write_prize_forms(schedule: DataFrame, path: str, by: list[str]) -> DataFrame:
    """Write one blank form per group of `by`, in the layout that officials fill in; returns the written cells."""
    cells = sheets.form_cells(schedule, by)
    return _publish(cells.withColumn("form", F.to_json(F.struct(*by))), path, "form", ["row", "col"]).select(*cells.columns)


def export_prize_forms(schedule: DataFrame, path: str) -> DataFrame:
    """Write blank entry forms, one per race and title; returns their lines as read back."""
    return sheets.form_lines(write_prize_forms(schedule, path, ["race_id", "title"]), ["race_id", "title"])


def build_race_standings(s: RaceStandings, root: str) -> TableStore:
    """Store individual, points and team standings (team method from the rules), switched together."""
    store = TableStore(s.t.spark, root)
    store.replace({f"{name}_standings": in_order(df, ["race_id"]) for name, df in s.standings().items()})
    return store


#: Names of the derived views start with this.
VIEW_PREFIX = "derived_"


def register_views(s: RaceStandings, prefix: str = VIEW_PREFIX) -> list[str]:
    """Expose the derived tables under stable names for ad-hoc SQL; returns the names.

    All names start with the prefix, so the views hide no table of the session.
    """
    frames = {
        "current_results": s.current_results,
        "current_roster": s.current_roster,
        "awards": s.awards(),
        "stage_bonuses": s.stage_bonuses,
        "rider_bonuses": s.rider_bonuses,
        "stage_benchmarks": s.stage_benchmarks,
        "lap_adjusted_times": s.lap_adjusted,
        "stage_net_times": s.stage_net_times,
        "overall_times": s.overall_times,
        "overall_net_times": s.overall_net_times,
        "overall_net_times_with_team": s.with_team,
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in frames]


def summarise_views(spark: SparkSession, prefix: str = VIEW_PREFIX) -> DataFrame:
    """An ad-hoc query over the registered views: riders, bonuses and best time per race and category."""
    return spark.sql(f"""
SELECT race_id, category, count(*) AS riders, sum(bonus_us) AS bonus_us, min(net_us) AS best_net_us
FROM {prefix}overall_net_times GROUP BY race_id, category""")
