"""Runnable jobs: each takes a Spark session and the folder of the race tables.

These are the entry points a scheduler calls. Each reads the Parquet tables
of one folder and returns the lazy result DataFrame; jobs that store tables or
reports write below `root`, or else the session's shared folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peloton.functions.durations import duration_text
from peloton.operators import identity, prizes, results, roster, sheets
from peloton import schemas
from peloton.plans import audits, ingest, publish, reports, season, strength, workbooks
from peloton.plans.standings import RaceStandings
from peloton.rules import Rules
from peloton.session import job_path, work_path
from peloton.sources import tables
from peloton.streaming import live
from peloton.tables import RaceTables


def _standings(spark: SparkSession, folder: str, rules: Rules = Rules()) -> RaceStandings:
    return RaceStandings(RaceTables(spark, folder), rules)


# Current inputs -------------------------------------------------------------

def merge_result_corrections(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the current result of every race, stage and bib as table `current_results`, replacing it, and return it."""
    store = tables.TableStore(spark, root or job_path(spark, "tables", folder))
    store.replace({"current_results": _standings(spark, folder).current_results})
    return store.read("current_results")


def current_roster(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).current_roster


def parse_durations(spark: SparkSession, folder: str) -> DataFrame:
    return results.parse_result_times(RaceTables(spark, folder).stage_results)


def stage_times(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).stage_times


def stage_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).stage_benchmarks


def lap_adjusted_times(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).lap_adjusted.select(
        "race_id", "stage", "bib", "category", "laps", "time_us", "adjusted_us"
    )


def resolve_bibs(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).placings


def drop_unfilled_placings(spark: SparkSession, folder: str) -> DataFrame:
    return roster.drop_unfilled_placings(RaceTables(spark, folder).raw_placings)


# Prizes ---------------------------------------------------------------------

def award_prizes(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).awards(match_prize_type=False)


def award_prizes_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).awards(match_prize_type=True)


def points_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).points_totals(match_prize_type=False)


def stage_bonuses(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).stage_bonuses


def rider_bonuses(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).rider_bonuses


# Net times and classifications ---------------------------------------------

def stage_net_times(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).stage_net_times


def overall_times(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).overall_times


def overall_net_times(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).overall_net_times


def general_classification(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).general_classification(with_laps=False)


def general_classification_with_laps(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).general_classification(with_laps=True)


def general_classification_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).general_classification_gaps(with_laps=False)


def points_classification(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).points_classification(match_prize_type=False)


def points_classification_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).points_classification(match_prize_type=True)


def attach_team(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).with_team


def best_n_riders(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).best_n_riders(with_laps=False)


def team_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).team_totals(with_laps=False)


def team_classification_overall(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).team_classification_overall(with_laps=False)


def team_classification_overall_with_laps(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).team_classification_overall(with_laps=True)


def team_classification_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).team_classification_daily(with_laps=False)


def team_classification_daily_with_laps(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).team_classification_daily(with_laps=True)


def stage_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).stage_positions()


def standings_after_each_stage(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).standings_after_each_stage()


# Reports ----------------------------------------------------------------------

def unparseable_result_times(spark: SparkSession, folder: str) -> DataFrame:
    return results.unparseable_result_times(_standings(spark, folder).current_results)


def result_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.result_status_summary(_standings(spark, folder).current_results)


def unregistered_result_bibs(spark: SparkSession, folder: str) -> DataFrame:
    s = _standings(spark, folder)
    return reports.unregistered_result_bibs(s.current_results, s.current_roster)


def duplicate_chips(spark: SparkSession, folder: str) -> DataFrame:
    return roster.duplicate_chips(_standings(spark, folder).current_roster)


def unknown_chip_placings(spark: SparkSession, folder: str) -> DataFrame:
    s = _standings(spark, folder)
    return roster.unknown_chip_placings(s.t.raw_placings, s.current_roster)


def late_result_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = _standings(spark, folder)
    return reports.late_result_rows(s.t.stage_results, s.t.stages, s.current_results)


def duplicate_result_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_result_deliveries(RaceTables(spark, folder).stage_results)


def approx_stage_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return results.stage_time_quantiles(_standings(spark, folder).stage_times)


def approx_distinct_riders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_riders(_standings(spark, folder).current_roster)


def unranked_team_categories(spark: SparkSession, folder: str) -> DataFrame:
    s = _standings(spark, folder)
    return reports.unranked_team_categories(s.current_results, s.t.team_sizes)


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return roster.team_name_variants(_standings(spark, folder).current_roster)


def category_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _standings(spark, folder)
    return reports.category_mismatch_report(s.current_results, s.current_roster)


def column_widths(spark: SparkSession, folder: str) -> DataFrame:
    return reports.column_widths(_standings(spark, folder).general_classification(with_laps=False))


def format_durations(spark: SparkSession, folder: str) -> DataFrame:
    net = _standings(spark, folder).overall_net_times
    return net.select("race_id", "bib", "net_us", duration_text("net_us").alias("text"))


# Persons across races ---------------------------------------------------------------

def rider_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return identity.connected_persons(RaceTables(spark, folder).riders)


def series_points_standings(spark: SparkSession, folder: str) -> DataFrame:
    s = _standings(spark, folder)
    persons = identity.connected_persons(s.t.riders)
    return season.series_points_standings(s.points_totals(match_prize_type=False), s.current_roster, persons)


def rider_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _standings(spark, folder)
    persons = identity.connected_persons(s.t.riders)
    return season.rider_season_summary(s.current_results, s.current_roster, persons)


def rider_strength(spark: SparkSession, folder: str) -> DataFrame:
    s = _standings(spark, folder)
    persons = identity.connected_persons(s.t.riders)
    return strength.rider_strength(strength.lap_times(s.current_results, s.current_roster, persons))


# Workbooks -------------------------------------------------------------------------

def find_sheet_markers(spark: SparkSession, folder: str) -> DataFrame:
    t = RaceTables(spark, folder)
    return sheets.find_sheet_markers(sheets.result_workbooks(t.cells, t.stages), t.category_aliases)


def _result_records(spark: SparkSession, folder: str) -> DataFrame:
    t = RaceTables(spark, folder)
    return sheets.result_records(sheets.result_workbooks(t.cells, t.stages), t.category_aliases)


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    return _result_records(spark, folder).select("file", "sheet", "row", *sheets.RESULT_HEADER.values())


def label_sections(spark: SparkSession, folder: str) -> DataFrame:
    return _result_records(spark, folder).select("file", "sheet", "row", "category", "status")


def keep_result_rows(spark: SparkSession, folder: str) -> DataFrame:
    kept = _result_records(spark, folder).filter(sheets.is_result())
    return kept.select("file", "sheet", "row", F.col("nr").cast("bigint").alias("bib"))


def parse_stage_results(spark: SparkSession, folder: str) -> DataFrame:
    t = RaceTables(spark, folder)
    return sheets.parse_stage_results(t.cells, t.stages, t.category_aliases)


def _prize_blocks(spark: SparkSession, folder: str) -> DataFrame:
    t = RaceTables(spark, folder)
    return sheets.prize_blocks(sheets.prize_workbooks(t.cells, t.races, t.stages))


def header_runs(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.header_runs(_prize_blocks(spark, folder))


def expand_credits(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.expand_credits(header_runs(spark, folder))


def unpivot_marks(spark: SparkSession, folder: str) -> DataFrame:
    marks = sheets.prize_marks(_prize_blocks(spark, folder))
    return marks.select("file", "sheet", "stage", "lap", "col", "prize_type", "unit", "credit_text")


def parse_prize_schedule(spark: SparkSession, folder: str) -> DataFrame:
    t = RaceTables(spark, folder)
    return sheets.parse_prize_schedule(t.cells, t.races, t.stages, t.category_aliases)


def recode_prize_sheets(spark: SparkSession, folder: str) -> DataFrame:
    t = RaceTables(spark, folder)
    return sheets.recode_prize_sheets(sheets.prize_workbooks(t.cells, t.races, t.stages), t.category_aliases)


def split_form_titles(spark: SparkSession, folder: str) -> DataFrame:
    t = RaceTables(spark, folder)
    return sheets.split_form_titles(sheets.form_workbooks(t.cells, t.races))


def parse_prize_forms(spark: SparkSession, folder: str) -> DataFrame:
    t = RaceTables(spark, folder)
    return sheets.parse_prize_forms(t.cells, t.races)


def union_result_sources(spark: SparkSession, folder: str) -> DataFrame:
    s = _standings(spark, folder)
    exports = s.current_results.withColumn("origin", F.lit("export"))
    parsed = sheets.parse_stage_results(s.t.cells, s.t.stages, s.t.category_aliases).drop("file", "sheet", "row")
    parsed = parsed.withColumn("origin", F.lit("sheets"))
    return exports.unionByName(parsed, allowMissingColumns=True).select(
        "origin", "result_id", "race_id", "stage", "category", "place", "bib", "last_name", "first_name",
        "laps", "time_text", "status", "received_at",
    )


# Storage and publishing ----------------------------------------------------------------

def replace_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the prize schedule twice as one table; the stored table holds one copy."""
    store = tables.TableStore(spark, root or job_path(spark, "tables", folder))
    for _ in range(2):
        store.replace({"prize_schedule": RaceTables(spark, folder).prize_schedule})
    return store.read("prize_schedule")


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_parquet_table(spark, f"{folder.rstrip('/')}/riders.parquet",
                                     ["race_id", "bib", "team", "rider_class"])


def export_prize_forms(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the blank forms of the prize schedule below root, replacing earlier ones of the same races and titles.

    Without root, this and every other publishing job writes to its own folder
    below the shared one, the same for every run over one folder of tables.
    """
    return publish.export_prize_forms(RaceTables(spark, folder).prize_schedule, root or job_path(spark, "prize-forms", folder))


def prize_form_sheets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the blank forms of all offered prizes, one per race, stage and category, and return their cells."""
    t = RaceTables(spark, folder)
    columns = ["race_id", "stage", "category", "prize_type", "lap", "place"]
    parsed = sheets.parse_prize_schedule(t.cells, t.races, t.stages, t.category_aliases)
    schedule = t.prize_schedule.select(*columns).unionByName(parsed.select(*columns))
    return publish.write_prize_forms(schedule, root or job_path(spark, "form-sheets", folder), ["race_id", "stage", "category"])


def workbook_standings(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.workbook_standings(RaceTables(spark, folder))


def publish_standings_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return publish.publish_standings_reports(_standings(spark, folder), root or job_path(spark, "standings-reports", folder))


def build_race_standings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store all standings (team method overall) and return the stored individual standings."""
    store = publish.build_race_standings(_standings(spark, folder), root or job_path(spark, "standings", folder))
    return store.read("individual_standings")


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    publish.register_views(_standings(spark, folder))
    return publish.summarise_views(spark)


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.validate_inputs(RaceTables(spark, folder))


def input_findings_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.input_findings_summary(RaceTables(spark, folder))


def ingest_race_workbooks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest all workbooks into stored tables; returns the stored stage results."""
    store = ingest.ingest_race_workbooks(RaceTables(spark, folder), root or job_path(spark, "ingest", folder))
    return store.read("stage_results")


def stage_points_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).stage_points()


def team_stage_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).team_stage_positions()


def unclaimed_prizes(spark: SparkSession, folder: str) -> DataFrame:
    """Prizes that nobody has been credited with, for officials to complete or correct their forms."""
    s = _standings(spark, folder)
    return prizes.unclaimed_prizes(s.t.prize_schedule, s.awards(match_prize_type=True), s.t.raw_placings)


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Riders whose overall place or time changed through results delivered after the day of their stage."""
    s = _standings(spark, folder)
    on_time = results.merge_result_corrections(reports.on_time_results(s.t.stage_results, s.t.stages))
    first = RaceStandings(s.t, s.rules, current_results=on_time)
    return reports.changed_standings(first.general_classification(), s.general_classification())


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What every later delivery of a result changed, and whether the timing system or a person sent it."""
    t = RaceTables(spark, folder)
    return audits.correction_audit(t.stage_results, t.delivery_sources)


def printed_place_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Results whose printed place contradicts laps and times, to mend lists before they are published."""
    return audits.printed_place_conflicts(_standings(spark, folder).current_results)


def leaders_after_each_stage(spark: SparkSession, folder: str) -> DataFrame:
    return _standings(spark, folder).leaders_after_each_stage()


def roster_gap_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Who is probably riding under bibs that have results but no roster entry."""
    s = _standings(spark, folder)
    return audits.roster_gap_candidates(s.current_results, s.current_roster, s.t.riders, identity.connected_persons(s.t.riders))


def publish_points_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return publish.publish_points_reports(_standings(spark, folder), root or job_path(spark, "points-reports", folder))


def publish_team_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return publish.publish_team_reports(_standings(spark, folder), root or job_path(spark, "team-reports", folder))


# Streams --------------------------------------------------------------------------------

def _result_stream(spark: SparkSession, folder: str) -> DataFrame:
    return live.stream_table(spark, f"{folder}/stage_results.parquet", schemas.STAGE_RESULTS)


def stream_result_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream all result deliveries into the current results table; returns the table.

    Like every stream here, it keeps its tables and its progress below root. Run
    it with the same root again to go on where it stopped; without one, it starts anew.
    """
    root = root or work_path(spark, "live-results")
    handler = live.LiveResults(RaceTables(spark, folder), f"{root}/current_results")
    live.run_available(_result_stream(spark, folder), handler, f"{root}/checkpoint")
    return live.read_partitioned(spark, f"{root}/current_results", schemas.STAGE_RESULTS).drop("race_part")


def stream_stage_positions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the ranking of every stage up to date as results arrive; returns the rankings."""
    root = root or work_path(spark, "live-stages")
    handler = live.LiveResults(RaceTables(spark, folder), f"{root}/current_results",
                               stage_positions_table=f"{root}/stage_positions")
    live.run_available(_result_stream(spark, folder), handler, f"{root}/checkpoint")
    return live.read_partitioned(spark, f"{root}/stage_positions", live.STAGE_POSITIONS).drop("race_part")


def stream_general_classification(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the individual overall standings up to date as results arrive; returns the standings."""
    root = root or work_path(spark, "live-overall")
    handler = live.LiveResults(RaceTables(spark, folder), f"{root}/current_results",
                               general_classification_table=f"{root}/general_classification")
    live.run_available(_result_stream(spark, folder), handler, f"{root}/checkpoint")
    return live.read_partitioned(spark, f"{root}/general_classification", live.GENERAL_CLASSIFICATION).drop("race_part")


def stream_points_classification(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the points standings up to date as entries of the prize forms arrive; returns the standings."""
    root = root or work_path(spark, "live-points")
    handler = live.LivePoints(RaceTables(spark, folder), f"{root}/entries", f"{root}/points")
    stream = live.stream_table(spark, f"{folder}/raw_placings.parquet", schemas.RAW_PLACINGS)
    live.run_available(stream, handler, f"{root}/checkpoint")
    return live.read_partitioned(spark, f"{root}/points", live.POINTS).drop("race_part")
