"""Whole ingest of race workbooks, with validation before anything is stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peloton.functions.durations import is_duration
from peloton.operators import results, roster, sheets
from peloton.sources.tables import TableStore, in_order
from peloton.tables import RaceTables

def _workbook_findings(t: RaceTables) -> DataFrame:
    """Problems of all workbooks from one pass over their cells: race_id, check_name, file, sheet, row, detail, chip.

    A problem of a whole sheet is noted at the sheet's last row, where everything above has been seen. For an
    entry given only by a chip, `chip` is set; whether the roster knows it is left to the caller.
    """
    w = Window.partitionBy("file", "sheet").orderBy("row")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    book = sheets.race_workbooks(t.cells, t.races, t.stages)
    anchors = F.collect_set(F.when(sheets.is_anchor(), F.col("value"))).over(Window.partitionBy("file", "sheet"))
    missing = F.array_except("stages", anchors)
    records = sheets.sheet_records(book.withColumn("missing", missing), t.category_aliases, keep=("layout", "missing"))
    records = records.withColumns({"last": F.lead("row").over(w).isNull(), "headings": F.count("category").over(so_far)})

    def found(condition: Column, check: str, detail: Column, row: Column, chip: Column) -> Column:
        finding = F.struct(F.lit(check).alias("check_name"), row.cast("int").alias("row"), detail.alias("detail"), chip.cast("bigint").alias("chip"))
        return F.when(condition, F.array(finding)).otherwise(F.array())

    none, row, layout = F.lit(None), F.col("row"), F.col("layout")
    results, forms, last = layout == "results", layout == "forms", F.col("last")
    below_header = row > F.col("header_row")
    unreadable = F.col("gesamtzeit").isNotNull() & ~is_duration("gesamtzeit")
    chip, title = F.col("chip").try_cast("bigint"), F.coalesce("title", F.lit("<no title>"))
    chip_only = sheets.is_form_title("title") & F.col("bib").try_cast("bigint").isNull() & chip.isNotNull()
    stages = F.when((layout == "prizes") & last, F.col("missing")).otherwise(F.array())
    findings = F.concat(
        found(results & last & (F.col("headings") == 0), "category", F.lit("result sheet without a category heading"), none, none),
        found(results & last & F.col("header_row").isNull(), "header", F.lit("result sheet without a 'Pos.' header row"), none, none),
        F.flatten(F.transform(stages, lambda s: found(
            F.lit(True), "anchor", F.concat_ws(" ", F.lit("prize sheet without an anchor for stage"), s), none, none))),
        found(forms & last & ~sheets.is_form_title("title"), "title", title, none, none),
        found(forms & below_header & chip_only, "chip", F.concat_ws(" ", F.lit("chip"), chip), row, chip),
        found(results & below_header & sheets.is_result() & unreadable, "time", F.col("gesamtzeit"), row, none),
    )
    return records.select("race_id", "file", "sheet", F.explode(findings).alias("found")).select("race_id", "file", "sheet", "found.*")


def validate_inputs(t: RaceTables) -> DataFrame:
    """Every input problem that makes ingest fail, as (race_id, check_name, file, sheet, row, detail).

    The checks: `category` and `header`, result sheets without a category
    heading or a 'Pos.' header; `anchor`, stages that a prize sheet of their race
    does not name; `title`, form titles that are not `<stage>_<category>`;
    `chip`, entries and filled forms with an unknown chip; `time`, result times
    that are present but unreadable. File, sheet and row are null where the
    problem is not in a workbook or not in one row.
    """
    entries = t.raw_placings.filter(F.col("bib").isNull() & F.col("chip").isNotNull()).select(
        "race_id", F.lit("chip").alias("check_name"), F.concat_ws(" ", F.lit("chip"), "chip").alias("detail"), "chip"
    )
    times = results.unparseable_result_times(results.merge_result_corrections(t.stage_results)).select(
        "race_id", F.lit("time").alias("check_name"), F.concat_ws(" ", F.lit("result"), "result_id", "time_text").alias("detail")
    )
    noted = _workbook_findings(t)
    for more in (entries, times):
        noted = noted.unionByName(more, allowMissingColumns=True)
    owners = roster.chip_owners(roster.current_roster(t.riders, t.category_aliases))
    unknown = noted.join(owners.select("race_id", "chip"), ["race_id", "chip"], "left_anti")
    return unknown.select("race_id", "check_name", "file", "sheet", "row", "detail")


def input_findings_summary(t: RaceTables) -> DataFrame:
    """Number of findings per race and check, so that single races can be held back."""
    return validate_inputs(t).groupBy("race_id", "check_name").agg(F.count(F.lit(1)).alias("findings"))


def ingest_race_workbooks(t: RaceTables, root: str, strict: bool = False) -> TableStore:
    """Read result sheets, prize matrices and filled forms of all races, resolve bibs,
    validate, then replace the stored stage results, prize schedule and prize
    placings together, once all are written.

    With strict, any validation finding stops the ingest before anything is
    written. Otherwise the findings are stored next to the tables and rows
    that cannot be read are left out. Returns the store that holds the tables.
    """
    findings = validate_inputs(t)
    if strict and findings.limit(1).count() > 0:
        raise ValueError("input problems found; see validate_inputs for the list")
    parsed_results = sheets.parse_stage_results(t.cells, t.stages, t.category_aliases).drop("file", "sheet", "row")
    schedule = sheets.parse_prize_schedule(t.cells, t.races, t.stages, t.category_aliases)
    forms = sheets.parse_prize_forms(t.cells, t.races).drop("file", "sheet", "row")
    placings = roster.resolve_bibs(forms, roster.current_roster(t.riders, t.category_aliases))
    tables = {"input_findings": findings, "stage_results": parsed_results, "prize_schedule": schedule, "prize_placings": placings}
    store = TableStore(t.spark, root)
    store.replace({name: in_order(df, ["race_id"]) for name, df in tables.items()})
    return store
