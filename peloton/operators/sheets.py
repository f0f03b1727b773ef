"""Workbook cells to typed tables: result lists, prize matrices and prize forms.

Input is the cells table, one row per stored cell (file, sheet, row, col,
value, kind). Each parser reads it once and shuffles it once, by sheet: titles,
headers, sections and stage blocks are windows over the cells of one sheet, and
rows are put together where they lie. A sheet holds at most about a million
rows by the workbook format.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peloton.functions.text import digit_runs, is_digits, split_title
from peloton.operators.joins import aliases_of

SHEET = ["file", "sheet"]

# Result-list header texts and the field names they become.
RESULT_HEADER = {"Pos.": "pos", "Nr.": "nr", "Name": "name", "Vorname": "vorname",
                 "Anz.Rd.": "anz_rd", "Gesamtzeit": "gesamtzeit"}
HEADER_MARKER = "Pos."
HEADER_MAX_ROW = 10
STATUS_MARKERS = ["DNF", "DNS"]

# Prize-form header texts (row 3) and the columns they become.
FORM_HEADER = {"rundenanzahl": "lap", "wertungstyp": "prize_type", "position": "place",
               "startnummer": "bib", "transpondernummer": "chip"}
FORM_HEADER_ROW = 3
ANCHOR_MAX_ROW = 5


# Workbook selection ----------------------------------------------------------

def _result_files(stages: DataFrame) -> DataFrame:
    return stages.select(F.col("results_file").alias("file"), F.lit("results").alias("layout"), "race_id", "stage").dropDuplicates(["file"])


def _race_files(races: DataFrame, column: str, layout: str) -> DataFrame:
    return races.select(F.col(column).alias("file"), F.lit(layout).alias("layout"), "race_id").dropDuplicates(["file"])


def _prize_files(races: DataFrame, stages: DataFrame) -> DataFrame:
    names = stages.groupBy("race_id").agg(F.collect_set("stage").alias("stages"))
    return _race_files(races, "prize_file", "prizes").join(names, "race_id", "left")


def result_workbooks(cells: DataFrame, stages: DataFrame) -> DataFrame:
    """Cells of result workbooks, with the race and stage their file belongs to."""
    return cells.join(_result_files(stages), "file")


def prize_workbooks(cells: DataFrame, races: DataFrame, stages: DataFrame) -> DataFrame:
    """Cells of prize-matrix workbooks, with their race and the names of its stages."""
    return cells.join(_prize_files(races, stages), "file")


def form_workbooks(cells: DataFrame, races: DataFrame) -> DataFrame:
    """Cells of prize-form workbooks, with their race."""
    return cells.join(_race_files(races, "form_file", "forms"), "file")


def race_workbooks(cells: DataFrame, races: DataFrame, stages: DataFrame) -> DataFrame:
    """Cells of all workbooks of the races; `layout` says which kind each file is."""
    files = [_result_files(stages).drop("stage"), _prize_files(races, stages), _race_files(races, "form_file", "forms")]
    return cells.join(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), files), "file")


# Rows of sheets ------------------------------------------------------------------

def _whole_number(c: str) -> Column:
    """The field as an int when it is only digits, else null."""
    return F.when(is_digits(c), F.col(c).try_cast("int"))


def sheet_title() -> Column:
    """The text of cell A1 of a cell's sheet; null when there is no such cell."""
    return F.max(F.when((F.col("row") == 1) & (F.col("col") == 1), F.col("value"))).over(Window.partitionBy(*SHEET))


def _marked(book: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cells with `marker` ('category' or 'status', null for all others) and the category that a heading names."""
    labels = aliases_of(aliases, "results").withColumnRenamed("label", "_label")
    heading = F.col("col").isin(1, 2) & (F.col("value") == F.col("_label"))
    status = F.col("col").isin(1, 2) & F.col("value").isin(*STATUS_MARKERS)
    marker = F.when(F.col("_label").isNotNull(), "category").when(status, "status")
    return book.join(labels, heading, "left").withColumn("marker", marker).drop("_label")


def sheet_records(book: DataFrame, aliases: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One record per stored row of result sheets and prize forms, headers and titles included.

    Columns: file, sheet, row, race_id, those of `keep`; `title` (cell A1) and
    `header_row` of the sheet; the fields named in the headers, each the value
    below its header text; and, given the aliases that name categories, the
    `category` and `status` in force at the row.

    A category runs to the next category and resets the status; a status runs to
    the next marker of either kind; a marker row belongs to its own section; a
    status on a category's own row has no effect.
    """
    sheet = Window.partitionBy(*SHEET)
    row, col, value = F.col("row"), F.col("col"), F.col("value")
    first_marker = F.min(F.when((col == 1) & (value == HEADER_MARKER) & (row <= HEADER_MAX_ROW), row)).over(sheet)
    header_row = F.when(F.col("layout") == "forms", FORM_HEADER_ROW).otherwise(first_marker)
    fields = RESULT_HEADER | FORM_HEADER
    places = {f"_{f}": F.min(F.when((row == F.col("header_row")) & (value == text), col)).over(sheet) for text, f in fields.items()}
    values = [F.max(F.when(col == F.col(f"_{f}"), value)).alias(f) for f in fields.values()]
    cells = book if aliases is None else _marked(book, aliases)
    rows = cells.withColumns({"title": sheet_title(), "header_row": header_row}).withColumns(places).groupBy(
        *SHEET, "race_id", *keep, "title", "header_row", "row"
    )
    if aliases is None:
        return rows.agg(*values)

    def last_of(marker: str, column: str) -> Column:
        return F.max(F.when(F.col("marker") == marker, F.struct("col", column)))[column]

    records = rows.agg(*values, last_of("category", "category").alias("_heading"), last_of("status", "value").alias("_status"))
    so_far = sheet.orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    section = F.last(F.when(F.col("_heading").isNotNull(), F.struct("row", "_heading")), ignorenulls=True).over(so_far)
    status = F.last(F.when(F.col("_status").isNotNull(), F.struct("row", "_status")), ignorenulls=True).over(so_far)
    records = records.withColumns({"_section": section, "_in": status})
    return records.withColumns({
        "category": F.col("_section._heading"),
        "status": F.when(F.col("_in.row") > F.col("_section.row"), F.col("_in._status")),
    }).drop("_heading", "_status", "_section", "_in")


# Result lists ------------------------------------------------------------------

def is_result() -> Column:
    """Records inside a category whose bib field is one to three ASCII digits."""
    return F.col("category").isNotNull() & is_digits("nr", 1, 3)


def find_sheet_markers(cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """Category headings and DNF/DNS markers in the first two columns of result sheets."""
    return _marked(cells, aliases).filter(F.col("marker").isNotNull()).select(*SHEET, "row", "col", "value", "marker", "category")


def result_records(book: DataFrame, aliases: DataFrame) -> DataFrame:
    """The records below the first 'Pos.' header row of each result sheet."""
    return sheet_records(book, aliases, keep=("stage",)).filter(F.col("row") > F.col("header_row"))


def parse_stage_results(cells: DataFrame, stages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Sectioned result sheets to typed stage result rows with category and status."""
    return result_records(result_workbooks(cells, stages), aliases).filter(is_result()).select(
        *SHEET, "row", "race_id", "stage", "category",
        _whole_number("pos").alias("place"), F.col("nr").cast("bigint").alias("bib"),
        F.col("name").alias("last_name"), F.col("vorname").alias("first_name"),
        _whole_number("anz_rd").alias("laps"), F.col("gesamtzeit").alias("time_text"), "status",
    )


# Prize matrices ----------------------------------------------------------------

def is_anchor() -> Column:
    """Cells in rows 1-5 of a prize sheet whose text is a stage name of the sheet's race."""
    return (F.col("row") <= ANCHOR_MAX_ROW) & F.array_contains("stages", F.col("value"))


def prize_blocks(book: DataFrame) -> DataFrame:
    """The cells below and to the right of each stage anchor, with what they mean in its block.

    Columns: file, sheet, race_id, label (cell A1), stage, `below` (rows below
    the anchor), col, value; prize_type, unit and credit_text of the column; and
    the `lap` of the row, a whole number in the anchor's column from four rows
    below it. A block's columns start right of the anchor and stop before the
    first one without a stored cell in the row below it.
    """
    anchor = F.when(is_anchor(), F.struct("row", "col", F.col("value").alias("stage")))
    anchors = F.collect_set(anchor).over(Window.partitionBy(*SHEET))
    inside = F.filter("_anchors", lambda a: (a["row"] < F.col("row")) & (a["col"] <= F.col("col")))
    cells = (
        book.withColumns({"_anchors": anchors, "label": sheet_title()})
        .select(*SHEET, "race_id", "label", "row", "col", "value", F.explode(inside).alias("_anchor"))
        .select(*SHEET, "race_id", "label", "_anchor.stage", F.col("_anchor.col").alias("_start"),
                (F.col("row") - F.col("_anchor.row")).alias("below"), "col", "value")
    )
    block = [*SHEET, "stage", "_start"]
    right = F.when(F.col("col") > F.col("_start"), F.col("col"))
    nth = F.count(right).over(Window.partitionBy(*block, "below").orderBy("col"))
    column, line = Window.partitionBy(*block, "col"), Window.partitionBy(*block, "below")

    def in_column(below: int) -> Column:
        return F.max(F.when(F.col("below") == below, F.col("value"))).over(column)

    starts = F.max((F.col("below") == 1) & (F.col("col") > F.col("_start")) & (F.col("col") - F.col("_start") == F.col("_nth"))).over(column)
    lap = F.max(F.when((F.col("col") == F.col("_start")) & (F.col("below") >= 4), _whole_number("value"))).over(line)
    return (
        cells.withColumns({"_nth": nth, "lap": lap})
        .withColumns({"_used": starts, "prize_type": in_column(1), "unit": in_column(2), "credit_text": in_column(3)})
        .filter("_used").drop("_start", "_nth", "_used")
    )


def header_runs(blocks: DataFrame) -> DataFrame:
    """Prize type, unit and credit text of each header column right of a stage anchor."""
    return blocks.filter(F.col("below") == 1).select(*SHEET, "stage", "col", "prize_type", "unit", "credit_text")


def credits_by_place() -> Column:
    """Credit text as an array of credits: each run of digits, in order, from place 1."""
    return F.transform(digit_runs("credit_text"), lambda digits: digits.try_cast("bigint"))


def expand_credits(runs: DataFrame) -> DataFrame:
    """One credit per place from credit text."""
    places = runs.select(*SHEET, "stage", "col", F.posexplode(credits_by_place()).alias("_pos", "credit"))
    return places.select(*SHEET, "stage", "col", (F.col("_pos") + 1).cast("int").alias("place"), "credit")


def prize_marks(blocks: DataFrame) -> DataFrame:
    """Cells that offer a prize: a lowercase x in a lap's row; marks outside the header columns and a capital X are none."""
    return blocks.filter(F.col("lap").isNotNull() & F.col("value").startswith("x"))


def recode_prize_sheets(book: DataFrame, aliases: DataFrame) -> DataFrame:
    """Prize sheets' A1 labels mapped to rating categories; unknown labels give null."""
    label = F.max(F.when((F.col("row") == 1) & (F.col("col") == 1), F.col("value")))
    titled = book.groupBy(*SHEET).agg(label.alias("label"))
    return titled.join(aliases_of(aliases, "prizes"), "label", "left").select(*SHEET, "label", "category")


def parse_prize_schedule(cells: DataFrame, races: DataFrame, stages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Prize matrices to schedule rows: one per stage, category, prize type, lap and place."""
    marks = prize_marks(prize_blocks(prize_workbooks(cells, races, stages)))
    offered = marks.join(aliases_of(aliases, "prizes"), "label", "left").select(
        "race_id", "stage", "category", "prize_type", "lap", "unit", F.posexplode(credits_by_place()).alias("_pos", "credit")
    )
    place = (F.col("_pos") + 1).cast("int").alias("place")
    return offered.select("race_id", "stage", "category", "prize_type", "lap", place, "credit", "unit")


# Prize forms -------------------------------------------------------------------

def is_form_title(title: str) -> Column:
    """True when a title is `<stage>_<category>`: exactly two parts."""
    return F.coalesce(F.size(split_title(title)) == 2, F.lit(False))


def split_form_titles(book: DataFrame) -> DataFrame:
    """Each form sheet's A1 title split into stage and category; valid only with exactly two parts."""
    title = F.max(F.when((F.col("row") == 1) & (F.col("col") == 1), F.col("value")))
    valid, parts = F.col("valid"), split_title("title")
    return book.groupBy(*SHEET).agg(title.alias("title")).withColumn("valid", is_form_title("title")).select(
        *SHEET, "title", "valid", F.when(valid, parts[0]).alias("stage"), F.when(valid, parts[1]).alias("category"),
    )


def form_entries(records: DataFrame) -> DataFrame:
    """Filled lines of prize forms from the records of their sheets; lines with neither bib nor chip drop."""
    parts = split_title("title")
    numbers = {"lap": "int", "place": "int", "bib": "bigint", "chip": "bigint"}
    lines = records.filter(is_form_title("title") & (F.col("row") > F.col("header_row")))
    return lines.select(
        *SHEET, "row", "race_id", parts[0].alias("stage"), parts[1].alias("category"), "prize_type",
        *(F.col(c).try_cast(kind).alias(c) for c, kind in numbers.items()),
    ).filter(F.col("bib").isNotNull() | F.col("chip").isNotNull())


def parse_prize_forms(cells: DataFrame, races: DataFrame) -> DataFrame:
    """Filled prize forms to placing rows with bib and chip; unfilled rows drop."""
    return form_entries(sheet_records(form_workbooks(cells, races)))


def form_cells(schedule: DataFrame, by: list[str]) -> DataFrame:
    """Blank prize forms as workbook cells: columns `by`, row, col, value, kind.

    Each group of `by` is one form: `<stage>_<category>` in A1, the header in
    row 3, and from row 4 one line per offered prize, by lap, prize type and
    place, with blanks for bib and chip. `by` may name the form's `title`.
    Prizes without stage or category have no form.
    """
    def cell(row: Column, col: int, value: Column, kind: str) -> Column:
        kind_ = F.when(value.isNull(), "blank").otherwise(kind)
        return F.struct(row.cast("int").alias("row"), F.lit(col).alias("col"), value.cast("string").alias("value"), kind_.alias("kind"))

    line = F.row_number().over(Window.partitionBy(*by).orderBy("lap", "prize_type", "place"))
    lines = (
        schedule.dropna(subset=["stage", "category"])
        .withColumn("title", F.concat(F.col("stage"), F.lit("_"), F.col("category")))
        .withColumn("_line", line)
    )
    blank = F.lit(None).cast("string")
    fields = {"lap": (F.col("lap"), "number"), "prize_type": (F.col("prize_type"), "text"), "place": (F.col("place"), "number")}
    head = [cell(F.lit(1), 1, F.col("title"), "text")]
    head += [cell(F.lit(FORM_HEADER_ROW), i, F.lit(text), "text") for i, text in enumerate(FORM_HEADER, 1)]
    entry = F.array(*(
        cell(F.col("_line") + FORM_HEADER_ROW, i, *fields.get(field, (blank, "text"))) for i, field in enumerate(FORM_HEADER.values(), 1)
    ))
    cells = F.when(F.col("_line") == 1, F.concat(F.array(*head), entry)).otherwise(entry)
    return lines.select(*by, F.explode(cells).alias("_cell")).select(*by, "_cell.*")


def form_lines(cells: DataFrame, by: list[str]) -> DataFrame:
    """The lines of forms given as by `form_cells`, filled or not: columns `by`, lap, prize_type, place, bib, chip."""
    kinds = {"lap": "int", "prize_type": "string", "place": "int", "bib": "bigint", "chip": "bigint"}
    values = [F.max(F.when(F.col("col") == i, F.col("value"))).alias(field) for i, field in enumerate(FORM_HEADER.values(), 1)]
    lines = cells.filter(F.col("row") > FORM_HEADER_ROW).groupBy(*by, "row").agg(*values)
    return lines.select(*by, *[F.col(field).try_cast(kind).alias(field) for field, kind in kinds.items()])
