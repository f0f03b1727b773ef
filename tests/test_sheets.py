"""Sheet parsing: layouts made up for the test, and how often the cells are read."""

import pytest

from peloton.operators import sheets
from peloton.plans import jobs
from peloton.plans.ingest import validate_inputs
from peloton.schemas import TABLES
from peloton.tables import RaceTables


def _table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])


def _cells(spark, file, cells):
    return _table(spark, "cells", [(file, "one", r, c, v, "text" if v else "blank") for r, c, v in cells])


@pytest.mark.parametrize("job", [
    "promote_header", "label_sections", "parse_stage_results", "unpivot_marks", "parse_prize_schedule", "parse_prize_forms",
])
def test_parsers_read_and_shuffle_the_cells_once(spark, sf0001, job):
    plan = getattr(jobs, job)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [file") == 1


def test_validation_reads_the_cells_once(spark, sf0001):
    plan = validate_inputs(RaceTables(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [file") == 1


def test_sections_of_a_result_sheet(spark):
    stages = _table(spark, "stages", [(7, "Hill", 1, None, "r.xlsx")])
    aliases = _table(spark, "category_aliases", [("results", "Elite Men", "Elite"), ("results", "Women", "Women")])
    cells = _cells(spark, "r.xlsx", [
        (1, 1, "DNS"),  # before any category: no effect
        (2, 1, "Pos."), (2, 2, "Vorname"), (2, 3, "Nr."), (2, 4, "Gesamtzeit"),
        (3, 3, "9"),  # before the first category
        (4, 1, "Elite Men"), (5, 1, "1"), (5, 2, "Kim"), (5, 3, "12"), (5, 4, "1:00:00"),
        (6, 1, "Guests"), (7, 3, "13"), (8, 1, "DNF"), (8, 3, "14"), (9, 3, "1234"), (10, 3, None),
        (11, 1, "Women"), (11, 2, "DNS"), (12, 3, "15"),
    ])
    got = sheets.parse_stage_results(cells, stages, aliases).orderBy("row").collect()
    assert [(r.row, r.bib, r.category, r.status) for r in got] == [
        (5, 12, "Elite", None), (7, 13, "Elite", None), (8, 14, "Elite", "DNF"), (12, 15, "Women", None),
    ]
    assert (got[0].place, got[0].first_name, got[0].last_name, got[0].time_text) == (1, "Kim", None, "1:00:00")


def test_blocks_of_a_prize_sheet(spark):
    races = _table(spark, "races", [(7, "Tour", None, "sheets", "p.xlsx", None, None)])
    stages = _table(spark, "stages", [(7, s, n, None, None) for n, s in enumerate(["Hill", "Coast"], 1)])
    aliases = _table(spark, "category_aliases", [("prizes", "Elite prizes", "Elite")])
    cells = _cells(spark, "p.xlsx", [
        (1, 1, "Elite prizes"), (2, 1, "Hill"), (2, 5, "Coast"), (2, 8, "Nowhere"),
        (3, 2, "Sprint"), (3, 3, None), (3, 6, "Berg"), (4, 2, "Points"), (5, 2, "5-3"), (5, 3, "2"), (5, 6, "4"), (5, 4, "9"),
        (6, 1, "1"), (6, 2, "x"), (6, 3, "X"), (6, 4, "x"), (6, 5, "1"), (6, 6, "x"),
        (7, 1, "two"), (7, 2, "x"), (8, 1, "3"), (8, 3, "xx"),
    ])
    got = sheets.parse_prize_schedule(cells, races, stages, aliases).collect()
    assert sorted((r.stage, r.prize_type or "", r.lap, r.place, r.credit) for r in got) == [
        ("Coast", "Berg", 1, 1, 4), ("Hill", "", 3, 1, 2), ("Hill", "Sprint", 1, 1, 5), ("Hill", "Sprint", 1, 2, 3),
    ]
    assert {r.category for r in got} == {"Elite"}
