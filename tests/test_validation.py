"""Input problems are found, each once, and nothing else is reported."""

import datetime as dt

from pyspark.sql import functions as F

from peloton.operators.sheets import FORM_HEADER
from peloton.plans.ingest import input_findings_summary, validate_inputs
from peloton.schemas import TABLES
from peloton.tables import RacesSubset, RaceTables


def _cells(file, sheet, cells):
    return [{"file": file, "sheet": sheet, "row": r, "col": c, "value": v, "kind": "text"} for r, c, v in cells]


def test_one_problem_of_each_kind(spark):
    day, at = dt.date(2026, 5, 1), dt.datetime(2026, 5, 1)
    # A race made up for the test, with one fault for every check.
    rows = {
        "races": [{"race_id": 1, "name": "Tour", "first_day": day, "source": "s", "prize_file": "p", "form_file": "f"}],
        "stages": [{"race_id": 1, "stage": s, "stage_no": n, "day": day, "results_file": s} for n, s in enumerate("AB")],
        "stage_results": [{"result_id": 1, "race_id": 1, "stage": "A", "category": "Elite", "bib": 5, "last_name": "L",
                           "time_text": "soon", "received_at": at}],
        "category_aliases": [{"kind": "results", "label": "Elite", "category": "Elite"}],
        "cells": _cells("A", "one", [(1, 1, "Pos.")]) + _cells("B", "two", [(1, 1, "Elite")])
        + _cells("p", "Elite", [(2, 1, "A")]) + _cells("f", "three", [(1, 1, "untitled")])
        + _cells("f", "four", [(1, 1, "A_Elite"), *((3, c, h) for c, h in enumerate(FORM_HEADER, 1)), (4, 1, "2"),
                               (4, 2, "Punkte"), (4, 3, "1"), (4, 5, "77")]),
    }
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in TABLES.items()}
    tables = RacesSubset(RaceTables(spark, ""), F.lit(True), replace=frames)
    found = {(r.race_id, r.check_name): r.findings for r in input_findings_summary(tables).collect()}
    assert found == {(1, check): 1 for check in ("category", "header", "anchor", "title", "chip", "time")}
    anchor = validate_inputs(tables).where("check_name = 'anchor'").first()
    assert (anchor.file, anchor.sheet, anchor.detail[-1]) == ("p", "Elite", "B")
