"""Riders missing from the roster, and printed places, on rows made up for the test."""

import datetime as dt
import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from peloton.plans.audits import misplaced_finishers, plain_name, printed_place_conflicts, roster_gap_candidates
from peloton.plans.standings import RaceStandings
from peloton.schemas import RIDERS, STAGE_RESULTS, TABLES


def test_names_are_compared_in_plain_form(spark):
    names = [" Jörg  MÜLLER ", "Weiß", "O'Neill", None, ""]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(plain_name("name")).collect()
    assert [r[0] for r in rows] == ["joerg mueller", "weiss", "o'neill", None, ""]


def test_candidates_for_bibs_without_a_roster_entry(spark):
    def rider(rider_id, race_id, bib, first, last, day=1):
        row = dict.fromkeys(RIDERS.fieldNames()) | {"rider_id": rider_id, "race_id": race_id, "bib": bib}
        return row | {"first_name": first, "last_name": last, "registered_at": dt.datetime(2026, 4, day)}

    riders = spark.createDataFrame([
        rider(1, 2, 7, "Jörg", "Maier"), rider(2, 3, 8, "JOERG", "maier ", day=2),  # one person, other races
        rider(3, 1, None, "Jörg", "Maier"),  # another person, waiting for a bib in race 1
        rider(4, 1, 11, "Jörg", "Maier"),  # has a bib in race 1 already
        rider(5, 2, 9, "Ida", "Maier"),
    ], RIDERS)
    persons = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)], "rider_id long, person_id long")
    result = dict.fromkeys(STAGE_RESULTS.fieldNames()) | {"race_id": 1, "first_name": "jörg", "last_name": "Maier"}
    current = spark.createDataFrame([
        result | {"stage": "B", "bib": 50, "last_name": "Other"}, result | {"stage": "A", "bib": 50},
        result | {"stage": "A", "bib": 51, "first_name": None}, result | {"stage": "A", "bib": 11},
    ], STAGE_RESULTS)
    got = roster_gap_candidates(current, riders.where("bib is not null"), riders, persons).collect()
    assert sorted(map(tuple, got)) == [(1, 50, 1, 2, False, 2), (1, 50, 3, 3, True, 2)]


def test_conflicts_are_counted_alike_from_both_sides(spark):
    rng = random.Random(4)
    rows = [(i, 1, "A", "Elite", rng.randrange(1, 300), i, "L", "F", rng.choice([9, 10]), f"1:{rng.randrange(60):02d}:00", None, None)
            for i in range(250)]
    current = spark.createDataFrame(rows, STAGE_RESULTS)
    totals = printed_place_conflicts(current).agg(F.sum("slower_ahead"), F.sum("faster_behind")).first()
    assert totals[0] == totals[1] > 10_000
    in_order = [(*r[:4], place, *r[5:]) for place, r in enumerate(sorted(rows, key=lambda r: (-r[8], r[9])), 5)]
    assert printed_place_conflicts(spark.createDataFrame(in_order, STAGE_RESULTS)).count() == 0


def test_only_riders_in_a_conflict_are_compared(spark):
    places = [*range(1, 101)]
    places[40], places[42] = places[42], places[40]
    rows = [(i, 1, "A", "Elite", place, i, "L", "F", 9, f"1:{i // 60:02d}:{i % 60:02d}", None, None) for i, place in enumerate(places)]
    current = spark.createDataFrame(rows, STAGE_RESULTS)
    assert sorted(r.bib for r in misplaced_finishers(current).collect()) == [40, 41, 42]
    got = printed_place_conflicts(current).select("bib", "earned_place", "slower_ahead", "faster_behind").collect()
    assert sorted(map(tuple, got)) == [(40, 41, 2, 0), (41, 42, 1, 1), (42, 43, 0, 2)]


def test_standings_without_laps_need_no_benchmarks(spark):
    rows = [(bib, 1, "A", "Elite", bib, bib, "L", "F", 9, f"1:0{bib}:00", None, dt.datetime(2026, 6, 13)) for bib in (2, 1)]
    tables = {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}
    standings = RaceStandings(SimpleNamespace(**tables | {"stage_results": spark.createDataFrame(rows, STAGE_RESULTS)}))
    merges = [ranked._jdf.queryExecution().optimizedPlan().toString().count("received_at") for ranked in (
        standings.general_classification(), standings.stage_positions(), standings.general_classification(with_laps=True))]
    assert 0 < merges[0] == merges[1] < merges[2]
    assert sorted((r.position, r.bib) for r in standings.stage_positions().collect()) == [(1, 1), (2, 2)]
