"""A hand-worked race: one category, two stages, team size 2, nine-hour penalty.

All names and numbers are made up for the test. Expected values were worked
out by hand from the scoring rules.
"""

import datetime as dt
import tempfile

import pytest

from peloton.plans.standings import RaceStandings
from peloton.rules import Rules
from peloton.schemas import TABLES
from peloton.tables import RaceTables

T0 = dt.datetime(2026, 5, 1, 18, 0, 0)


def clock(seconds):
    return None if seconds is None else f"{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


@pytest.fixture(scope="module")
def example(spark):
    teams = {1: "Red", 2: "Red", 3: "Red", 4: "Blue", 5: "Blue", 6: "Green"}
    riders = [(100 + b, 1, b, 900 + b, f"First{b}", f"Last{b}", team, None, None, "Open", None, None, None, "Ja", T0)
              for b, team in teams.items()]
    s1 = {1: (3600, 10), 2: (3610, 10), 3: (3605, 9), 4: (3600, 10), 5: (None, None), 6: (3700, 10)}
    s2 = {1: (1830, 5), 2: (1800, 5), 3: (1810, 5), 4: (1820, 5), 5: (1805, 5)}
    results = []
    rid = 1
    for stage, rows in (("S1", s1), ("S2", s2)):
        for bib, (secs, laps) in rows.items():
            status = "DNS" if secs is None else None
            results.append((rid, 1, stage, "Open", None, bib, f"Last{bib}", f"First{bib}", laps, clock(secs), status, T0))
            rid += 1
    # An older delivery replaced by the row above must not count.
    results.append((999, 1, "S1", "Open", None, 2, "Last2", "First2", 10, "2:00:00", None, T0 - dt.timedelta(hours=1)))
    schedule = [
        (1, "S1", "Open", "Sprint", 5, 1, 5, "Points"), (1, "S1", "Open", "Sprint", 5, 2, 3, "Points"),
        (1, "S1", "Open", "Zeit", 5, 1, 3, "Seconds"), (1, "S1", "Open", "Zeit", 5, 2, 2, "Seconds"),
        (1, "S2", "Open", "Zeit", 2, 1, 3, "Seconds"), (1, "S2", "Open", "Zeit", 2, 2, 2, "Seconds"),
    ]
    placings = [
        (1, "S1", "Open", "Sprint", 5, 1, 1, None, T0), (1, "S1", "Open", "Sprint", 5, 2, None, 904, T0),
        (1, "S1", "Open", "Zeit", 5, 1, 1, None, T0), (1, "S1", "Open", "Zeit", 5, 2, 4, None, T0),
        (1, "S2", "Open", "Zeit", 2, 1, 2, None, T0), (1, "S2", "Open", "Zeit", 2, 2, None, None, T0),
    ]
    data = {
        "riders": riders, "stage_results": results, "prize_schedule": schedule, "raw_placings": placings,
        "team_sizes": [("Open", 2)], "category_aliases": [("results", "Open", "Open")],
        "stages": [(1, "S1", 1, dt.date(2026, 5, 1), None), (1, "S2", 2, dt.date(2026, 5, 2), None)],
        "races": [(1, "Test Race", dt.date(2026, 5, 1), "export", None, None, T0)], "cells": [],
    }
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in data.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return RaceTables(spark, folder)


def _by(df, key, value):
    return {getattr(r, key): getattr(r, value) for r in df.collect()}


def test_points_default_doubles_shared_lap(example):
    pts = RaceStandings(example).points_classification(match_prize_type=False).collect()
    got = {(r.prize_type, r.bib): r.points for r in pts}
    assert got == {("Sprint", 1): 10, ("Sprint", 4): 6, ("Zeit", 1): 6, ("Zeit", 4): 4, ("Zeit", 2): 3}


def test_points_matched_by_type(example):
    pts = RaceStandings(example).points_classification(match_prize_type=True).collect()
    got = {(r.prize_type, r.bib): r.points for r in pts}
    assert got == {("Sprint", 1): 5, ("Sprint", 4): 3, ("Zeit", 1): 3, ("Zeit", 2): 3, ("Zeit", 4): 2}


def test_individual_standings(example):
    s = RaceStandings(example)
    gc = s.general_classification(with_laps=False).collect()
    assert {r.bib: (r.position, r.time_us // 10**6) for r in gc} == {
        6: (1, 3700), 2: (2, 5407), 3: (3, 5415), 4: (4, 5416), 1: (5, 5424), 5: (6, 34205)}
    laps = s.general_classification(with_laps=True).collect()
    assert {r.bib: (r.position, r.time_us // 10**6) for r in laps} == {
        6: (1, 3700), 2: (2, 5407), 4: (3, 5416), 1: (4, 5424), 3: (5, 5775), 5: (6, 34205)}
    assert {r.bib: r.stages_counted for r in gc}[6] == 1


@pytest.mark.parametrize("method,with_laps,expected", [
    ("overall", False, {"Green": 3700, "Red": 10822, "Blue": 39621}),
    ("overall", True, {"Green": 3700, "Red": 10831, "Blue": 39621}),
    ("daily", False, {"Green": 3700, "Red": 10806, "Blue": 39621}),
    ("daily", True, {"Green": 3700, "Red": 10811, "Blue": 39621}),
])
def test_team_standings(example, method, with_laps, expected):
    teams = RaceStandings(example, Rules(team_method=method)).team_classification(with_laps).collect()
    assert {r.team: r.time_us // 10**6 for r in teams} == expected
    assert [r.team for r in sorted(teams, key=lambda r: r.position)] == ["Green", "Red", "Blue"]


def test_unknown_team_method_is_an_error():
    with pytest.raises(ValueError):
        Rules(team_method="weekly")


def test_stage_net_times_sum_to_overall(example):
    s = RaceStandings(example)
    per_stage = {}
    for r in s.stage_net_times.collect():
        per_stage[r.bib] = per_stage.get(r.bib, 0) + r.net_us
    overall = _by(s.overall_net_times, "bib", "net_us")
    assert per_stage == overall
