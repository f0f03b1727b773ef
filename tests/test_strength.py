"""Riders' strength equals the least-squares solution of all equations at once."""

import random

import numpy as np
import pytest

from peloton.plans import strength


def solved_at_once(rows):
    """The same sum of squares as one dense system: a row per result, and one that draws each person to 0."""
    persons, courses = sorted({p for p, _, _ in rows}), sorted({c for _, c, _ in rows}, key=str)
    system, right = np.zeros((len(rows) + len(persons), len(courses) + len(persons))), np.zeros(len(rows) + len(persons))
    for i, (person, course, y) in enumerate(rows):
        system[i, courses.index(course)] = system[i, len(courses) + persons.index(person)] = 1
        right[i] = y
    for i in range(len(persons)):
        system[len(rows) + i, len(courses) + i] = 1
    return dict(zip(persons, np.exp(np.linalg.lstsq(system, right, rcond=None)[0][len(courses):]), strict=True))


def made_up_rows():
    """Two groups of persons who never meet, one person with many stages, a course with one rider, one without a category."""
    rng = random.Random(7)
    rows = [(p, (r, "Hill", "Elite" if r % 3 else None), rng.gauss(7, 0.3)) for r in range(12) for p in rng.sample(range(20) if r < 7 else range(20, 30), 6)]
    return rows + [(3, (r, "Hill", "Elite"), 6.5) for r in (1, 2, 4, 5, 8, 10)] + [(99, (50, "Hill", "Elite"), 8.0)]


@pytest.mark.parametrize("factor", [0.0, 2.0])
def test_equals_least_squares(spark, factor):
    rows = made_up_rows()
    want = solved_at_once(rows)
    # All times of one course multiplied alike change nothing.
    moved = [(p, c, y + factor * (c[0] == 4)) for p, c, y in rows]
    times = spark.createDataFrame(moved, "person_id long, course struct<race_id:long,stage:string,category:string>, y double")
    got = {r.person_id: (r.time_factor, r.stages) for r in strength.rider_strength(times).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[p][0] - want[p]) < 1e-9 for p in want)
    assert all(got[p][1] == sum(q == p for q, _, _ in rows) for p in want)


def test_no_times(spark):
    times = spark.createDataFrame([], "person_id long, course struct<race_id:long,stage:string,category:string>, y double")
    assert strength.rider_strength(times).count() == 0


def test_which_results_count(spark):
    current = spark.createDataFrame(
        [(1, "A", "Elite", 5, 4, "1:00:00", ""), (1, "B", "Elite", 5, 4, "1:00:00", "DNF"), (1, "C", "Elite", 5, 0, "1:00:00", None),
         (1, "D", "Elite", 5, 4, "0:00:00", None), (1, "E", "Elite", 5, 4, "12", None), (1, "F", None, 5, 2, "1:00:00", None),
         (1, "A", "Elite", 6, 4, "1:00:00", "")],
        "race_id long, stage string, category string, bib long, laps int, time_text string, status string",
    )
    roster = spark.createDataFrame([(1, 5, 10)], "race_id long, bib long, rider_id long")
    persons = spark.createDataFrame([(10, 7)], "rider_id long, person_id long")
    got = sorted((r.course.stage, r.person_id, round(float(np.exp(r.y)), 6)) for r in strength.lap_times(current, roster, persons).collect())
    assert got == [("A", 7, 900.0), ("F", 7, 1800.0)]
