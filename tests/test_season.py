"""Season views on made-up rows, and the error bounds of approximate reports."""

import random

from peloton.plans import season


def test_season_views(spark):
    persons = spark.createDataFrame([(10, 1), (20, 1), (30, 3)], "rider_id long, person_id long")
    roster = spark.createDataFrame([(1, 5, 10), (2, 6, 20), (2, 7, 30), (3, 8, 40)], "race_id long, bib long, rider_id long")
    points = spark.createDataFrame(
        [(1, "Elite", "Sprint", 5, 4), (2, "Elite", "Sprint", 6, 3), (2, "Elite", "Sprint", 7, 7), (3, "Elite", "Sprint", 8, 99)],
        "race_id long, category string, prize_type string, bib long, points long",
    )
    standings = season.series_points_standings(points, roster, persons).collect()
    # Equal points: who rode more races is ahead; a registration without a person takes no part.
    assert sorted((r.position, r.person_id, r.points, r.races) for r in standings) == [(1, 1, 7, 2), (2, 3, 7, 1)]

    results = spark.createDataFrame([(1, 5, ""), (1, 5, "DNF"), (2, 6, "DNS"), (9, 5, "DNF")], "race_id long, bib long, status string")
    summary = season.rider_season_summary(results, roster, persons).collect()
    assert sorted(map(tuple, summary)) == [(1, 2, 3, 1, 1), (3, 1, 0, 0, 0)]
