"""Prize awards over large schedules."""

import re

from peloton.operators.prizes import award_prizes


def test_a_schedule_is_not_sent_whole_to_every_executor(spark):
    keys = "1L AS race_id, 'A' AS stage, 'c' AS category, 'Sprint' AS prize_type, 5 AS lap, CAST(id AS int) AS place"
    schedule = spark.range(1, 4).selectExpr(*keys.split(", "), "10 - id AS credit", "'Points' AS unit")
    placings = spark.range(1, 4).selectExpr(*keys.split(", "), "id AS bib")
    roster = spark.range(1, 3).selectExpr("1L AS race_id", "id AS bib", "'F' AS first_name", "'L' AS last_name")
    for by_type in (False, True):
        awards = award_prizes(schedule, placings, roster, by_type)
        joins = re.findall(r"(\w+Join) \[[^\]]*place", awards._jdf.queryExecution().executedPlan().toString())
        assert joins == ["SortMergeJoin"]
        assert sorted((r.bib, r.credit) for r in awards.collect()) == [(1, 9), (2, 8)]
