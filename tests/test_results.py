"""Current results out of repeated deliveries."""

from peloton.operators.results import latest_per_key


def test_rows_are_sorted_only_after_they_are_dealt_out_by_key(spark, tmp_path):
    spark.range(1000).selectExpr("id % 300 AS bib", "id AS received").write.parquet(f"{tmp_path}/deliveries")
    latest = latest_per_key(spark.read.parquet(f"{tmp_path}/deliveries"), ["bib"], ["received"])
    assert sorted(r.received for r in latest.collect()) == list(range(300))
    plan = latest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Exchange" in plan and "Sort" not in plan.rpartition("Exchange")[2]
