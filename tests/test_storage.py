"""Stored tables, report outputs and the live results stream."""

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from peloton.operators.results import merge_result_corrections
from peloton.plans import jobs, publish
from peloton.schemas import STAGE_RESULTS, TABLES
from peloton.streaming import live
from peloton.tables import RaceTables


def _rows_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _stored_files(root):
    return [f"{d}/{f}" for d, _, found in os.walk(root) for f in found if f.endswith(".parquet")]


def test_stored_standings_take_few_files_however_many_races(spark):
    root, rows = _folder(), spark.range(3000).selectExpr("id % 300 AS race_id", "id AS bib")
    standings = SimpleNamespace(t=SimpleNamespace(spark=spark), standings=lambda: {"individual": rows})
    store = publish.build_race_standings(standings, root)
    assert len(_stored_files(root)) <= 8
    assert _rows_equal(store.read("individual_standings"), rows)


def test_ingested_tables_have_no_folder_per_race(spark, sf0001):
    root = _folder()
    assert jobs.ingest_race_workbooks(spark, sf0001, root).count() > 0
    assert _stored_files(root) and not [f for f in _stored_files(root) if "race_id=" in f]


def test_views_and_stored_tables_do_not_hide_each_other(spark, sf001, sf0001):
    want = jobs.merge_result_corrections(spark, sf001).count()
    jobs.register_views(spark, sf0001)
    assert jobs.merge_result_corrections(spark, sf001).count() == want
    assert spark.table("derived_current_results").count() < want


@pytest.mark.parametrize("job,by", [
    ("publish_standings_reports", ["race_id", "category"]), ("publish_team_reports", ["race_id", "category"]),
    ("publish_points_reports", ["race_id", "category", "prize_type"]),
])
def test_a_second_run_replaces_the_reports_of_the_first(spark, sf0001, job, by):
    root = _folder()
    first = getattr(jobs, job)(spark, sf0001, root).collect()
    second = getattr(jobs, job)(spark, sf0001, root).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))
    files = [os.path.join(d, f) for d, _, found in os.walk(root) for f in found if f.endswith(".parquet")]
    groups = {}
    for file in sorted(files):
        for row in pq.ParquetFile(file).read().to_pylist():
            groups.setdefault(os.path.dirname(file), []).append(row)
    assert sum(map(len, groups.values())) == len(first)
    for rows in groups.values():
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert len(groups) == len({tuple(r[c] for c in by) for r in first})


def test_stream_upsert_survives_restart_and_late_rows(spark, sf0001):
    rows = RaceTables(spark, sf0001).stage_results
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Deliver newest rows first, older corrections later, in three files and two runs.
    ordered = rows.withColumn("_part", F.when(F.col("received_at") >= F.lit(dt.datetime(2026, 7, 1)), 0)
                              .otherwise(F.col("result_id") % 2 + 1))
    def land(part):
        table = ordered.filter(F.col("_part") == part).drop("_part").toArrow()
        pq.write_table(table, f"{src}/stage_results_{part}.parquet")

    land(0)
    land(1)
    handler = live.LiveResults(RaceTables(spark, sf0001), f"{root}/current")
    stream = live.stream_table(spark, src, STAGE_RESULTS, max_files=1)
    live.run_available(stream, handler, f"{root}/checkpoint")
    # Restart with the same checkpoint after a later file lands, and replay nothing twice.
    land(2)
    stream = live.stream_table(spark, src, STAGE_RESULTS, max_files=1)
    live.run_available(stream, handler, f"{root}/checkpoint")
    got = live.read_partitioned(spark, f"{root}/current", STAGE_RESULTS).select(*STAGE_RESULTS.fieldNames())
    want = merge_result_corrections(rows)
    assert got.count() == want.count(), (got.count(), want.count())
    assert _rows_equal(got, want), (got.exceptAll(want).limit(3).collect(), want.exceptAll(got).limit(3).collect())


def test_streams_read_tables_stored_as_a_file_or_a_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{sf0001}/stage_results.parquet"
    spark.read.parquet(table).repartition(3).write.parquet(f"{folder}/stage_results.parquet")
    for n, path in enumerate((table, f"{folder}/stage_results.parquet")):
        stream = live.stream_table(spark, path, STAGE_RESULTS)
        query = stream.writeStream.format("memory").queryName(f"streamed_{n}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"streamed_{n}").count() == spark.read.parquet(table).count()


@pytest.mark.parametrize("job,table", [
    ("stage_positions", "stage_results"), ("general_classification", "stage_results"),
    ("points_classification", "raw_placings"),
])
def test_stopped_streams_go_on_below_the_same_root(spark, sf0001, job, table):
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in TABLES:
        if name != table:
            os.symlink(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet").withColumn("_half", F.abs(F.hash("bib", "stage")) % 2)
    stream = getattr(jobs, f"stream_{job}")
    for half in (0, 1):
        rows.where(F.col("_half") == half).drop("_half").write.mode("append").parquet(f"{folder}/{table}.parquet")
        got = stream(spark, folder, root)
        assert _rows_equal(got, getattr(jobs, job)(spark, folder).select(*got.columns))
    batches = os.listdir(f"{root}/checkpoint/commits")
    assert _rows_equal(stream(spark, folder, root), got)
    assert os.listdir(f"{root}/checkpoint/commits") == batches


def test_a_replayed_batch_changes_nothing_and_emptied_stages_lose_their_ranking(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handler = live.LiveResults(RaceTables(spark, sf0001), f"{root}/current", f"{root}/positions")

    def delivery(result_id, time_text):
        at = dt.datetime(2026, 5, 1, 12, result_id)
        row = (result_id, 1, "2026", "Elite", 1, 900, "Muster", "Kim", 5, time_text, None, at)  # made up for the test
        return spark.createDataFrame([row], STAGE_RESULTS)

    def positions():
        return [(r.stage, r.bib) for r in live.read_partitioned(spark, f"{root}/positions", live.STAGE_POSITIONS).collect()]

    for _ in range(2):
        handler(delivery(1, "1:00:00"), 0)
        assert positions() == [("2026", 900)]
    for _ in range(2):
        handler(delivery(2, "unreadable"), 1)
        assert positions() == []
    assert live.read_partitioned(spark, f"{root}/current", STAGE_RESULTS).count() == 1
