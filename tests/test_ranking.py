import os
import random

from pyspark.sql import functions as F

from peloton.operators.ranking import assign_positions, assign_positions_simple, best_n


def _rows(n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = rng.choice(["A", "B", None])
        value = rng.choice([None, rng.randint(0, 20), rng.randint(0, 5)])
        rows.append((1, group, value, i))
    # A hot group with many ties.
    rows += [(2, "hot", 5, 1000 + i) for i in range(150)]
    return rows


def _key(rows):
    return sorted((tuple((v is None, v) for v in r) for r in rows))


def test_positions_equal_single_window(spark):
    df = spark.createDataFrame(_rows(), "race_id long, category string, t long, bib long")
    order = [("t", True), ("bib", True)]
    by = ["race_id", "category"]
    ranked = assign_positions(df, by, order)
    plain = assign_positions_simple(df, by, order)
    assert _key(ranked.collect()) == _key(plain.collect())
    desc = assign_positions(df, by, [("t", False), ("bib", True)])
    assert _key(desc.collect()) == _key(assign_positions_simple(df, by, [("t", False), ("bib", True)]).collect())


def test_positions_are_one_to_n(spark):
    df = spark.createDataFrame(_rows(), "race_id long, category string, t long, bib long")
    ranked = assign_positions(df, ["race_id", "category"], [("t", True), ("bib", True)])
    groups = {}
    for r in ranked.collect():
        groups.setdefault((r.race_id, r.category), []).append(r.position)
    for positions in groups.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))


def test_a_fully_tied_group_is_spread_over_tasks(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the rows are few
    try:
        df = spark.range(50_000).selectExpr("1L AS race_id", "'c' AS category", "7L AS t", "id AS bib")
        ranked = assign_positions(df, ["race_id", "category"], [("t", True), ("bib", True)])
        rows = ranked.withColumn("_task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert all(r.position == r.bib + 1 for r in rows) and len(rows) == 50_000
    assert len({r._task for r in rows}) > 1


def test_ties_broken_by_text_and_nulls(spark):
    teams = [None, "", "a", "Ab", "ab", "abc", "É", "éa", "z"]
    df = spark.createDataFrame([(g, t, team) for g in ("x", None) for t in (5, None) for team in teams], "g string, t long, team string")
    for asc in (True, False):
        order = [("t", True), ("team", asc)]
        assert _key(assign_positions(df, ["g"], order).collect()) == _key(assign_positions_simple(df, ["g"], order).collect())


def test_ranking_leaves_no_files_behind(spark):
    def files():
        return {os.path.join(d, f) for d, _, found in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")) for f in found}

    before = files()
    df = spark.createDataFrame(_rows(), "race_id long, category string, t long, bib long")
    assert assign_positions(df, ["race_id", "category"], [("t", True), ("bib", True)]).count() == 550
    assert files() == before


def test_best_n_keeps_smallest(spark):
    rows = [(1, "c", "T", t, b, 2) for b, t in enumerate([5, 3, 3, 9])] + [(1, "c", "U", 1, 10, 2)]
    df = spark.createDataFrame(rows, "race_id long, category string, team string, t long, bib long, n int")
    got = best_n(df, ["race_id", "category", "team"], [("t", True), ("bib", True)], "n", 2).collect()
    assert sorted((r.team, r.bib, r.rank_in_team) for r in got) == [("T", 1, 1), ("T", 2, 2), ("U", 10, 1)]
