"""Written prize forms can be read by the reader of filled forms."""

from pyspark.sql import functions as F

from peloton.operators.sheets import form_cells, parse_prize_forms


def test_written_forms_are_read_back(spark):
    schedule = spark.createDataFrame(
        [(1, "Graz", "Elite", None, 3, 1), (1, "Graz", "Elite", "Sprint", 2, 2), (1, "Graz", "Elite", "Sprint", 2, 1), (1, None, "Elite", "Sprint", 2, 1)],
        "race_id long, stage string, category string, prize_type string, lap int, place int",
    )
    races = spark.createDataFrame([(1, "f")], "race_id long, form_file string")
    cells = form_cells(schedule, ["race_id", "title"]).select(F.lit("f").alias("file"), F.col("title").alias("sheet"), "row", "col", "value", "kind")
    assert cells.count() == 6 + 3 * 5
    assert parse_prize_forms(cells, races).count() == 0

    third_line = (F.col("row") == 5) & (F.col("col") == 4)
    filled = cells.withColumn("value", F.when(third_line, "17").otherwise(F.col("value")))
    [entry] = parse_prize_forms(filled, races).collect()
    assert (entry.stage, entry.category, entry.prize_type, entry.lap, entry.place, entry.bib) == ("Graz", "Elite", "Sprint", 2, 2, 17)
