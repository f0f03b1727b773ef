"""Live results and standings from streamed deliveries.

Result deliveries and prize-form entries arrive as files in a folder and are
read with Structured Streaming. Each micro-batch is applied with foreachBatch:

* its rows are added to a log, below folders of their own, so nothing that
  arrived earlier is ever rewritten;
* the current results and the standings of the races in the touched storage
  partitions are computed anew from the log and replace the old ones.

A replayed batch replaces its own part of the log with the same rows, and
everything else follows from the log. So a stop at any moment, also in the
middle of a write, neither loses nor double-applies rows. Progress lives in the
checkpoint folder; late rows are applied whatever their delay, because no
watermark drops anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peloton.operators import results
from peloton.plans.standings import RaceStandings
from peloton.schemas import RAW_PLACINGS, STAGE_RESULTS
from peloton.session import path_exists
from peloton.tables import RaceTables, RacesSubset

STAGE_POSITIONS = ("race_id long, stage string, category string, position int, bib long, last_name string, "
                   "first_name string, net_us long, time_text string")
GENERAL_CLASSIFICATION = ("race_id long, category string, position int, bib long, last_name string, "
                          "first_name string, time_us long, time_text string, stages_counted int")
POINTS = ("race_id long, category string, prize_type string, position int, bib long, first_name string, "
          "last_name string, points long")

#: Storage partitions of every live table. A race always lies in the same one, so a batch names what it touches
#: by at most this many numbers, however many races there are.
PARTS = 256


def race_part() -> Column:
    """The storage partition of a row's race."""
    return F.coalesce(F.pmod("race_id", F.lit(PARTS)), F.lit(0)).cast("int")


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of a Parquet table, which may be one file or a folder of part files that grows."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = path.rstrip("/")
    # Spark takes a plain path for a folder; a pattern that only the path matches stands for either.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_partitioned(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A live table with its declared columns, empty before the first write."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    stored = spark.read.schema(T.StructType([*empty.schema.fields, T.StructField("race_part", T.IntegerType())]))
    return stored.parquet(path).where("race_id is not null").select(*empty.columns, "race_part")


def overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace only the partitions present in df; rows of one partition may be written by several tasks."""
    df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def replace_parts(df: DataFrame, path: str, parts: list[int]) -> None:
    """Replace the given partitions whole, also those for which df has no rows.

    An empty row without a race stands in every partition, so that Spark
    replaces it in any case; `read_partitioned` leaves these rows out.
    """
    marks = df.sparkSession.createDataFrame([(part,) for part in parts], "race_part int")
    rows = df.withColumn("race_part", race_part()).unionByName(marks, allowMissingColumns=True)
    overwrite_partitions(rows, path, ["race_part"])


def add_to_log(batch: DataFrame, batch_id: int, path: str) -> tuple[DataFrame, list[int]]:
    """Keep the rows of a batch; returns the partitions it touches and every row kept for them so far."""
    parts = sorted(r.race_part for r in batch.select(race_part().alias("race_part")).distinct().collect())
    if not parts:
        return batch, parts
    rows = batch.withColumn("race_part", race_part()).withColumn("batch_id", F.lit(batch_id).cast("long"))
    overwrite_partitions(rows, path, ["race_part", "batch_id"])
    # Only the folders of the touched partitions are listed and read.
    log = batch.sparkSession.read.schema(rows.schema).option("basePath", path)
    return log.parquet(*[f"{path}/race_part={part}" for part in parts]).select(*batch.columns), parts


class LiveResults:
    """foreachBatch handler keeping current results and, optionally, live standings."""

    def __init__(self, tables: RaceTables, current_table: str, stage_positions_table: str | None = None,
                 general_classification_table: str | None = None):
        self.tables = tables
        self.current_table = current_table
        self.stage_positions_table = stage_positions_table
        self.gc_table = general_classification_table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        deliveries, parts = add_to_log(batch.select(*STAGE_RESULTS.fieldNames()), batch_id, f"{self.current_table}_log")
        if not parts:
            return
        replace_parts(results.merge_result_corrections(deliveries), self.current_table, parts)
        current = read_partitioned(batch.sparkSession, self.current_table, STAGE_RESULTS)
        current = current.where(F.col("race_part").isin(parts)).drop("race_part")
        standings = RaceStandings(RacesSubset(self.tables, race_part().isin(parts)), current_results=current)
        if self.stage_positions_table:
            replace_parts(standings.stage_positions(), self.stage_positions_table, parts)
        if self.gc_table:
            replace_parts(standings.general_classification(with_laps=False), self.gc_table, parts)


class LivePoints:
    """foreachBatch handler keeping an entry log and live points standings."""

    def __init__(self, tables: RaceTables, log_table: str, points_table: str):
        self.tables = tables
        self.log_table = log_table
        self.points_table = points_table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        entries, parts = add_to_log(batch.select(*RAW_PLACINGS.fieldNames()), batch_id, self.log_table)
        if not parts:
            return
        subset = RacesSubset(self.tables, race_part().isin(parts), replace={"raw_placings": entries})
        replace_parts(RaceStandings(subset).points_classification(match_prize_type=False), self.points_table, parts)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, keeping progress in the checkpoint folder."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
