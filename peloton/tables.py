"""Access to the race tables stored as Parquet in one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from peloton.schemas import TABLES


def read_race_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RaceTables:
    """Lazy handles on the race tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_race_table(self.spark, self.folder, name)

    @cached_property
    def races(self) -> DataFrame:
        return self._read("races")

    @cached_property
    def stages(self) -> DataFrame:
        return self._read("stages")

    @cached_property
    def riders(self) -> DataFrame:
        return self._read("riders")

    @cached_property
    def stage_results(self) -> DataFrame:
        return self._read("stage_results")

    @cached_property
    def delivery_sources(self) -> DataFrame:
        return self._read("delivery_sources")

    @cached_property
    def prize_schedule(self) -> DataFrame:
        return self._read("prize_schedule")

    @cached_property
    def raw_placings(self) -> DataFrame:
        return self._read("raw_placings")

    @cached_property
    def cells(self) -> DataFrame:
        return self._read("cells")

    @cached_property
    def team_sizes(self) -> DataFrame:
        return self._read("team_sizes")

    @cached_property
    def category_aliases(self) -> DataFrame:
        return self._read("category_aliases")


class RacesSubset(RaceTables):
    """The race tables restricted to the races that a condition on race_id keeps; rule tables pass whole."""

    def __init__(self, tables: RaceTables, keep: Column, replace: dict[str, DataFrame] | None = None):
        """replace: tables to take from the given DataFrames instead of the folder."""
        super().__init__(tables.spark, tables.folder)
        self._base = tables
        self._keep = keep
        self._replace = replace or {}

    def _read(self, name: str) -> DataFrame:
        df = self._replace.get(name)
        if df is None:
            df = getattr(self._base, name)
        return df.where(self._keep) if "race_id" in df.columns else df
