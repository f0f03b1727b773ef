"""Declared schemas of the race tables, so no reader has to infer types."""

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RACES = _struct(
    ("race_id", _L), ("name", _S), ("first_day", T.DateType()), ("source", _S),
    ("prize_file", _S), ("form_file", _S), ("created_at", _TS),
)

STAGES = _struct(
    ("race_id", _L), ("stage", _S), ("stage_no", _I), ("day", T.DateType()), ("results_file", _S),
)

RIDERS = _struct(
    ("rider_id", _L), ("race_id", _L), ("bib", _L), ("chip", _L), ("first_name", _S),
    ("last_name", _S), ("team", _S), ("licence", _S), ("uci_id", _S), ("rider_class", _S),
    ("birthday", _S), ("email", _S), ("mailing_list", _S), ("approved", _S), ("registered_at", _TS),
)

STAGE_RESULTS = _struct(
    ("result_id", _L), ("race_id", _L), ("stage", _S), ("category", _S), ("place", _I),
    ("bib", _L), ("last_name", _S), ("first_name", _S), ("laps", _I), ("time_text", _S),
    ("status", _S), ("received_at", _TS),
)

DELIVERY_SOURCES = _struct(("result_id", _L), ("source", _S))

PRIZE_SCHEDULE = _struct(
    ("race_id", _L), ("stage", _S), ("category", _S), ("prize_type", _S), ("lap", _I),
    ("place", _I), ("credit", _L), ("unit", _S),
)

RAW_PLACINGS = _struct(
    ("race_id", _L), ("stage", _S), ("category", _S), ("prize_type", _S), ("lap", _I),
    ("place", _I), ("bib", _L), ("chip", _L), ("entered_at", _TS),
)

CELLS = _struct(
    ("file", _S), ("sheet", _S), ("row", _I), ("col", _I), ("value", _S), ("kind", _S),
)

TEAM_SIZES = _struct(("category", _S), ("n", _I))

CATEGORY_ALIASES = _struct(("kind", _S), ("label", _S), ("category", _S))

TABLES = {
    "races": RACES,
    "stages": STAGES,
    "riders": RIDERS,
    "stage_results": STAGE_RESULTS,
    "delivery_sources": DELIVERY_SOURCES,
    "prize_schedule": PRIZE_SCHEDULE,
    "raw_placings": RAW_PLACINGS,
    "cells": CELLS,
    "team_sizes": TEAM_SIZES,
    "category_aliases": CATEGORY_ALIASES,
}
