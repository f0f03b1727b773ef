"""Column expressions: native Spark SQL functions only, so they stay in whole-stage codegen."""

from peloton.functions.durations import duration_text, duration_us, is_duration

__all__ = ["duration_text", "duration_us", "is_duration"]
