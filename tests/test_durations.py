import datetime as dt

from pyspark.sql import functions as F

from peloton.functions.durations import duration_text, duration_us, is_duration


def test_parse_durations(spark):
    rows = [
        ("0:53:52", 3232 * 10**6, True),
        ("1:02:05.5", 3725_500_000, True),
        ("25:00:00.000001", 90000 * 10**6 + 1, True),
        ("123:00:00", 123 * 3600 * 10**6, True),
        ("58:12", None, False),
        ("", None, False),
        (" 1:00:00", None, False),
        ("1:00:00\n", None, False),
        ("1:60:00", None, False),
        ("1:00:00.1234567", None, False),
        ("99999999999999999999:00:00", None, True),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "t string, want long, valid boolean")
    got = df.select("t", duration_us("t").alias("us"), is_duration("t").alias("ok"), "want", "valid").collect()
    for r in got:
        assert r.us == r.want, r
        assert r.ok == r.valid, r


def test_format_durations_match_timedelta(spark):
    micros = [0, 86400 * 10**6, 180000 * 10**6, 3725_500_000, -5 * 10**6, 1, -1, 172799_999_999, 10**15]
    df = spark.createDataFrame([(m,) for m in micros] + [(None,)], "us long")
    got = {r.us: r.text for r in df.select("us", duration_text("us").alias("text")).collect()}
    for m in micros:
        assert got[m] == str(dt.timedelta(microseconds=m)), m
    assert got[None] is None


def test_format_examples(spark):
    df = spark.range(1).select(
        duration_text(F.lit(0).cast("long")).alias("a"),
        duration_text(F.lit(86400 * 10**6).cast("long")).alias("b"),
        duration_text(F.lit(-5 * 10**6).cast("long")).alias("c"),
    ).first()
    assert (df.a, df.b, df.c) == ("0:00:00", "1 day, 0:00:00", "-1 day, 23:59:55")
