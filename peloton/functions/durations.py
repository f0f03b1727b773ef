"""Durations: clock text to exact microseconds and back.

Times are kept as whole microseconds in a bigint, so sums are exact in any
order and across partitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400 * 1_000_000

# Total time as written by timing systems: hours (any number of digits),
# two-digit minutes and seconds, and an optional fraction of up to six digits.
# `\z` anchors at the very end, so a trailing newline does not match.
DURATION_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])(\.([0-9]{1,6}))?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_duration(text) -> Column:
    """True when the text is a well-formed duration, null when the text is null."""
    return _col(text).rlike(DURATION_PATTERN)


def duration_us(text) -> Column:
    """Parse `H:MM:SS[.f]` into microseconds; null for null or malformed text.

    The fraction is kept exactly: `.5` is 500000 microseconds. Hours are not
    capped; a value beyond the bigint range gives null rather than an error.
    One regex test validates the text; the parts then come from a split.
    """
    t = _col(text)
    parts = F.split(t, "[:.]", -1)
    hours = parts[0].try_cast("bigint")
    minutes = parts[1].cast("bigint")
    seconds = parts[2].cast("bigint")
    fraction = F.rpad(F.coalesce(F.get(parts, 3), F.lit("")), 6, "0").cast("bigint")
    whole_s = F.try_add(F.try_multiply(hours, F.lit(3600)), minutes * 60 + seconds)
    total = F.try_add(F.try_multiply(whole_s, F.lit(1_000_000)), fraction)
    return F.when(is_duration(t), total)


def duration_text(us) -> Column:
    """Render microseconds like Python's `str(timedelta)`.

    `0:00:00`, `1 day, 0:00:00`, `2 days, 2:00:00`, `1:02:05.500000`,
    `-1 day, 23:59:55`: whole days by floor division, unpadded hours, and a
    six-digit fraction only when the microseconds are not zero.
    """
    v = _col(us)
    rest = F.pmod(v, F.lit(DAY_US))
    # v - rest is an exact multiple of a day; decimal division keeps it exact.
    days = ((v - rest).cast("decimal(38,0)") / F.lit(DAY_US)).cast("bigint")
    hours = F.floor(rest / 3_600_000_000).cast("bigint")
    minutes = F.pmod(F.floor(rest / 60_000_000), 60).cast("bigint")
    seconds = F.pmod(F.floor(rest / 1_000_000), 60).cast("bigint")
    micros = F.pmod(rest, 1_000_000)
    day_prefix = F.when(
        days != 0,
        F.concat(days.cast("string"), F.when(F.abs(days) == 1, F.lit(" day, ")).otherwise(F.lit(" days, "))),
    ).otherwise(F.lit(""))
    clock = F.format_string("%d:%02d:%02d", hours, minutes, seconds)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(v.isNotNull(), F.concat(day_prefix, clock, fraction))
