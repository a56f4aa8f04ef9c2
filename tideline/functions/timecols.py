"""Time column expressions.

All of them give the same result whatever the session time zone.  Epoch
values become TIMESTAMP_NTZ wall clocks with ``timestampadd`` from the epoch,
zone changes go through ``convert_timezone`` on wall clocks, and labels are
built from casts and field extraction.  ``date_format`` and ``timestampdiff``
on TIMESTAMP_NTZ are avoided: they consult the session zone, and a wall clock
inside its daylight-saving gap comes out an hour off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Epoch milliseconds a TIMESTAMP_NTZ can hold: 0001-01-01 to 9999-12-31.
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def millis_in_range(ms) -> Column:
    """True when epoch milliseconds map to a representable timestamp."""
    ms = _c(ms)
    return ms.between(F.lit(MIN_MILLIS), F.lit(MAX_MILLIS))


def millis_to_ntz(ms) -> Column:
    """Epoch milliseconds to a UTC wall-clock TIMESTAMP_NTZ (null if out of range)."""
    ms = _c(ms)
    return F.when(millis_in_range(ms),
                  F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ)))


def instant_to_utc_ntz(ts) -> Column:
    """A TIMESTAMP instant to its UTC wall clock as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), F.expr(EPOCH_NTZ))


def instant_millis(ts) -> Column:
    """A TIMESTAMP instant to epoch milliseconds, truncated."""
    return F.unix_millis(_c(ts))


def ntz_micros(ts) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ to epoch microseconds."""
    t = _c(ts)
    days = F.unix_date(t.cast("date")).cast("bigint")
    seconds = F.hour(t) * 3600 + F.minute(t) * 60
    return (days * F.lit(86_400_000_000) + seconds.cast("bigint") * F.lit(1_000_000)
            + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint"))


def ntz_millis(ts) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ to epoch milliseconds, truncated."""
    return F.floor(ntz_micros(ts) / F.lit(1000)).cast("bigint")


def ntz_date_text(ts, sep: str = "-") -> Column:
    """The date of a wall clock as yyyy-MM-dd (or with another separator)."""
    text = _c(ts).cast("date").cast("string")
    return text if sep == "-" else F.replace(text, F.lit("-"), F.lit(sep))


def hour_dt(ms) -> Column:
    """UTC date of epoch milliseconds as yyyy-MM-dd."""
    return ntz_date_text(millis_to_ntz(ms))


def hour_hr(ms) -> Column:
    """UTC hour of epoch milliseconds as two digits."""
    return F.lpad(F.hour(millis_to_ntz(ms)).cast("string"), 2, "0")


def hour_start_millis(ms) -> Column:
    """Start of the UTC hour holding epoch milliseconds."""
    ms = _c(ms)
    return ms - F.pmod(ms, F.lit(3600000))


def partition_hour_start_millis(dt, hr) -> Column:
    """Start of the hour named by dt (yyyy-MM-dd) and hr (HH), epoch milliseconds."""
    days = F.unix_date(F.to_date(_c(dt))).cast("bigint")
    return days * F.lit(86_400_000) + _c(hr).cast("bigint") * F.lit(3_600_000)


def local_day(ts, zone: str = "Asia/Shanghai", sep: str = "") -> Column:
    """Calendar day of a TIMESTAMP instant in a time zone, as yyyyMMdd by default."""
    wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), instant_to_utc_ntz(ts))
    return ntz_date_text(wall, sep)


def minute_floor_millis(ms) -> Column:
    ms = _c(ms)
    return ms - F.pmod(ms, F.lit(60000))
