"""Time expressions that do not depend on the session time zone.

Instants are stored as ``TimestampType`` (UTC).  Local wall-clock fields are
derived from the offset that ``from_utc_timestamp`` applies, which Spark
computes from the zone argument alone, so results are the same whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A full ISO-8601 date-time with seconds, an optional fraction and a zone
# designator that is either Z or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """Instant of a strict ISO-8601 date-time with zone; null for anything else.

    Impossible dates (for example February 30th) are null as well.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def parse_utc_text(text) -> Column:
    """Instant of zone-less text such as ``2024-07-01 00:00:00.000`` read as UTC."""
    t = F.trim(_col(text))
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"),
        F.concat(t, F.lit("Z")).try_cast("timestamp"),
    )


def local_micros(ts, tz) -> Column:
    """Microseconds since the epoch of the local wall clock at instant ``ts``."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), _col(tz)))


def utc_offset_minutes(ts, tz) -> Column:
    """Offset of zone ``tz`` from UTC in force at ``ts``, in whole minutes."""
    return ((local_micros(ts, tz) - F.unix_micros(_col(ts))) / MICROS_PER_MINUTE).cast("int")


def local_hour_start(ts, tz) -> Column:
    """Instant at which the local clock hour holding ``ts`` begins.

    Works for half-hour zones and keeps the two local 03:00 hours of a
    daylight-saving fall-back day apart, since it subtracts the local
    minutes and seconds from the instant itself.
    """
    lm = local_micros(ts, tz)
    return F.timestamp_micros(F.unix_micros(_col(ts)) - F.pmod(lm, F.lit(MICROS_PER_HOUR)))


def local_date(ts, tz) -> Column:
    """Local calendar date of ``ts`` in zone ``tz``."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / MICROS_PER_DAY).cast("int"))


def local_hour(ts, tz) -> Column:
    """Local clock hour (0-23)."""
    return F.pmod(F.floor(local_micros(ts, tz) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def local_minute(ts, tz) -> Column:
    return F.pmod(F.floor(local_micros(ts, tz) / MICROS_PER_MINUTE), F.lit(60)).cast("int")


def local_second(ts, tz) -> Column:
    return F.pmod(F.floor(local_micros(ts, tz) / MICROS_PER_SECOND), F.lit(60)).cast("int")


def day_of_week(ts, tz) -> Column:
    """Local weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(local_date(ts, tz)).cast("int")


def local_month(ts, tz) -> Column:
    return F.month(local_date(ts, tz)).cast("int")


def local_midnight(day, tz) -> Column:
    """Instant of local 00:00 on calendar date ``day`` in zone ``tz``."""
    wall = F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))
    return F.to_utc_timestamp(wall, _col(tz))


def add_hours(ts, hours: int) -> Column:
    """``ts`` plus a whole number of elapsed hours."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(hours) * MICROS_PER_HOUR))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def offset_text(ts, tz) -> Column:
    """``+hh:mm`` offset of ``tz`` in force at ``ts``."""
    m = utc_offset_minutes(ts, tz)
    sign = F.when(m < 0, F.lit("-")).otherwise(F.lit("+"))
    am = F.abs(m)
    return F.concat(sign, _two(F.floor(am / 60)), F.lit(":"), _two(F.pmod(am, F.lit(60))))


def local_clock_text(ts, tz) -> Column:
    """Local ``HH:mm``."""
    return F.concat(_two(local_hour(ts, tz)), F.lit(":"), _two(local_minute(ts, tz)))


def iso_local_text(ts, tz, sep: str = "T") -> Column:
    """Local time as ``yyyy-MM-dd<sep>HH:mm:ss`` followed by the ``+hh:mm`` offset."""
    return F.concat(
        F.date_format(local_date(ts, tz), "yyyy-MM-dd"),
        F.lit(sep),
        _two(local_hour(ts, tz)), F.lit(":"), _two(local_minute(ts, tz)), F.lit(":"),
        _two(local_second(ts, tz)),
        offset_text(ts, tz),
    )


def iso_utc_text(ts) -> Column:
    """UTC time as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.concat(F.substring(iso_local_text(ts, F.lit("UTC")), 1, 19), F.lit("Z"))


def parse_offset_text(text) -> Column:
    """Instant of ``yyyy-MM-dd HH:mm:ss+hh:mm`` text (a ``T`` separator is accepted too)."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"),
                  t.try_cast("timestamp"))


def utc_month(ts) -> Column:
    """Calendar month in UTC as ``yyyy-MM``, the partition key of tables that grow by time."""
    return F.date_format(local_date(ts, F.lit("UTC")), "yyyy-MM")
