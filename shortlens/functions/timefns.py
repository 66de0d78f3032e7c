"""Publish-time parsing and time-of-day periods, independent of the session
time zone.

A publish time is ``YYYY-MM-DDTHH:MM:SS`` with optional fractional seconds,
then ``Z``, ``+HH:MM``/``-HH:MM`` or nothing (read as UTC).  Anything else,
impossible dates included, is unreadable.  The instant is computed as whole
seconds since the epoch with integer arithmetic, so hour and day are UTC
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?"
               r"(Z|[+-]\d{2}:\d{2})?\z")

# Time-of-day period labels of the publish hour, as published tables carry
# them: 0-6 early hours, 7-12 morning, 13-18 midday, otherwise evening.
EARLY_HOURS = "凌晨"
MORNING = "早上"
MIDDAY = "中午"
EVENING = "晚上"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def publish_epoch_seconds(text) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z, or null when unreadable."""
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, ISO_PATTERN, i)

    matched = t.rlike(ISO_PATTERN)
    y, mo, d, h, mi, s = (part(i).try_cast("int") for i in range(1, 7))
    zone = part(8)
    off_sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.when(F.length(zone) == 6, F.substring(zone, 2, 2).try_cast("int")).otherwise(F.lit(0))
    off_m = F.when(F.length(zone) == 6, F.substring(zone, 5, 2).try_cast("int")).otherwise(F.lit(0))
    local = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    valid = (matched & (y >= 1) & (h <= 23) & (mi <= 59) & (s <= 59)
             & (off_h <= 23) & (off_m <= 59) & local.isNotNull())
    days = F.unix_date(F.to_date(local)).cast("long")
    seconds = (days * 86400 + h.cast("long") * 3600 + mi * 60 + s
               - off_sign * (off_h * 3600 + off_m * 60))
    return F.when(valid, seconds)


def utc_hour(epoch_seconds) -> Column:
    return F.pmod(F.floor(_col(epoch_seconds) / 3600), F.lit(24)).cast("int")


def utc_day(epoch_seconds) -> Column:
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / 86400).cast("int"))


def publish_hour(text) -> Column:
    """Hour 0-23 in UTC of a publish time, null when unreadable."""
    return utc_hour(publish_epoch_seconds(text))


def publish_day(text) -> Column:
    """UTC calendar date of a publish time, null when unreadable."""
    return utc_day(publish_epoch_seconds(text))


def time_period(hour) -> Column:
    """Period label of an hour; a missing hour falls in the evening."""
    h = _col(hour)
    return (F.when(h.between(0, 6), F.lit(EARLY_HOURS))
            .when(h.between(7, 12), F.lit(MORNING))
            .when(h.between(13, 18), F.lit(MIDDAY))
            .otherwise(F.lit(EVENING)))


def timestamp_utc_hour(ts) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session zone."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


def timestamp_utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return utc_day(F.unix_seconds(_col(ts)))
