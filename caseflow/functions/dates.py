"""Date and time expressions that do not depend on the session time zone.

Instants (``timestamp``) are converted to wall-clock ``timestamp_ntz`` values in an
explicit zone through ``from_utc_timestamp``, whose result does not depend on
``spark.sql.session.timeZone``; formatting then works on the wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZONE = "America/New_York"
DAY = 86_400_000_000  # microseconds


def ntz_from_micros(micros: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` from microseconds since 1970-01-01 00:00 (wall clock)."""
    days = F.floor(micros / F.lit(DAY)).cast("int")
    rest = micros - days.cast("long") * F.lit(DAY)
    secs = (rest.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.date_from_unix_date(days).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def local_wallclock(ts: Column, zone: str = ZONE) -> Column:
    """The wall-clock time of an instant in ``zone`` as ``timestamp_ntz``."""
    return ntz_from_micros(F.unix_micros(F.from_utc_timestamp(ts, zone)))


def short_time(wallclock: Column) -> Column:
    """A wall-clock time as in ``4/5/21 at 3:07 PM``."""
    hour = F.hour(wallclock)
    return F.when(wallclock.isNotNull(), F.format_string(
        "%d/%d/%02d at %d:%02d %s",
        F.month(wallclock), F.dayofmonth(wallclock), F.year(wallclock) % 100,
        (hour + 11) % 12 + 1, F.minute(wallclock), F.when(hour < 12, "AM").otherwise("PM"),
    ))


def utc_wallclock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant as ``timestamp_ntz``."""
    return ntz_from_micros(F.unix_micros(ts))


def business_date(ts: Column, shift_minutes: int = 300, zone: str = ZONE) -> Column:
    """Local date after adding ``shift_minutes``: with 300 the day rolls over at 19:00 local."""
    local = local_wallclock(ts, zone)
    return F.to_date(local + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(shift_minutes)))


def local_date(ts: Column, zone: str = ZONE) -> Column:
    return F.to_date(local_wallclock(ts, zone))


def iso_utc_millis(ntz_utc: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of a UTC wall-clock value."""
    return F.date_format(ntz_utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def parse_slot(label: Column) -> Column:
    """Start of a slot label like 'Tue 3/23/21 3:00 PM': the weekday is dropped, then
    'M/d/yy h:mm a' is parsed; NULL when it does not parse."""
    body = F.regexp_replace(F.trim(label), r"^\S+\s+", "")
    ok = body.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\s+[0-9]{1,2}:[0-9]{2}\s*[AaPp][Mm]$")
    norm = F.regexp_replace(body, r"\s+", " ")
    return F.when(ok, F.try_to_timestamp(norm, F.lit("M/d/yy h:mm a")).cast("timestamp_ntz"))


def slot_time_text(label: Column) -> Column:
    """The time text of a slot label ('3:00 PM' of 'Tue 3/23/21 3:00 PM')."""
    return F.nullif(F.regexp_extract(label, r"([0-9]{1,2}:[0-9]{2}\s*[AaPp][Mm])\s*$", 1), F.lit(""))


def filename_date(name: Column, prefix_len: int) -> Column:
    """Month-day-year between a fixed-length prefix and the first dot, padded or not."""
    body = F.substring_index(F.substring(name, prefix_len + 1, 1 << 20), ".", 1)
    ok = body.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$")
    return F.when(ok, F.try_to_date(body, "M-d-yyyy"))


def month_abbrev(text: Column) -> Column:
    """Three-letter English month of the date in the first ten characters, NULL if it does not parse."""
    head = F.substring(text, 1, 10)
    d = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    return F.date_format(d, "MMM")
