"""Text, time and number helpers expressed as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end, like Python's str.strip().
_EDGE_WS = r"(?U)^\s+|\s+$"

# ISO-8601 date-time: date, 'T' or space, time with 0 to 7 fraction digits,
# optional 'Z' or +hh:mm / -hh:mm offset.
_ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$"
)


def strip_ws(col: Column) -> Column:
    """Remove white space (tabs and Unicode spaces included) at both ends."""
    return F.regexp_replace(col, _EDGE_WS, "")


def lower_trim(col: Column) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(strip_ws(col))


def blank_to_null(col: Column) -> Column:
    """Null for null or empty text, the value otherwise."""
    return F.when(col != F.lit(""), col)


def iso_timestamp(col: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; zoneless text is read as UTC.

    Fractions beyond microseconds are truncated.  Text that does not have
    the ISO shape gives null rather than an error, so one bad value never
    fails a job.  The result does not depend on the session time zone.
    """
    date = F.regexp_extract(col, _ISO_PATTERN, 1)
    time = F.regexp_extract(col, _ISO_PATTERN, 2)
    frac = F.substring(F.regexp_extract(col, _ISO_PATTERN, 3), 1, 7)
    zone = F.regexp_extract(col, _ISO_PATTERN, 4)
    zone = (
        F.when((zone == "") | (F.upper(zone) == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    text = F.concat(date, F.lit("T"), time, frac, zone)
    return F.when(date != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))


def round_half_up(col: Column, scale: int, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` places as DECIMAL(precision, scale).

    Doubles are rounded on their shortest decimal form (2.675 gives 2.68).
    """
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding the timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour of day (0 to 23)."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")
