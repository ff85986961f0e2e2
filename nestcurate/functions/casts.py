"""Lenient casts and wall-time parsing as native column expressions.

All of them stay inside whole-stage codegen and never raise under ANSI mode:
text that does not match the accepted grammar becomes null. None of them
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted grammars, applied after trimming white space.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Local observation time, pattern yyyy-MM-dd h:mm a with AM/PM in any case.
LOCAL_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (not only the space character)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def as_int(c: Column | str) -> Column:
    """Optionally signed whole number within 32-bit range, else null."""
    t = trim_space(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def as_long(c: Column | str) -> Column:
    """Optionally signed whole number within 64-bit range, else null."""
    t = trim_space(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def as_float(c: Column | str) -> Column:
    """Decimal text with optional fraction and exponent, as the nearest 32-bit float."""
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("float"))


def as_double(c: Column | str) -> Column:
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def parse_local_timestamp(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd h:mm a`` wall time as TIMESTAMP_NTZ, null when invalid.

    Four-digit year, two-digit month and day, hour 1-12 (one or two digits),
    two-digit minutes, AM/PM in any case. 12 AM is hour 0 and 12 PM hour 12.
    Built from its parts with ``try_make_timestamp_ntz`` so that neither the
    session time zone nor a daylight-saving gap can shift it.
    """
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, LOCAL_TIME, i).cast("int")

    hour12 = part(4)
    pm = F.upper(F.regexp_extract(s, LOCAL_TIME, 6)) == F.lit("PM")
    hour24 = F.when((hour12 >= 1) & (hour12 <= 12), F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0))
    minute = part(5)
    ok = s.rlike(LOCAL_TIME) & (minute <= 59)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(part(1), part(2), part(3), hour24, minute, F.lit(0)),
    )


def local_date(c: Column | str) -> Column:
    """Calendar date of a TIMESTAMP_NTZ wall time."""
    return F.to_date(_col(c))


def lenient_cast(c: Column | str, type_name: str) -> Column:
    """Cast text to a declared type, giving null for bad text instead of an error."""
    t = type_name.lower()
    if t in ("int", "integer"):
        return as_int(c)
    if t in ("long", "bigint"):
        return as_long(c)
    if t == "float":
        return as_float(c)
    if t == "double":
        return as_double(c)
    if t == "string":
        return _col(c).cast("string")
    if t == "date":
        return F.try_to_date(_col(c).cast("string"), "yyyy-MM-dd")
    if t in ("timestamp", "timestamp_ntz"):
        return parse_local_timestamp(_col(c).cast("string"))
    return _col(c).try_cast(t)
