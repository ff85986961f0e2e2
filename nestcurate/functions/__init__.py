"""Scalar column functions: lenient casts, local-time parsing, keys and URLs."""

from nestcurate.functions.casts import (
    as_double,
    as_float,
    as_int,
    as_long,
    lenient_cast,
    local_date,
    parse_local_timestamp,
    trim_space,
)

__all__ = [
    "as_double",
    "as_float",
    "as_int",
    "as_long",
    "lenient_cast",
    "local_date",
    "parse_local_timestamp",
    "trim_space",
]
