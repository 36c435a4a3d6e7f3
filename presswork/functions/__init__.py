"""Column expressions shared by the jobs; all are compositions of Spark built-ins."""

from presswork.functions.numeric import nan_to_null
from presswork.functions.text import (
    clean_parameter_name,
    composite_key,
    first_matching_label,
    normalize_serial,
    prefix,
    strip_whitespace,
)
from presswork.functions.time import delay_hours, month_period, parse_timestamp_ntz

__all__ = [
    "clean_parameter_name",
    "composite_key",
    "delay_hours",
    "first_matching_label",
    "month_period",
    "nan_to_null",
    "normalize_serial",
    "parse_timestamp_ntz",
    "prefix",
    "strip_whitespace",
]
