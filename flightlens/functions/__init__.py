"""Column expressions shared by the operators."""

from flightlens.functions.flags import flag_is_false, flag_is_true, flag_reading, trim_space
from flightlens.functions.dates import in_days, month_start
from flightlens.functions.text import python_float_text

__all__ = [
    "flag_is_false",
    "flag_is_true",
    "flag_reading",
    "trim_space",
    "in_days",
    "month_start",
    "python_float_text",
]
