"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from govlens.functions.text import (
    trim_spaces,
    blank_to_null,
    title_label,
    strip_controls,
)
from govlens.functions.parsing import parse_flag, parse_count
from govlens.functions.keys import logical_table_key, UNKNOWN_SYSTEM, UNKNOWN_DATABASE, UNKNOWN_SCHEMA
from govlens.functions.rounding import half_up_div, half_up_pct, hundredths_of

__all__ = [
    "trim_spaces",
    "blank_to_null",
    "title_label",
    "strip_controls",
    "parse_flag",
    "parse_count",
    "logical_table_key",
    "UNKNOWN_SYSTEM",
    "UNKNOWN_DATABASE",
    "UNKNOWN_SCHEMA",
    "half_up_div",
    "half_up_pct",
    "hundredths_of",
]
