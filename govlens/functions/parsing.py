"""Lenient parsers for boolean-ish flags and integer counts stored as text.

Both ignore leading and trailing characters up to U+0020 and return NULL for
anything they cannot read; ``audit.cast_failures`` reports those values.
The rules are written out instead of relying on ``CAST``, so they do not
change with the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from govlens.functions.text import strip_controls, _col

# Accepted spellings of a flag, compared case-insensitively after stripping.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")

# An optional sign and ASCII digits; the value must also fit in a bigint.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_flag(c) -> Column:
    """Text to boolean: t/true/y/yes/1 are true, f/false/n/no/0 false, else NULL."""
    s = F.lower(strip_controls(_col(c)))
    return F.when(s.isin(*TRUE_WORDS), F.lit(True)).when(s.isin(*FALSE_WORDS), F.lit(False))


def parse_count(c) -> Column:
    """Text to bigint: optional sign and digits within the bigint range, else NULL.
    ``'12.0'``, ``'1e3'`` and ``'1,204'`` are NULL; ``' 42 '`` is 42."""
    s = strip_controls(_col(c))
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("bigint")).cast("bigint")
