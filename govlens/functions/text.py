"""Text cleaning expressions.

Catalog exports pad values with spaces; tabs and no-break spaces are rare and
are real content, so trimming removes only U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Leading or trailing characters up to U+0020 (spaces, tabs, other controls),
# which the flag and count parsers ignore. A no-break space is not among them.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Trim U+0020 at both ends; '' stays ''. Spark's ``trim`` removes only spaces."""
    return F.trim(_col(c))


def blank_to_null(c) -> Column:
    """Trim spaces; a value that is then empty becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def title_label(c) -> Column:
    """Trim, lower-case and upper-case the first letter of each space-separated word;
    empty becomes NULL. ``' highly CONFIDENTIAL '`` gives ``'Highly Confidential'``."""
    return F.nullif(F.initcap(F.trim(_col(c))), F.lit(""))


def strip_controls(c) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, controls)."""
    return F.regexp_replace(_col(c), _EDGE_CONTROLS, "")
