"""The logical table key: a table's name path ``system.database.schema.table``.

Source ``table_id`` values identify single column registrations rather than
tables, so tables are grouped by their name path instead.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from govlens.functions.text import _col

# Placeholders for missing hierarchy levels in the key.
UNKNOWN_SYSTEM = "unknown_system"
UNKNOWN_DATABASE = "unknown_database"
UNKNOWN_SCHEMA = "unknown_schema"


def logical_table_key(system_name, database_name, schema_name, table_name) -> Column:
    """Join the space-trimmed names with dots. A NULL system, database or schema
    becomes its placeholder; a NULL table name is left out of the key. Dots
    inside names are not escaped, so different paths can share a key
    (``reports.logical_key_collisions`` lists them)."""
    return F.concat_ws(
        ".",
        F.coalesce(F.trim(_col(system_name)), F.lit(UNKNOWN_SYSTEM)),
        F.coalesce(F.trim(_col(database_name)), F.lit(UNKNOWN_DATABASE)),
        F.coalesce(F.trim(_col(schema_name)), F.lit(UNKNOWN_SCHEMA)),
        F.trim(_col(table_name)),
    )
