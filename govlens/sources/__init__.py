"""Sources and sinks: table reads, landing folders, workbooks and the table store."""

from govlens.sources.tables import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    INGESTION_LOG_SCHEMA,
    LANDING_SCHEMA,
    read_table,
    read_raw,
    read_ingestion_log,
    read_landing_files,
    read_governance_fields,
)
from govlens.sources.store import TableStore, shared_root

__all__ = [
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "INGESTION_LOG_SCHEMA",
    "LANDING_SCHEMA",
    "read_table",
    "read_raw",
    "read_ingestion_log",
    "read_landing_files",
    "read_governance_fields",
    "TableStore",
    "shared_root",
]
