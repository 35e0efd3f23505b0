"""Operators: ``DataFrame -> DataFrame`` steps of the governance refresh.

* ``clean``: deduplication, cleaning and quarantine (Bronze to Silver).
* ``rules``: per-record completeness score and violation flags.
* ``profile``: per-logical-table Silver profile and the standard width.
* ``rollups``: table, legacy table_id and schema summaries.
* ``reports``: KPIs, worklists, findings and catalog-shape questions.
* ``audit``: validation and reconciliation reports.
* ``ingest_log``: questions about the ingestion audit log.
"""
