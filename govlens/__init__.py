"""govlens: metadata governance analytics on Spark.

The library turns a column-level metadata catalog (one record per registered
column of some source system) into governance facts:

* Bronze: landing spreadsheets are decoded into raw catalog records and an
  append-only ingestion log (``govlens.sources``, ``govlens.plans.bronze``).
* Silver: raw records are deduplicated, cleaned and keyed by their logical
  table, and profiled per logical table (``govlens.operators.clean``,
  ``govlens.operators.profile``).
* Gold: every record is scored for documentation completeness and flagged
  for unclassified personal data, missing stewards and missing
  certification, then rolled up per logical table and per schema
  (``govlens.operators.rules``, ``govlens.operators.rollups``).
* Reports, KPIs and audits read the Gold layer (``govlens.operators.reports``,
  ``govlens.operators.audit``, ``govlens.operators.ingest_log``).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down the whole
chain. Python runs on executors only where Spark has no reader: decoding
``.xlsx`` workbooks.
"""

from govlens.policy import RuleSet, DEFAULT_RULES

__all__ = ["RuleSet", "DEFAULT_RULES"]
