"""Jobs that write the layers: Bronze ingest, Silver refresh, Gold refresh and
the daily refresh that runs them in order.

Each job reads its inputs, replaces its tables in a ``TableStore`` and
returns a small DataFrame describing what it did. Every step is safe to run
again: tables are replaced, and the ingestion log's rows are written per run.
"""

from govlens.plans.bronze import bronze_ingest
from govlens.plans.silver import silver_refresh
from govlens.plans.gold import gold_refresh
from govlens.plans.archive import archive_refresh, history_refresh
from govlens.plans.audit import stored_consistency, stored_row_counts
from govlens.plans.publish import apply_reviews, dashboard_refresh, publish_layers

__all__ = [
    "apply_reviews",
    "archive_refresh",
    "bronze_ingest",
    "dashboard_refresh",
    "gold_refresh",
    "history_refresh",
    "publish_layers",
    "silver_refresh",
    "stored_consistency",
    "stored_row_counts",
]
