"""The governance rule set: which fields are structural, which are scored,
the maturity thresholds and the expected missing rates.

The thresholds are parameters on purpose: whether 90 and 50 still separate
good from bad tables is itself a question the library answers
(``reports.tier_sensitivity``).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, functions as F

# Fields that place a record in the catalog. A gap is reported and leaves scores alone.
TIER1_FIELDS = (
    "column_id",
    "column_name",
    "table_id",
    "table_name",
    "schema_name",
    "database_name",
    "system_name",
)

# Scored ("tier 2") fields: each non-NULL value adds one sixth to a record's score.
TIER2_FIELDS = (
    "column_desc",
    "table_desc",
    "data_steward",
    "security_classification",
    "term_subdomain",
    "certification_level",
)

# Smallest completeness, in percent, of the two upper maturity tiers.
MATURITY_HIGH_MIN = 90
MATURITY_MEDIUM_MIN = 50

# What reports show where no certification is recorded.
DEFAULT_CERTIFICATION = "Uncertified"


@dataclass(frozen=True)
class RuleSet:
    """An immutable governance rule set."""

    tier1_fields: tuple[str, ...] = TIER1_FIELDS
    tier2_fields: tuple[str, ...] = TIER2_FIELDS
    high_min: float = MATURITY_HIGH_MIN
    medium_min: float = MATURITY_MEDIUM_MIN
    default_certification: str = DEFAULT_CERTIFICATION
    expected_missing_pct: dict = field(default_factory=dict)

    def with_thresholds(self, high_min: float, medium_min: float) -> "RuleSet":
        return replace(self, high_min=high_min, medium_min=medium_min)

    @classmethod
    def from_fields_table(cls, fields: DataFrame) -> "RuleSet":
        """Build a rule set from a ``governance_fields`` table
        (field_name, tier, expected_missing_pct).

        The table is configuration of a fixed, small size (one row per catalog
        field), so its rows are read on the driver; field lists shape the
        expressions of every later plan and must be known before planning.
        """
        rows = (
            fields.select("field_name", "tier", "expected_missing_pct")
            .where(F.col("tier").isin(1, 2))
            .orderBy("tier", "field_name")
            .collect()
        )
        by_tier: dict[int, list] = {1: [], 2: []}
        for r in rows:
            by_tier[r["tier"]].append(r)
        # Keep the canonical field order where a field is known to it, so that
        # outputs list fields in the order the catalog defines them.
        def ordered(names, canonical):
            known = [n for n in canonical if n in names]
            return tuple(known + sorted(n for n in names if n not in canonical))

        tier1 = ordered({r["field_name"] for r in by_tier[1]}, TIER1_FIELDS)
        tier2 = ordered({r["field_name"] for r in by_tier[2]}, TIER2_FIELDS)
        expected = {
            r["field_name"]: r["expected_missing_pct"]
            for r in by_tier[2]
        }
        return cls(tier1_fields=tier1, tier2_fields=tier2, expected_missing_pct=expected)


DEFAULT_RULES = RuleSet()
