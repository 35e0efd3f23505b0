"""Reports over the Gold layer: KPIs, worklists, findings and catalog shape.

Most reports are one global aggregate (a single row, combined map-side) or a
``groupBy`` over the already aggregated table summary, which has one row per
logical table. Where a report needs figures from two layers, the second one
is a scalar subquery, not a join. Limits appear only where the report is a
top-n list, and each has a total order so it is repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from govlens.functions import half_up_div, half_up_pct
from govlens.operators.clean import SILVER_COLUMNS_SQL
from govlens.operators.rollups import (
    TABLE_GOVERNANCE_SUMMARY_SQL,
    TABLE_ID_SUMMARY_SQL,
    mean_score_tenths,
    mean_tenths_sql,
    pct_tenths_sql,
)
from govlens.operators.rules import COLUMN_GOVERNANCE_DETAIL_SQL, tier_of
from govlens.sources.tables import RAW_COLUMNS

TIERS = ("High", "Medium", "Low")

# The three violation kinds, each with the record flag / table count that
# marks it, why it matters and what fixes it.
FINDING_KINDS = ("pii_non_compliant", "unowned", "uncertified")
FINDING_COUNT_COLUMNS = {
    "pii_non_compliant": "pii_non_compliant_count",
    "unowned": "unowned_count",
    "uncertified": "uncertified_count",
}
FINDING_WHY = {
    "pii_non_compliant": "It holds personal data but has no security classification, so access to it cannot be controlled or audited.",
    "unowned": "No data steward is assigned, so nobody is accountable for its definition and quality.",
    "uncertified": "It has no certification level, so consumers cannot tell whether it is fit for use.",
}
FINDING_FIX = {
    "pii_non_compliant": "Add a security classification.",
    "unowned": "Assign a data steward.",
    "uncertified": "Set a certification level.",
}

SUMMARY_LIST_COLUMNS = (
    "logical_table_key",
    "table_name",
    "schema_name",
    "database_name",
    "system_name",
    "table_completeness_pct",
    "total_columns",
    "maturity_tier",
)

DEFAULT_PROBABILITIES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
DEFAULT_THRESHOLD_PAIRS = tuple((h, m) for h in (90.0, 85.0, 80.0, 75.0) for m in (50.0, 40.0))
DEFAULT_DRILLDOWN_KEY = "unknown_system.unknown_database.unknown_schema"
DEFAULT_TABLE_NAME = "ledger_postings"


def _check_kinds(kinds) -> tuple:
    kinds = tuple(dict.fromkeys(FINDING_KINDS if kinds is None else kinds))
    unknown = [k for k in kinds if k not in FINDING_KINDS]
    if not kinds or unknown:
        raise ValueError(f"finding kinds must be a non-empty subset of {FINDING_KINDS}, got {kinds}")
    return kinds


def _lookup(mapping: dict, key: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[key]


# ----------------------------------------------------------------- summary


def compliance_risk(summary: DataFrame) -> DataFrame:
    """Logical tables with any violation: unclassified personal data, unowned
    or uncertified columns."""
    return summary.where(
        (F.col("pii_non_compliant_count") > 0) | (F.col("unowned_count") > 0) | (F.col("uncertified_count") > 0)
    ).select(
        "logical_table_key",
        "table_name",
        "schema_name",
        "database_name",
        "system_name",
        "table_completeness_pct",
        "pii_non_compliant_count",
        "unowned_count",
        "uncertified_count",
        "maturity_tier",
    )


def unknown_database_report(summary: DataFrame) -> DataFrame:
    """Logical tables and their column records with no database recorded.
    '' and a literal 'unknown_database' are recorded names and do not count."""
    missing = F.col("database_name").isNull()
    return summary.agg(
        F.count_if(missing).alias("tables"),
        F.coalesce(F.sum(F.when(missing, F.col("total_columns"))), F.lit(0)).cast("bigint").alias("columns"),
    )


def table_findings(summary: DataFrame, kinds=None) -> DataFrame:
    """One finding per logical table and violation kind with affected columns."""
    kinds = _check_kinds(kinds)
    found = F.filter(
        F.array(
            *[
                F.struct(F.lit(k).alias("finding"), F.col(FINDING_COUNT_COLUMNS[k]).alias("affected_columns"))
                for k in kinds
            ]
        ),
        lambda s: s["affected_columns"] > 0,
    )
    exploded = summary.select(
        "logical_table_key", "table_name", "schema_name", "database_name", "system_name",
        F.explode(found).alias("_f"),
    ).select("*", "_f.finding", "_f.affected_columns").drop("_f")
    kind = F.col("finding")
    what = F.concat(
        F.lit("Table "),
        F.col("logical_table_key"),
        F.lit(": "),
        F.col("affected_columns").cast("string"),
        F.when(F.col("affected_columns") == 1, F.lit(" column is ")).otherwise(F.lit(" columns are ")),
        F.regexp_replace(kind, "_", " "),
        F.lit("."),
    )
    return exploded.select(
        "logical_table_key",
        "table_name",
        "schema_name",
        "database_name",
        "system_name",
        "finding",
        F.col("affected_columns").cast("bigint").alias("affected_columns"),
        what.alias("what"),
        _lookup(FINDING_WHY, kind).alias("why"),
        _lookup(FINDING_FIX, kind).alias("fix"),
    )


def tier_sensitivity(summary: DataFrame, pairs=DEFAULT_THRESHOLD_PAIRS) -> DataFrame:
    """Tier counts under candidate (high_min, medium_min) thresholds, zero
    counts included. One pass over the summary computes every pair."""
    pairs = [(float(h), float(m)) for h, m in pairs]
    if not pairs:
        raise ValueError("tier_sensitivity needs at least one threshold pair")
    score = F.col("table_completeness_pct")
    counts = []
    for i, (h, m) in enumerate(pairs):
        tier = tier_of(score, h, m)
        for t in TIERS:
            counts.append(F.count_if(tier == F.lit(t)).alias(f"c{i}_{t}"))
    agg = summary.agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(h).alias("high_min"),
                F.lit(m).alias("medium_min"),
                F.lit(t).alias("maturity_tier"),
                F.col(f"c{i}_{t}").alias("table_count"),
            )
            for i, (h, m) in enumerate(pairs)
            for t in TIERS
        ]
    )
    return agg.select(F.inline(rows))


def completeness_quantiles(summary: DataFrame, probabilities=DEFAULT_PROBABILITIES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of table scores from a mergeable sketch: each
    returned value is an actual score whose rank is within n / accuracy of
    the exact rank. No rows for an empty summary."""
    probs = [float(p) for p in probabilities]
    if not probs or any(not 0.0 <= p <= 1.0 for p in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    agg = summary.agg(
        F.percentile_approx("table_completeness_pct", probs, accuracy).alias("_q"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0)
    return agg.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in probs]).alias("probability"),
                F.col("_q").alias("completeness_pct"),
            )
        )
    ).select(F.col("probability").cast("double"), F.col("completeness_pct").cast("double"))


def grain_comparison(table_id_summary: DataFrame, summary: DataFrame) -> DataFrame:
    """Tables, columns, mean score and tier shares at the legacy table_id grain
    and at the logical grain."""

    def one(df: DataFrame, grain: str) -> DataFrame:
        n = F.count(F.lit(1))
        return df.agg(
            F.lit(grain).alias("grain"),
            n.alias("tables"),
            F.coalesce(F.sum("total_columns"), F.lit(0)).cast("bigint").alias("columns"),
            mean_score_tenths().alias("avg_completeness_pct"),
            *[half_up_pct(F.count_if(F.col("maturity_tier") == t), n, 1).alias(f"{t.lower()}_pct") for t in TIERS],
        )

    return one(table_id_summary, "table_id").unionByName(one(summary, "logical"))


def tables_by_name(summary: DataFrame, name: str = DEFAULT_TABLE_NAME) -> DataFrame:
    """Every logical table carrying exactly this table name (case, accents and
    spaces matter); never picks one."""
    return summary.where(F.col("table_name") == F.lit(name)).select(*SUMMARY_LIST_COLUMNS)


def table_name_rollup(summary: DataFrame) -> DataFrame:
    """Logical tables aggregated by table name (NULL names form one row)."""
    return summary.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("total_columns").cast("bigint").alias("total_columns"),
        mean_score_tenths().alias("avg_completeness_pct"),
        F.count_if(F.col("maturity_tier") == "Low").alias("low_tables"),
    )


def completeness_by_table(summary: DataFrame, n: int | None = 50) -> DataFrame:
    """Worst-first worklist: the n lowest-scoring logical tables (all of them if
    n is None), ties broken by key and name path (NULL first)."""
    worst_first = (
        summary.select(*SUMMARY_LIST_COLUMNS)
        .orderBy(
            F.col("table_completeness_pct").asc(),
            *[F.col(c).asc_nulls_first() for c in ("logical_table_key", "table_name", "schema_name", "database_name", "system_name")],
        )
    )
    return worst_first if n is None else worst_first.limit(int(n))


def low_maturity_count(summary: DataFrame) -> DataFrame:
    return summary.agg(F.count_if(F.col("maturity_tier") == "Low").alias("low_maturity_count"))


def avg_completeness(summary: DataFrame) -> DataFrame:
    """Unweighted mean of table scores, 1 place; NULL with no tables."""
    return summary.agg(mean_score_tenths().alias("avg_completeness_pct"))


def maturity_distribution(summary: DataFrame) -> DataFrame:
    return summary.groupBy("maturity_tier").agg(F.count(F.lit(1)).alias("table_count"))


def maturity_share(summary: DataFrame) -> DataFrame:
    """Tables and percent of tables per tier. The percent divides by the total
    over the (at most three) tier rows."""
    dist = maturity_distribution(summary)
    total = F.sum("table_count").over(Window.partitionBy())
    return dist.select("maturity_tier", "table_count", half_up_pct(F.col("table_count"), total, 1).alias("pct"))


def widest_table(summary: DataFrame) -> DataFrame:
    """The logical table with the most column records; ties to the smallest key."""
    return (
        summary.select("logical_table_key", "total_columns")
        .orderBy(F.desc("total_columns"), F.asc("logical_table_key"))
        .limit(1)
    )


def full_ownership(summary: DataFrame) -> DataFrame:
    """Logical tables with a steward on every column, the others, and the share."""
    n = F.count(F.lit(1))
    owned = F.count_if(F.col("unowned_count") == 0)
    return summary.agg(
        owned.alias("fully_owned_tables"),
        (n - owned).alias("other_tables"),
        half_up_pct(owned, n, 1).alias("pct_fully_owned"),
    )


def catalog_shape(summary: DataFrame) -> DataFrame:
    """Tables, columns, distinct table names and min / mean / max width."""
    tables = F.count(F.lit(1))
    columns = F.sum("total_columns").cast("bigint")
    return summary.agg(
        tables.alias("tables"),
        columns.alias("columns"),
        F.count_distinct("table_name").alias("distinct_table_names"),
        F.min("total_columns").cast("bigint").alias("min_width"),
        (half_up_div(columns * F.lit(10), tables).cast("double") / F.lit(10.0)).alias("mean_width"),
        F.max("total_columns").cast("bigint").alias("max_width"),
    )


def exec_summary(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """The KPI row: tables, columns, completeness, certified and owned shares
    and unlabelled personal-data columns."""
    n = F.count(F.lit(1))
    # Both table-level figures come from one subquery over the summary.
    tables = summary.agg(F.struct(F.count(F.lit(1)).alias("t"), mean_score_tenths().alias("c"))).scalar()
    return detail.agg(
        tables["t"].alias("total_tables"),
        n.alias("total_columns"),
        tables["c"].alias("completeness_pct"),
        half_up_pct(F.count_if(~F.col("uncertified")), n, 1).alias("certified_pct"),
        half_up_pct(F.count_if(~F.col("unowned")), n, 1).alias("owned_pct"),
        F.count_if(F.col("pii_non_compliant")).alias("unlabeled_pii"),
    )


# ------------------------------------------------------------------ detail


def column_findings(detail: DataFrame, kinds=None) -> DataFrame:
    """One finding per column record and violation kind whose flag is set,
    with what is affected, why it matters and how to fix it."""
    kinds = _check_kinds(kinds)
    found = F.filter(
        F.array(*[F.when(F.col(k), F.lit(k)) for k in kinds]),
        lambda k: k.isNotNull(),
    )
    exploded = detail.select(
        "logical_table_key", "table_id", "column_id", "column_name", F.explode(found).alias("finding")
    )
    what = F.concat(
        F.lit("Column "),
        F.coalesce(F.col("column_name"), F.lit("(unnamed)")),
        F.lit(" (id "),
        F.col("column_id"),
        F.lit(", table id "),
        F.col("table_id"),
        F.lit(") of table "),
        F.col("logical_table_key"),
        F.lit("."),
    )
    kind = F.col("finding")
    return exploded.select(
        "logical_table_key",
        "table_id",
        "column_id",
        "column_name",
        "finding",
        what.alias("what"),
        _lookup(FINDING_WHY, kind).alias("why"),
        _lookup(FINDING_FIX, kind).alias("fix"),
    )


def column_drilldown(detail: DataFrame, key: str = DEFAULT_DRILLDOWN_KEY) -> DataFrame:
    """All detail rows of one logical table key (compared exactly)."""
    return detail.where(F.col("logical_table_key") == F.lit(key))


def pii_non_compliant_count(detail: DataFrame) -> DataFrame:
    return detail.agg(F.count_if(F.col("pii_non_compliant")).alias("pii_non_compliant_count"))


def pct_owned(detail: DataFrame) -> DataFrame:
    """Percent of column records with a steward, 2 places (the official Owned figure)."""
    return detail.agg(half_up_pct(F.count_if(~F.col("unowned")), F.count(F.lit(1)), 2).alias("pct_owned"))


def pct_certified(detail: DataFrame) -> DataFrame:
    """Percent of column records with a certification level, 2 places."""
    return detail.agg(
        half_up_pct(F.count_if(~F.col("uncertified")), F.count(F.lit(1)), 2).alias("pct_certified")
    )


def duplicate_column_names(detail: DataFrame) -> DataFrame:
    """Column names held by more than one record of a logical table."""
    return (
        detail.where(F.col("column_name").isNotNull())
        .groupBy("logical_table_key", "column_name")
        .agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") > 1)
    )


def steward_workload(detail: DataFrame) -> DataFrame:
    """Per data steward: the column records and logical tables they own and
    the open violations among those records (unclassified personal data and
    missing certification), for assigning fixes. Records without a steward
    are the ``unowned`` finding and are left out."""
    owned = detail.where(F.col("data_steward").isNotNull())
    return owned.groupBy("data_steward").agg(
        F.count(F.lit(1)).alias("columns"),
        F.count_distinct("logical_table_key").alias("logical_tables"),
        F.count_if(F.col("pii_non_compliant")).alias("pii_non_compliant"),
        F.count_if(F.col("uncertified")).alias("uncertified"),
        (half_up_div(
            F.sum(F.round(F.col("row_completeness_pct") * F.lit(6) / F.lit(100)).cast("bigint")) * F.lit(10000),
            F.count(F.lit(1)) * F.lit(6),
        ).cast("double") / F.lit(100.0)).alias("mean_completeness_pct"),
    )


def classification_consistency(detail: DataFrame) -> DataFrame:
    """Column names whose records within one schema (system, database and
    schema name, NULLs grouping together) carry more than one security
    classification: how many labels, the smallest and largest of them, and
    how many records lack one. Names compare exactly; records without a name
    are left out. Every measure is a fixed-size aggregate, so a name shared by
    very many records never gathers them in one place."""
    named = detail.where(F.col("column_name").isNotNull())
    groups = named.groupBy("system_name", "database_name", "schema_name", "column_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("security_classification").alias("classifications"),
        F.min("security_classification").alias("first_label"),
        F.max("security_classification").alias("last_label"),
        F.count_if(F.col("security_classification").isNull()).alias("unclassified"),
    )
    return groups.where(F.col("classifications") > 1)


# ------------------------------------------------------------------ silver


def approx_catalog_shape(silver: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimates of distinct keys, ids, table names and stewards.
    One mergeable sketch per measure, so the cost does not grow with the
    number of distinct values. The default relative standard error of 2%
    keeps each estimate within 10% of the exact count with near certainty."""
    return silver.agg(
        *[
            F.approx_count_distinct(c, rsd).cast("double").alias(a)
            for c, a in (
                ("logical_table_key", "approx_logical_tables"),
                ("column_id", "approx_column_ids"),
                ("table_name", "approx_table_names"),
                ("data_steward", "approx_stewards"),
            )
        ]
    )


def key_cardinality(silver: DataFrame) -> DataFrame:
    """Does table_id identify a table (many columns per id) or a single column?"""
    per_id = silver.groupBy("table_id").agg(F.count_distinct("column_id").alias("_cols"))
    return per_id.agg(
        F.count(F.lit(1)).alias("ids"),
        F.max("_cols").cast("bigint").alias("max_columns_per_id"),
        F.count_if(F.col("_cols") > 1).alias("ids_with_many"),
        (F.max("_cols") == 1).alias("is_one_to_one"),
    )


def shared_column_ids(silver: DataFrame) -> DataFrame:
    """Column ids registered more than once within one logical table."""
    return (
        silver.groupBy("logical_table_key", "column_id")
        .agg(F.count_distinct("table_id").alias("table_ids"), F.count(F.lit(1)).alias("records"))
        .where(F.col("records") > 1)
    )


def logical_key_collisions(silver: DataFrame) -> DataFrame:
    """Logical table keys produced by more than one name path."""
    paths = silver.groupBy("logical_table_key", "system_name", "database_name", "schema_name", "table_name").agg(
        F.count(F.lit(1)).alias("_records")
    )
    return (
        paths.groupBy("logical_table_key")
        .agg(F.count(F.lit(1)).alias("name_paths"), F.sum("_records").cast("bigint").alias("records"))
        .where(F.col("name_paths") > 1)
    )


# --------------------------------------------------------------------- raw


def preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first n raw rows in a total order of all 26 values (NULLs last)."""
    return raw.orderBy(*[F.col(c).asc_nulls_last() for c in raw.columns]).limit(int(n))


# DuckDB reference SQL over views named after the tables.

_S = f"({TABLE_GOVERNANCE_SUMMARY_SQL}) summary"
_D = f"({COLUMN_GOVERNANCE_DETAIL_SQL}) detail"
_V = f"({SILVER_COLUMNS_SQL}) silver"

COMPLIANCE_RISK_SQL = f"""
SELECT logical_table_key, table_name, schema_name, database_name, system_name, table_completeness_pct,
       pii_non_compliant_count, unowned_count, uncertified_count, maturity_tier
FROM {_S}
WHERE pii_non_compliant_count > 0 OR unowned_count > 0 OR uncertified_count > 0
"""

UNKNOWN_DATABASE_REPORT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE database_name IS NULL) AS BIGINT) AS tables,
       CAST(coalesce(sum(total_columns) FILTER (WHERE database_name IS NULL), 0) AS BIGINT) AS columns
FROM {_S}
"""

LOW_MATURITY_COUNT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE maturity_tier = 'Low') AS BIGINT) AS low_maturity_count FROM {_S}
"""

AVG_COMPLETENESS_SQL = f"SELECT {mean_tenths_sql()} AS avg_completeness_pct FROM {_S}"

MATURITY_DISTRIBUTION_SQL = f"""
SELECT maturity_tier, CAST(count(*) AS BIGINT) AS table_count FROM {_S} GROUP BY maturity_tier
"""

MATURITY_SHARE_SQL = f"""
SELECT maturity_tier, CAST(count(*) AS BIGINT) AS table_count,
       {pct_tenths_sql("count(*)", "sum(count(*)) OVER ()")} AS pct
FROM {_S} GROUP BY maturity_tier
"""

WIDEST_TABLE_SQL = f"""
SELECT logical_table_key, total_columns FROM {_S}
ORDER BY total_columns DESC, logical_table_key ASC LIMIT 1
"""

FULL_OWNERSHIP_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE unowned_count = 0) AS BIGINT) AS fully_owned_tables,
       CAST(count(*) FILTER (WHERE unowned_count <> 0) AS BIGINT) AS other_tables,
       CASE WHEN count(*) > 0 THEN {pct_tenths_sql("count(*) FILTER (WHERE unowned_count = 0)", "count(*)")} END
           AS pct_fully_owned
FROM {_S}
"""

CATALOG_SHAPE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS tables, CAST(sum(total_columns) AS BIGINT) AS columns,
       CAST(count(DISTINCT table_name) AS BIGINT) AS distinct_table_names,
       CAST(min(total_columns) AS BIGINT) AS min_width,
       CASE WHEN count(*) > 0 THEN CAST((20 * sum(total_columns) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 END
           AS mean_width,
       CAST(max(total_columns) AS BIGINT) AS max_width
FROM {_S}
"""

TABLES_BY_NAME_SQL = f"""
SELECT logical_table_key, table_name, schema_name, database_name, system_name, table_completeness_pct,
       total_columns, maturity_tier
FROM {_S} WHERE table_name = 'ledger_postings'
"""

TABLE_NAME_ROLLUP_SQL = f"""
SELECT table_name, CAST(count(*) AS BIGINT) AS tables, CAST(sum(total_columns) AS BIGINT) AS total_columns,
       {mean_tenths_sql()} AS avg_completeness_pct,
       CAST(count(*) FILTER (WHERE maturity_tier = 'Low') AS BIGINT) AS low_tables
FROM {_S} GROUP BY table_name
"""

COMPLETENESS_BY_TABLE_SQL = f"""
SELECT logical_table_key, table_name, schema_name, database_name, system_name, table_completeness_pct,
       total_columns, maturity_tier
FROM {_S}
ORDER BY table_completeness_pct ASC, logical_table_key ASC NULLS FIRST, table_name ASC NULLS FIRST,
         schema_name ASC NULLS FIRST, database_name ASC NULLS FIRST, system_name ASC NULLS FIRST
LIMIT 50
"""

GRAIN_COMPARISON_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{grain}' AS grain, CAST(count(*) AS BIGINT) AS tables, CAST(coalesce(sum(total_columns), 0) AS BIGINT) AS columns,
       {mean_tenths_sql()} AS avg_completeness_pct,
       CASE WHEN count(*) > 0 THEN {pct_tenths_sql("count(*) FILTER (WHERE maturity_tier = 'High')", "count(*)")} END AS high_pct,
       CASE WHEN count(*) > 0 THEN {pct_tenths_sql("count(*) FILTER (WHERE maturity_tier = 'Medium')", "count(*)")} END AS medium_pct,
       CASE WHEN count(*) > 0 THEN {pct_tenths_sql("count(*) FILTER (WHERE maturity_tier = 'Low')", "count(*)")} END AS low_pct
FROM ({sql}) s
"""
    for grain, sql in (("table_id", TABLE_ID_SUMMARY_SQL), ("logical", TABLE_GOVERNANCE_SUMMARY_SQL))
)

def _tier_count_sql(h: float, m: float, tier: str) -> str:
    cond = {
        "High": f"table_completeness_pct >= {h}",
        "Medium": f"table_completeness_pct >= {m} AND table_completeness_pct < {h}",
        "Low": f"table_completeness_pct < {m}",
    }[tier]
    return (
        f"SELECT CAST({h} AS DOUBLE) AS high_min, CAST({m} AS DOUBLE) AS medium_min, '{tier}' AS maturity_tier, "
        f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS table_count FROM {_S}"
    )


TIER_SENSITIVITY_SQL = "\nUNION ALL\n".join(
    _tier_count_sql(h, m, t) for h, m in DEFAULT_THRESHOLD_PAIRS for t in TIERS
)

EXEC_SUMMARY_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM {_S}) AS total_tables,
       CAST(count(*) AS BIGINT) AS total_columns,
       (SELECT {mean_tenths_sql()} FROM {_S}) AS completeness_pct,
       CASE WHEN count(*) > 0 THEN {pct_tenths_sql("count(*) FILTER (WHERE NOT uncertified)", "count(*)")} END AS certified_pct,
       CASE WHEN count(*) > 0 THEN {pct_tenths_sql("count(*) FILTER (WHERE NOT unowned)", "count(*)")} END AS owned_pct,
       CAST(count(*) FILTER (WHERE pii_non_compliant) AS BIGINT) AS unlabeled_pii
FROM {_D}
"""

COLUMN_DRILLDOWN_SQL = f"""
SELECT * FROM {_D} WHERE logical_table_key = 'unknown_system.unknown_database.unknown_schema'
"""

PII_NON_COMPLIANT_COUNT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE pii_non_compliant) AS BIGINT) AS pii_non_compliant_count FROM {_D}
"""


def _pct_hundredths_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 100 END"


PCT_OWNED_SQL = f"""
SELECT {_pct_hundredths_sql("count(*) FILTER (WHERE NOT unowned)", "count(*)")} AS pct_owned FROM {_D}
"""

PCT_CERTIFIED_SQL = f"""
SELECT {_pct_hundredths_sql("count(*) FILTER (WHERE NOT uncertified)", "count(*)")} AS pct_certified FROM {_D}
"""

DUPLICATE_COLUMN_NAMES_SQL = f"""
SELECT logical_table_key, column_name, CAST(count(*) AS BIGINT) AS records
FROM {_D} WHERE column_name IS NOT NULL
GROUP BY logical_table_key, column_name HAVING count(*) > 1
"""

STEWARD_WORKLOAD_SQL = f"""
SELECT data_steward, CAST(count(*) AS BIGINT) AS columns,
       CAST(count(DISTINCT logical_table_key) AS BIGINT) AS logical_tables,
       CAST(count(*) FILTER (WHERE pii_non_compliant) AS BIGINT) AS pii_non_compliant,
       CAST(count(*) FILTER (WHERE uncertified) AS BIGINT) AS uncertified,
       CAST((20000 * sum(CAST(round(row_completeness_pct * 6 / 100) AS BIGINT)) + 6 * count(*)) // (12 * count(*)) AS DOUBLE) / 100
           AS mean_completeness_pct
FROM {_D} WHERE data_steward IS NOT NULL GROUP BY data_steward
"""

CLASSIFICATION_CONSISTENCY_SQL = f"""
SELECT system_name, database_name, schema_name, column_name, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT security_classification) AS BIGINT) AS classifications,
       min(security_classification) AS first_label, max(security_classification) AS last_label,
       CAST(count(*) FILTER (WHERE security_classification IS NULL) AS BIGINT) AS unclassified
FROM {_D} WHERE column_name IS NOT NULL
GROUP BY system_name, database_name, schema_name, column_name
HAVING count(DISTINCT security_classification) > 1
"""

KEY_CARDINALITY_SQL = f"""
WITH per_id AS (SELECT table_id, count(DISTINCT column_id) AS cols FROM {_V} GROUP BY table_id)
SELECT CAST(count(*) AS BIGINT) AS ids, CAST(max(cols) AS BIGINT) AS max_columns_per_id,
       CAST(count(*) FILTER (WHERE cols > 1) AS BIGINT) AS ids_with_many, max(cols) = 1 AS is_one_to_one
FROM per_id
"""

SHARED_COLUMN_IDS_SQL = f"""
SELECT logical_table_key, column_id, CAST(count(DISTINCT table_id) AS BIGINT) AS table_ids,
       CAST(count(*) AS BIGINT) AS records
FROM {_V} GROUP BY logical_table_key, column_id HAVING count(*) > 1
"""

LOGICAL_KEY_COLLISIONS_SQL = f"""
WITH paths AS (SELECT logical_table_key, system_name, database_name, schema_name, table_name, count(*) AS n
               FROM {_V} GROUP BY ALL)
SELECT logical_table_key, CAST(count(*) AS BIGINT) AS name_paths, CAST(sum(n) AS BIGINT) AS records
FROM paths GROUP BY logical_table_key HAVING count(*) > 1
"""

PREVIEW_SQL = f"""
SELECT * FROM raw_metadata ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in RAW_COLUMNS)} LIMIT 10
"""
