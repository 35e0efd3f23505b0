"""Validation and reconciliation reports of a refresh.

They explain where records go and what cleaning changes: values the parsers
cannot read, how label spellings collapse, missing structural fields, drift
of missing rates against their baselines, row counts per layer and totals
that must agree across grains. None of them changes or removes a record.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from govlens.functions import half_up_div, half_up_pct, parse_count, parse_flag, title_label
from govlens.operators.clean import (
    COUNT_FIELDS,
    DEDUPE_RECORDS_SQL,
    FLAG_FIELDS,
    LABEL_FIELDS,
    REJECTED_RECORDS_SQL,
    SILVER_COLUMNS_SQL,
    _sql_clean,
    dedupe_records,
)
from govlens.operators.ingest_log import LATEST_INGESTION_SQL, latest_ingestion
from govlens.operators.rollups import (
    DATABASE_GOVERNANCE_SUMMARY_SQL,
    TABLE_GOVERNANCE_SUMMARY_SQL,
)
from govlens.operators.profile import TABLE_PROFILE_SQL
from govlens.operators.rules import COLUMN_GOVERNANCE_DETAIL_SQL
from govlens.policy import DEFAULT_RULES, RuleSet


def _unpivot_rows(one_row: DataFrame, structs) -> DataFrame:
    """Turn a one-row aggregate into rows, one struct per output row."""
    return one_row.select(F.inline(F.array(*structs)))


def cast_failures(raw: DataFrame) -> DataFrame:
    """Raw flag and count values that cleaning cannot parse and turns into
    NULL, with how many raw rows hold each (exact, untrimmed values)."""
    cells = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"), parse_flag(f).isNull().alias("failed"))
            for f in FLAG_FIELDS
        ],
        *[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"), parse_count(f).isNull().alias("failed"))
            for f in COUNT_FIELDS
        ],
    )
    return (
        raw.select(F.inline(cells))
        .where(F.col("raw_value").isNotNull() & F.col("failed"))
        .groupBy("field", "raw_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def label_values(raw: DataFrame) -> DataFrame:
    """Cleaned security and certification labels with their record counts and
    the number of raw spellings (NULL included) that collapse into each."""
    kept = dedupe_records(raw)
    cells = F.array(
        *[
            F.struct(F.lit(f).alias("field"), title_label(f).alias("value"), F.col(f).alias("raw"))
            for f in LABEL_FIELDS
        ]
    )
    return (
        kept.select(F.inline(cells))
        .groupBy("field", "value")
        .agg(
            F.count(F.lit(1)).alias("records"),
            (F.count_distinct("raw") + F.max(F.col("raw").isNull().cast("int"))).cast("bigint").alias("raw_variants"),
        )
    )


def tier1_integrity(silver: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Missing structural fields (NULL or '') in cleaned records; reported,
    never scored or removed."""
    n = F.count(F.lit(1))
    fields = rules.tier1_fields
    agg = silver.agg(
        n.alias("_n"),
        *[F.count_if(F.col(f).isNull() | (F.col(f) == F.lit(""))).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    return _unpivot_rows(
        agg,
        [
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"m{i}").alias("missing"),
                half_up_pct(F.col(f"m{i}"), F.col("_n"), 2).alias("missing_pct"),
            )
            for i, f in enumerate(fields)
        ],
    )


def missing_rate_regression(silver: DataFrame, rules: RuleSet = DEFAULT_RULES, tolerance: float = 1.0) -> DataFrame:
    """Observed missing percent of each scored field against its baseline.
    ``within`` is decided in exact decimal arithmetic."""
    tol = F.lit(Decimal(str(tolerance)))
    fields = rules.tier2_fields
    agg = silver.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(f).isNull()).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    structs = []
    for i, f in enumerate(fields):
        hundredths = half_up_div(F.col(f"m{i}") * F.lit(10000), F.col("_n"))
        observed = hundredths.cast("decimal(20,0)") / F.lit(Decimal(100))
        base = rules.expected_missing_pct.get(f)
        expected = F.lit(Decimal(str(base))) if base is not None else F.lit(None).cast("decimal(10,4)")
        deviation = observed - expected
        structs.append(
            F.struct(
                F.lit(f).alias("field"),
                (hundredths.cast("double") / F.lit(100.0)).alias("observed_pct"),
                F.lit(base).cast("double").alias("expected_pct"),
                deviation.cast("double").alias("deviation"),
                (F.abs(deviation) <= tol).alias("within"),
            )
        )
    return _unpivot_rows(agg, structs)


def _layer_measures(df: DataFrame, pii: "F.Column", fields) -> DataFrame:
    n = F.count(F.lit(1))
    filled = F.sum(sum((F.col(f).isNotNull().cast("int") for f in fields), F.lit(0)).cast("bigint"))
    return df.agg(
        n.alias("records"),
        (half_up_div(filled * F.lit(10000), n * F.lit(len(fields))).cast("double") / F.lit(100.0)).alias(
            "mean_completeness_pct"
        ),
        F.count_if(pii.eqNullSafe(F.lit(True)) & F.col("security_classification").isNull()).alias("pii_non_compliant"),
        F.count_if(F.col("data_steward").isNull()).alias("unowned"),
        F.count_if(F.col("certification_level").isNull()).alias("uncertified"),
    )


def rules_by_layer(raw: DataFrame, silver: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """The four governance rules on raw records as they are and on cleaned
    records, side by side. On raw rows '' and spaces count as filled."""
    raw_side = _layer_measures(raw, parse_flag("pii_flag"), rules.tier2_fields).select(
        F.lit("raw").alias("layer"), "*"
    )
    silver_side = _layer_measures(silver, F.col("pii_flag"), rules.tier2_fields).select(
        F.lit("silver").alias("layer"), "*"
    )
    return raw_side.unionByName(silver_side)


def reconcile_layers(log: DataFrame, silver: DataFrame) -> DataFrame:
    """Latest logged Bronze count against the Silver row count. A mismatch is
    a reported value, never an error."""
    bronze = latest_ingestion(log).select("record_count").scalar()
    return silver.agg(F.count(F.lit(1)).alias("silver_count")).select(
        bronze.cast("bigint").alias("bronze_count"),
        "silver_count",
        (bronze - F.col("silver_count")).cast("bigint").alias("dropped"),
        ((bronze - F.col("silver_count")) == 0).alias("counts_match"),
    )


def layer_row_counts(layers: dict) -> DataFrame:
    """Row counts per layer of one refresh.

    ``layers`` maps 'raw', 'rejected', 'silver', 'column_detail',
    'table_profile', 'table_summary' and 'schema_summary' to DataFrames.
    'null_id' and 'duplicate' count the rejected rows by reason.
    """
    raw = layers["raw"]
    rejected = layers["rejected"]
    parts = [
        raw.agg(F.lit("raw").alias("layer"), F.count(F.lit(1)).alias("row_count")),
        raw.agg(
            F.lit("null_id").alias("layer"),
            F.count_if(F.col("column_id").isNull() | F.col("table_id").isNull()).alias("row_count"),
        ),
        rejected.agg(
            F.lit("duplicate").alias("layer"), F.count_if(F.col("reason") == "duplicate").alias("row_count")
        ),
    ]
    for name in ("silver", "column_detail", "table_profile", "table_summary", "schema_summary"):
        parts.append(layers[name].agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _facts(df: DataFrame, measures: dict) -> DataFrame:
    """One aggregate over a layer, returned as (measure, value) rows."""
    agg = df.agg(*[F.coalesce(e, F.lit(0)).cast("bigint").alias(k) for k, e in measures.items()])
    return _unpivot_rows(agg, [F.struct(F.lit(k).alias("measure"), F.col(k).alias("value")) for k in measures])


LAYERS = ("raw", "rejected", "silver", "column_detail", "table_profile", "table_summary", "schema_summary")


def layer_measures(layer: str) -> dict[str, Column]:
    """Aggregates of a layer that the audits of a refresh need."""
    count = F.count(F.lit(1))
    measures = {
        "raw": {"raw_rows": count, "null_id": F.count_if(F.col("column_id").isNull() | F.col("table_id").isNull())},
        "rejected": {"duplicate": F.count_if(F.col("reason") == "duplicate")},
        "silver": {"silver_rows": count},
        "column_detail": {
            "detail_rows": count,
            "detail_pii": F.count_if(F.col("pii_non_compliant")),
            "detail_unowned": F.count_if(F.col("unowned")),
            "detail_uncertified": F.count_if(F.col("uncertified")),
        },
        "table_profile": {"profile_rows": count},
        "table_summary": {"summary_rows": count, "summary_columns": F.sum("total_columns")},
        "schema_summary": {
            "schema_rows": count,
            "schema_columns": F.sum("total_columns"),
            "schema_tables": F.sum("total_tables"),
            "schema_tiers": F.sum(
                F.col("high_maturity_table_count") + F.col("medium_maturity_table_count") + F.col("low_maturity_table_count")
            ),
            "schema_pii": F.sum("total_pii_noncompliant"),
            "schema_unowned": F.sum("total_unowned_columns"),
            "schema_uncertified": F.sum("total_uncertified_columns"),
        },
    }
    return measures[layer]


#: Layers in the order in which rows pass them, and the fact that counts their rows.
_COUNTED = {
    "raw": "raw_rows",
    "null_id": "null_id",
    "duplicate": "duplicate",
    "silver": "silver_rows",
    "column_detail": "detail_rows",
    "table_profile": "profile_rows",
    "table_summary": "summary_rows",
    "schema_summary": "schema_rows",
}


def row_counts_of(facts: DataFrame) -> DataFrame:
    """Row counts per layer, as ``layer_row_counts`` gives them, from ``facts``
    (measure, value)."""
    layer = F.coalesce(*[F.when(F.col("measure") == fact, F.lit(name)) for name, fact in _COUNTED.items()])
    return facts.select(layer.alias("layer"), F.col("value").alias("row_count")).where(F.col("layer").isNotNull())


def layer_facts(layer: str, rows: DataFrame) -> DataFrame:
    """The facts of one layer, as rows (measure, value)."""
    return _facts(rows, layer_measures(layer))


def gold_consistency_check(layers: dict) -> DataFrame:
    """Rows and violation totals that must agree across Bronze, Silver, the
    column detail and the table and schema summaries: one row per check.

    Each layer is aggregated once; the per-layer figures are unioned as
    (measure, value) rows and folded into one row by a final aggregate, so
    all layers are read in one job.
    """
    checked = [name for name in LAYERS if name != "table_profile"]
    return consistency_of(reduce(DataFrame.unionByName, [layer_facts(name, layers[name]) for name in checked]))


def consistency_of(facts: DataFrame) -> DataFrame:
    """The checks of ``gold_consistency_check`` from ``facts`` (measure, value)."""
    names = [
        "raw_rows", "null_id", "duplicate", "silver_rows", "detail_rows", "detail_pii", "detail_unowned",
        "detail_uncertified", "summary_rows", "summary_columns", "schema_columns", "schema_tables",
        "schema_tiers", "schema_pii", "schema_unowned", "schema_uncertified",
    ]
    one = facts.agg(*[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in names])
    c = F.col
    checks = [
        ("raw_accounted", c("raw_rows"), c("null_id") + c("duplicate") + c("silver_rows")),
        ("detail_rows", c("silver_rows"), c("detail_rows")),
        ("table_columns", c("detail_rows"), c("summary_columns")),
        ("schema_columns", c("detail_rows"), c("schema_columns")),
        ("schema_tables", c("summary_rows"), c("schema_tables")),
        ("tier_counts", c("summary_rows"), c("schema_tiers")),
        ("pii_totals", c("detail_pii"), c("schema_pii")),
        ("unowned_totals", c("detail_unowned"), c("schema_unowned")),
        ("uncertified_totals", c("detail_uncertified"), c("schema_uncertified")),
    ]
    return _unpivot_rows(
        one,
        [
            F.struct(
                F.lit(name).alias("name"),
                expected.alias("expected"),
                observed.alias("observed"),
                (expected == observed).alias("passed"),
            )
            for name, expected, observed in checks
        ],
    )


# DuckDB reference SQL over views named after the tables.

CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{f}' AS field, {f} AS raw_value, CAST(count(*) AS BIGINT) AS occurrences
FROM raw_metadata WHERE {f} IS NOT NULL AND ({_sql_clean(f)}) IS NULL GROUP BY {f}
"""
    for f in FLAG_FIELDS + COUNT_FIELDS
)

LABEL_VALUES_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{f}' AS field, {_sql_clean(f)} AS value, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT {f}) + max(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS raw_variants
FROM ({DEDUPE_RECORDS_SQL}) kept GROUP BY 2
"""
    for f in LABEL_FIELDS
)

TIER1_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{f}' AS field, CAST(count(*) FILTER (WHERE {f} IS NULL OR {f} = '') AS BIGINT) AS missing,
       CASE WHEN count(*) > 0 THEN
         CAST((20000 * count(*) FILTER (WHERE {f} IS NULL OR {f} = '') + count(*)) // (2 * count(*)) AS DOUBLE) / 100
       END AS missing_pct
FROM ({SILVER_COLUMNS_SQL}) silver
"""
    for f in DEFAULT_RULES.tier1_fields
)

MISSING_RATE_REGRESSION_SQL = "\nUNION ALL\n".join(
    f"""
SELECT field, CAST(obs AS DOUBLE) AS observed_pct, expected_pct,
       CAST(obs - CAST(expected_pct AS DECIMAL(18, 4)) AS DOUBLE) AS deviation,
       abs(obs - CAST(expected_pct AS DECIMAL(18, 4))) <= 1.0 AS within
FROM (
  SELECT '{f}' AS field,
         CASE WHEN count(*) > 0 THEN
           CAST((20000 * count(*) FILTER (WHERE {f} IS NULL) + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) / 100
         END AS obs,
         (SELECT expected_missing_pct FROM governance_fields WHERE field_name = '{f}') AS expected_pct
  FROM ({SILVER_COLUMNS_SQL}) silver
) m
"""
    for f in DEFAULT_RULES.tier2_fields
)


def _layer_sql(layer: str, source: str, pii: str) -> str:
    filled = " + ".join(f"(CASE WHEN {f} IS NOT NULL THEN 1 ELSE 0 END)" for f in DEFAULT_RULES.tier2_fields)
    return f"""
SELECT '{layer}' AS layer, CAST(count(*) AS BIGINT) AS records,
       CASE WHEN count(*) > 0 THEN CAST((20000 * sum({filled}) + 6 * count(*)) // (12 * count(*)) AS DOUBLE) / 100 END
           AS mean_completeness_pct,
       CAST(count(*) FILTER (WHERE coalesce({pii}, false) AND security_classification IS NULL) AS BIGINT) AS pii_non_compliant,
       CAST(count(*) FILTER (WHERE data_steward IS NULL) AS BIGINT) AS unowned,
       CAST(count(*) FILTER (WHERE certification_level IS NULL) AS BIGINT) AS uncertified
FROM {source}
"""


RULES_BY_LAYER_SQL = (
    _layer_sql("raw", "raw_metadata", _sql_clean("pii_flag"))
    + "\nUNION ALL\n"
    + _layer_sql("silver", f"({SILVER_COLUMNS_SQL}) silver", "pii_flag")
)

RECONCILE_LAYERS_SQL = f"""
WITH latest AS ({LATEST_INGESTION_SQL}),
silver AS (SELECT CAST(count(*) AS BIGINT) AS silver_count FROM ({SILVER_COLUMNS_SQL}) s)
SELECT (SELECT record_count FROM latest) AS bronze_count, silver_count,
       (SELECT record_count FROM latest) - silver_count AS dropped,
       ((SELECT record_count FROM latest) - silver_count) = 0 AS counts_match
FROM silver
"""

_COUNT_PARTS = (
    ("raw", "SELECT count(*) FROM raw_metadata"),
    ("null_id", "SELECT count(*) FROM raw_metadata WHERE column_id IS NULL OR table_id IS NULL"),
    ("duplicate", f"SELECT count(*) FROM ({REJECTED_RECORDS_SQL}) r WHERE reason = 'duplicate'"),
    ("silver", f"SELECT count(*) FROM ({SILVER_COLUMNS_SQL}) s"),
    ("column_detail", f"SELECT count(*) FROM ({COLUMN_GOVERNANCE_DETAIL_SQL}) d"),
    ("table_profile", f"SELECT count(*) FROM ({TABLE_PROFILE_SQL}) p"),
    ("table_summary", f"SELECT count(*) FROM ({TABLE_GOVERNANCE_SUMMARY_SQL}) t"),
    ("schema_summary", f"SELECT count(*) FROM ({DATABASE_GOVERNANCE_SUMMARY_SQL}) g"),
)

LAYER_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS layer, CAST(({sql}) AS BIGINT) AS row_count" for name, sql in _COUNT_PARTS
)

_D = f"({COLUMN_GOVERNANCE_DETAIL_SQL}) d"
_T = f"({TABLE_GOVERNANCE_SUMMARY_SQL}) t"
_G = f"({DATABASE_GOVERNANCE_SUMMARY_SQL}) g"
_C = dict(_COUNT_PARTS)
_CHECKS = (
    ("raw_accounted", _C["raw"], f"({_C['null_id']}) + ({_C['duplicate']}) + ({_C['silver']})"),
    ("detail_rows", _C["silver"], _C["column_detail"]),
    ("table_columns", _C["column_detail"], f"SELECT coalesce(sum(total_columns), 0) FROM {_T}"),
    ("schema_columns", _C["column_detail"], f"SELECT coalesce(sum(total_columns), 0) FROM {_G}"),
    ("schema_tables", _C["table_summary"], f"SELECT coalesce(sum(total_tables), 0) FROM {_G}"),
    (
        "tier_counts",
        _C["table_summary"],
        f"SELECT coalesce(sum(high_maturity_table_count + medium_maturity_table_count + low_maturity_table_count), 0) FROM {_G}",
    ),
    ("pii_totals", f"SELECT count(*) FILTER (WHERE pii_non_compliant) FROM {_D}", f"SELECT coalesce(sum(total_pii_noncompliant), 0) FROM {_G}"),
    ("unowned_totals", f"SELECT count(*) FILTER (WHERE unowned) FROM {_D}", f"SELECT coalesce(sum(total_unowned_columns), 0) FROM {_G}"),
    (
        "uncertified_totals",
        f"SELECT count(*) FILTER (WHERE uncertified) FROM {_D}",
        f"SELECT coalesce(sum(total_uncertified_columns), 0) FROM {_G}",
    ),
)

GOLD_CONSISTENCY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, CAST(({e}) AS BIGINT) AS expected, CAST(({o}) AS BIGINT) AS observed, "
    f"CAST(({e}) AS BIGINT) = CAST(({o}) AS BIGINT) AS passed"
    for name, e, o in _CHECKS
)
