"""Questions over the archive of refreshes.

The archive holds the raw records of every refresh with the refresh's time in
``ingested_at``. Each refresh is cleaned and scored on its own, all of them in one
pass: the time is one more key of every deduplication and aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from govlens.functions import half_up_pct, hundredths_of
from govlens.operators import clean, rules
from govlens.operators.rollups import SUMMARY_KEYS, mean_score_tenths, score_measures
from govlens.policy import DEFAULT_RULES, RuleSet

TIME = "ingested_at"

# Values whose changes start a new version of a column record.
TRACKED = (
    "column_name",
    "logical_table_key",
    "pii_flag",
    "column_desc",
    "table_desc",
    "data_steward",
    "security_classification",
    "term_subdomain",
    "certification_level",
)
HISTORY_COLUMNS = ("table_id", "column_id", "valid_from", "valid_to", "is_current") + TRACKED


def silver_history(history: DataFrame) -> DataFrame:
    """Every refresh's cleaned records, with the refresh's time."""
    deduped = clean.dedupe_records(history, per=(TIME,))
    return clean.clean_records(deduped, F.col(TIME)).withColumnRenamed("_silver_loaded_at", TIME)


def table_scores(history: DataFrame, rule_set: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Score, tier and counts of each logical table in each refresh."""
    detail = rules.column_governance_detail(silver_history(history), rule_set, keep=(TIME,))
    return score_measures(detail, (TIME, *SUMMARY_KEYS), rule_set)


def governance_trend(history: DataFrame, rule_set: RuleSet = DEFAULT_RULES) -> DataFrame:
    """The dashboard's key figures and tier counts for every refresh. A refresh
    without any usable record keeps its row, with counts of 0."""
    columns = F.sum("total_columns")
    figures = (
        table_scores(history, rule_set)
        .groupBy(TIME)
        .agg(
            F.count(F.lit(1)).alias("total_tables"),
            columns.alias("total_columns"),
            mean_score_tenths().alias("completeness_pct"),
            half_up_pct(columns - F.sum("uncertified_count"), columns, 1).alias("certified_pct"),
            half_up_pct(columns - F.sum("unowned_count"), columns, 1).alias("owned_pct"),
            F.sum("pii_non_compliant_count").alias("unlabeled_pii"),
            *[F.count_if(F.col("maturity_tier") == t).alias(f"{t.lower()}_tables") for t in ("High", "Medium", "Low")],
        )
    )
    percents = ("completeness_pct", "certified_pct", "owned_pct")
    return (
        history.select(TIME)
        .distinct()
        .join(figures, TIME, "left")
        .select(
            TIME,
            *[F.col(c) if c in percents else F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures.columns[1:]],
        )
    )


def refresh_diff(
    history: DataFrame,
    from_time: dt.datetime | None = None,
    to_time: dt.datetime | None = None,
    rule_set: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Logical tables whose score or tier differs between two refreshes, or that
    only one of them has. By default the latest refresh is compared with the one
    before it; an archive of fewer than two gives no rows."""
    latest = history.agg(F.max(TIME)).scalar()
    before = history.where(F.col(TIME) < latest).agg(F.max(TIME)).scalar()
    start: Column = before if from_time is None else F.lit(from_time).cast("timestamp")
    end: Column = latest if to_time is None else F.lit(to_time).cast("timestamp")
    two = history.where(before.isNotNull() & ((F.col(TIME) == start) | (F.col(TIME) == end)))

    # Both refreshes' rows of a table meet in one aggregate, NULL names included.
    at_start, at_end = F.col(TIME) == start, F.col(TIME) == end
    tables = (
        table_scores(two, rule_set)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.max(F.when(at_start, F.col("table_completeness_pct"))).alias("from_completeness_pct"),
            F.max(F.when(at_end, F.col("table_completeness_pct"))).alias("to_completeness_pct"),
            F.max(F.when(at_start, F.col("maturity_tier"))).alias("from_tier"),
            F.max(F.when(at_end, F.col("maturity_tier"))).alias("to_tier"),
        )
    )
    differs = (F.col("from_completeness_pct") != F.col("to_completeness_pct")) | (F.col("from_tier") != F.col("to_tier"))
    change = F.when(F.col("from_tier").isNull(), "added").when(F.col("to_tier").isNull(), "removed").when(differs, "changed")
    return (
        tables.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            *SUMMARY_KEYS,
            "change",
            "from_completeness_pct",
            "to_completeness_pct",
            ((hundredths_of("to_completeness_pct") - hundredths_of("from_completeness_pct")) / F.lit(100.0)).alias(
                "completeness_change"
            ),
            "from_tier",
            "to_tier",
        )
    )


def stale_tables(history: DataFrame, log: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Logical tables whose latest ingest, or latest known record count, lies more
    than ``max_age_days`` days of 24 hours before the latest logged ingest."""
    as_of = log.agg(F.max("ingested_at")).scalar()
    oldest = F.col("as_of") - F.make_dt_interval(F.lit(int(max_age_days)))
    counted = F.when(F.col("_count").isNotNull(), F.struct(TIME, "_count"))
    return (
        silver_history(history)
        .groupBy("logical_table_key", TIME)
        .agg(F.max("total_record_count").alias("_count"))
        .groupBy("logical_table_key")
        .agg(F.max(TIME).alias("last_ingested_at"), F.max(counted).alias("_counted"))
        .withColumn("as_of", as_of)
        .select(
            "logical_table_key",
            "as_of",
            "last_ingested_at",
            F.col(f"_counted.{TIME}").alias("last_counted_at"),
            F.col("_counted._count").alias("total_record_count"),
            (F.col("last_ingested_at") < oldest).alias("ingest_stale"),
            F.coalesce(F.col(f"_counted.{TIME}") < oldest, F.lit(True)).alias("count_stale"),
        )
        .where(F.col("as_of").isNotNull() & (F.col("ingest_stale") | F.col("count_stale")))
    )


def column_history(history: DataFrame, current: DataFrame | None = None, current_time: Column | None = None) -> DataFrame:
    """The versions of every column record: for how long its tracked values stayed
    the same in successive refreshes, and when it appeared or vanished.

    To extend an earlier result, pass the newer refreshes, the ``current`` versions
    of that result and the time of its last refresh; the versions returned take the
    place of ``current``.
    """
    records = silver_history(history).select("table_id", "column_id", TIME, F.col(TIME).alias("valid_from"), *TRACKED)
    times = history.select(TIME)
    if current is not None:
        records = records.unionByName(
            current.select("table_id", "column_id", current_time.alias(TIME), "valid_from", *TRACKED)
        )
        times = times.unionByName(history.sparkSession.range(1).select(current_time.alias(TIME)))
    # One row per refresh.
    in_order = Window.orderBy(TIME)
    refreshes = times.distinct().select(
        TIME, F.row_number().over(in_order).alias("_number"), F.lead(TIME).over(in_order).alias("_next")
    )
    of_record = Window.partitionBy("table_id", "column_id").orderBy("_number")
    values = F.struct(*TRACKED)
    goes_on = (F.lag("_number").over(of_record) == F.col("_number") - 1) & F.lag(values).over(of_record).eqNullSafe(values)
    return (
        records.join(refreshes, TIME)
        .withColumn("_starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("_version", F.sum("_starts").over(of_record))
        .groupBy("table_id", "column_id", "_version", *TRACKED)
        .agg(F.min("valid_from").alias("valid_from"), F.max(F.struct("_number", "_next")).alias("_last"))
        .withColumn("valid_to", F.col("_last._next"))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*HISTORY_COLUMNS)
    )
