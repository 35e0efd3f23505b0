"""Filling the gaps that the governance rules find: corrections by reviewers and
suggestions from similar records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from govlens.functions import blank_to_null, title_label, trim_spaces
from govlens.operators.rules import row_completeness
from govlens.policy import DEFAULT_RULES, RuleSet

# Fields that reviewers correct, with their cleaning.
CORRECTED = {
    "certification_level": title_label,
    "data_steward": blank_to_null,
    "security_classification": title_label,
}
IDS = ("table_id", "column_id")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with ids and values cleaned as the catalog's are."""
    return reviews.withColumns({c: trim_spaces(c) for c in IDS} | {c: rule(c) for c, rule in CORRECTED.items()})


def corrected_records(silver: DataFrame, reviews: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """All Silver records after the reviewers' corrections, with the names of the
    changed fields (``corrected_fields``) and the completeness before and after.

    For each field the value of the latest review counts, undated ones last; of
    several on one day the greatest. Empty values correct nothing.
    """
    latest = clean_reviews(reviews).groupBy(*IDS).agg(
        *[
            F.max(F.when(F.col(c).isNotNull(), F.struct(F.coalesce("reviewed_on", F.lit("0001-01-01").cast("date")), c)))[
                c
            ].alias(f"_{c}")
            for c in CORRECTED
        ]
    )
    changed = F.array(*[F.when(~F.col(f"_{c}").eqNullSafe(F.col(c)) & F.col(f"_{c}").isNotNull(), F.lit(c)) for c in CORRECTED])
    before = row_completeness(silver, rules.tier2_fields).withColumnRenamed("row_completeness_pct", "completeness_before")
    after = (
        before.join(latest, list(IDS), "left")
        .withColumn("corrected_fields", F.array_compact(changed))
        .withColumns({c: F.coalesce(f"_{c}", c) for c in CORRECTED})
    )
    return row_completeness(after, rules.tier2_fields).withColumnRenamed("row_completeness_pct", "completeness_after").select(
        *silver.columns, "corrected_fields", "completeness_before", "completeness_after"
    )


def unmatched_reviews(silver: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews whose ids belong to no Silver record, as the reviewers wrote them."""
    trimmed = reviews.withColumns({f"_{c}": trim_spaces(c) for c in IDS})
    known = silver.select(*[F.col(c).alias(f"_{c}") for c in IDS])
    return trimmed.join(known, [f"_{c}" for c in IDS], "left_anti").select(*reviews.columns)


def fix_suggestions(silver: DataFrame) -> DataFrame:
    """For each record and missing steward, classification or certification, the
    value most common among its peers (ties: the smallest), with how many of how
    many peers have it. Peers of a classification are records with the same column
    name, letter case aside; of the others, records of the same logical table.
    Records without that name get no suggestion."""

    def named(column: str):
        return F.coalesce(F.col(column) != "", F.lit(False))

    def entry(field: str, group, subject):
        return F.struct(F.lit(field).alias("field"), group.alias("_group"), subject.alias("_subject"), F.col(field).alias("_value"))

    table = F.col("logical_table_key")
    entries = F.array(
        entry("security_classification", F.lower("column_name"), named("column_name")),
        entry("data_steward", table, named("table_name")),
        entry("certification_level", table, named("table_name")),
    )
    rows = silver.select(*IDS, "logical_table_key", F.inline(entries))
    best = (
        rows.where(F.col("_value").isNotNull() & F.col("_group").isNotNull())
        .groupBy("field", "_group", "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("field", "_group")
        .agg(F.min(F.struct((-F.col("_n")).alias("_less"), "_value")).alias("_best"), F.sum("_n").alias("peers"))
    )
    return rows.where(F.col("_value").isNull() & F.col("_subject")).join(best, ["field", "_group"]).select(
        *IDS,
        "field",
        "logical_table_key",
        F.col("_best._value").alias("suggested_value"),
        (-F.col("_best._less")).alias("support"),
        "peers",
    )
