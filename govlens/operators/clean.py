"""Bronze to Silver: deduplicate and clean raw catalog records.

Identity of a record is the space-trimmed (table_id, column_id) pair. Exports
repeat rows and re-register columns with different padding or payloads, so
one record per pair is kept, chosen by a total order over the raw values; the
choice therefore does not depend on row order, partitioning or retries.

Scale: most pairs occur once, and their rows need neither a sort nor a shuffle.
Hashes of the pairs are counted first; only rows whose pair may occur again are
ranked. Of these, Spark keeps one row per pair inside each task before the shuffle
as well as after it, so a pair repeated across a third of the data shrinks to one
row per task before it moves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from govlens.functions import (
    blank_to_null,
    logical_table_key,
    parse_count,
    parse_flag,
    title_label,
    trim_spaces,
)
from govlens.functions.marking import mark_listed
from govlens.sources.tables import RAW_COLUMNS

# Cleaning rule per raw column.
TRIMMED_FIELDS = (
    "column_id",
    "column_name",
    "table_id",
    "table_name",
    "table_owner_in_source",
    "schema_id",
    "schema_name",
    "database_id",
    "database_name",
    "system_id",
    "system_name",
)
BLANK_TO_NULL_FIELDS = (
    "column_desc",
    "term_name",
    "term_description",
    "term_subdomain",
    "data_steward",
    "table_desc",
    "location",
    "tag_name",
    "tag_value",
)
LABEL_FIELDS = ("security_classification", "certification_level")
FLAG_FIELDS = ("critical_data_element_flag", "pii_flag")
COUNT_FIELDS = ("total_record_count", "invalid_record_count")

SILVER_COLUMNS = RAW_COLUMNS + ("logical_table_key", "_silver_loaded_at")

_TK, _CK, _BEST = "_trimmed_table_id", "_trimmed_column_id", "_best"

# Copies of one duplicated raw row are emitted in chunks of at most this many,
# so a row repeated billions of times never becomes one huge array or task.
COPY_CHUNK = 4096


def has_ids(raw: DataFrame) -> DataFrame:
    """Rows whose column_id and table_id are both present (tested before trimming)."""
    return raw.where(F.col("column_id").isNotNull() & F.col("table_id").isNotNull())


def _mark_repeated(rows: DataFrame, raw: DataFrame, per=()) -> DataFrame:
    """``rows`` with ``_repeated``: false only if ``raw`` holds no second row of the
    same trimmed id pair (and the same ``per``). A few pairs that occur once are
    marked too."""
    pair = F.xxhash64(*per, F.trim("table_id"), F.trim("column_id"))
    repeated = has_ids(raw).groupBy(pair.alias("_pair")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return mark_listed(rows, pair, repeated.select("_pair"), "_repeated")


def _ranked(rows: DataFrame, per=(), then=()) -> DataFrame:
    """Rows with ids, numbered within their trimmed id pair in the kept order."""
    order = Window.partitionBy(*per, F.trim("table_id"), F.trim("column_id")).orderBy(
        *[F.col(c).asc_nulls_last() for c in (*RAW_COLUMNS, *then)]
    )
    return rows.withColumn("_rank", F.row_number().over(order))


def dedupe_records(raw: DataFrame, per=(), then=()) -> DataFrame:
    """One raw record per trimmed (table_id, column_id), values untouched; with
    ``per``, one for each value of those further columns, which are kept. The columns
    in ``then`` are kept too; of equal records the one with the smallest values stays.

    Rows without ids are dropped; ids made only of spaces are kept. The kept
    row is the smallest by raw column_id and then the other raw columns in
    file order, NULLs last, so exact repeats are interchangeable.

    Rows whose pair occurs once are passed on where they are. Keeping the first
    row of each other pair lets Spark limit it to one row inside each task before
    the shuffle (a partial window group limit), so a pair repeated across a third
    of the data costs one row per task.
    """
    marked = _mark_repeated(has_ids(raw), raw, per)
    once = marked.where(~F.col("_repeated")).select(*per, *RAW_COLUMNS, *then)
    first = _ranked(marked.where("_repeated"), per, then).where(F.col("_rank") == 1)
    return first.select(*per, *RAW_COLUMNS, *then).unionByName(once)


def clean_records(deduped: DataFrame, loaded_at=None) -> DataFrame:
    """Clean deduplicated raw records into the Silver layout.

    Ids and names are trimmed ('' stays ''); descriptive text is trimmed with
    blank becoming NULL; security and certification labels are title-cased;
    flags and counts are parsed leniently (unreadable values become NULL);
    ``logical_table_key`` joins the name path; ``_silver_loaded_at`` is the
    run time (``loaded_at``, or the current time).
    """
    exprs = []
    for c in RAW_COLUMNS:
        if c in TRIMMED_FIELDS:
            e = trim_spaces(c)
        elif c in BLANK_TO_NULL_FIELDS:
            e = blank_to_null(c)
        elif c in LABEL_FIELDS:
            e = title_label(c)
        elif c in FLAG_FIELDS:
            e = parse_flag(c)
        elif c in COUNT_FIELDS:
            e = parse_count(c)
        else:  # every raw column has a rule
            raise ValueError(f"no cleaning rule for {c}")
        exprs.append(e.alias(c))
    exprs.append(
        logical_table_key("system_name", "database_name", "schema_name", "table_name").alias(
            "logical_table_key"
        )
    )
    exprs.append(_load_stamp(loaded_at).alias("_silver_loaded_at"))
    return deduped.select(*exprs)


def _load_stamp(loaded_at) -> Column:
    if loaded_at is None:
        return F.current_timestamp()
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp")
    if isinstance(loaded_at, _dt.datetime):
        return F.lit(loaded_at).cast("timestamp")
    return F.lit(str(loaded_at)).cast("timestamp")


def silver_columns(raw: DataFrame, loaded_at=None) -> DataFrame:
    """The whole cleaning step: drop rows without ids, deduplicate, clean."""
    return clean_records(dedupe_records(raw), loaded_at)


def rejected_records(raw: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Every raw row the cleaning step drops, once per occurrence, with a reason.

    ``reason`` is 'null_id' for rows without column_id or table_id, otherwise
    'duplicate'; ``kept_table_id`` / ``kept_column_id`` are the raw ids of the
    record kept for the same trimmed pair. Raw rows = kept rows + rejected rows.

    Only rows whose id pair may occur again are looked at, as the others are kept.
    Identical ones are first counted (a partial aggregate, so a row repeated a
    third of the data costs one row per task), compared with the kept record,
    and then re-expanded to one output row per dropped copy in bounded chunks
    spread across tasks. ``kept`` may pass in the already computed
    ``dedupe_records(raw)`` rows.
    """
    null_ids = raw.where(F.col("column_id").isNull() | F.col("table_id").isNull()).select(
        *RAW_COLUMNS,
        F.lit("null_id").alias("reason"),
        F.lit(None).cast("string").alias("kept_table_id"),
        F.lit(None).cast("string").alias("kept_column_id"),
    )

    repeated = _mark_repeated(has_ids(raw), raw).where("_repeated")
    copies = repeated.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    copies = copies.withColumns({_TK: F.trim("table_id"), _CK: F.trim("column_id")})
    if kept is None:
        kept = _ranked(repeated).where(F.col("_rank") == 1)
    else:
        kept = _mark_repeated(kept, raw).where("_repeated")
    kept = kept.select(
        F.trim("table_id").alias(_TK),
        F.trim("column_id").alias(_CK),
        F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(RAW_COLUMNS)]).alias(_BEST),
    )
    joined = copies.join(kept, [_TK, _CK], "inner")
    is_kept = F.lit(True)
    for i, c in enumerate(RAW_COLUMNS):
        is_kept = is_kept & F.col(c).eqNullSafe(F.col(f"{_BEST}.v{i}"))
    dropped = joined.select(
        *RAW_COLUMNS,
        F.col(f"{_BEST}.v{RAW_COLUMNS.index('table_id')}").alias("kept_table_id"),
        F.col(f"{_BEST}.v{RAW_COLUMNS.index('column_id')}").alias("kept_column_id"),
        (F.col("_copies") - F.when(is_kept, 1).otherwise(0)).alias("_extra"),
    ).where(F.col("_extra") > 0)

    # Expand each distinct dropped row to its number of copies: first into
    # chunks, spread over tasks by the row's own hash and the chunk number (so
    # neither a hot id pair nor a hot row lands in one task), then each chunk
    # into at most COPY_CHUNK rows.
    chunks = dropped.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.call_function("div", F.col("_extra") - 1, F.lit(COPY_CHUNK)))).alias(
            "_chunk"
        ),
    ).repartition(F.xxhash64(*RAW_COLUMNS), F.col("_chunk"))
    in_chunk = F.least(F.lit(COPY_CHUNK), F.col("_extra") - F.col("_chunk") * COPY_CHUNK)
    duplicates = chunks.select(
        *RAW_COLUMNS,
        F.lit("duplicate").alias("reason"),
        "kept_table_id",
        "kept_column_id",
        F.explode(F.array_repeat(F.lit(0), in_chunk.cast("int"))).alias("_copy"),
    ).drop("_copy")
    return null_ids.unionByName(duplicates)


# DuckDB reference SQL over a view named raw_metadata.

_TRIM_PAIR_SQL = "trim(table_id, ' '), trim(column_id, ' ')"
_RECORD_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in RAW_COLUMNS)
_RAW_LIST_SQL = ", ".join(RAW_COLUMNS)

# Raw rows with ids, numbered within their trimmed id pair in the kept order.
RANKED_RECORDS_SQL = f"""
SELECT {_RAW_LIST_SQL},
       row_number() OVER (PARTITION BY {_TRIM_PAIR_SQL} ORDER BY {_RECORD_ORDER_SQL}) AS rn
FROM raw_metadata
WHERE column_id IS NOT NULL AND table_id IS NOT NULL
"""

DEDUPE_RECORDS_SQL = f"""
SELECT {_RAW_LIST_SQL} FROM ({RANKED_RECORDS_SQL}) ranked WHERE rn = 1
"""


def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _sql_clean(c: str) -> str:
    if c in TRIMMED_FIELDS:
        return f"trim({c}, ' ')"
    if c in BLANK_TO_NULL_FIELDS:
        return f"nullif(trim({c}, ' '), '')"
    if c in LABEL_FIELDS:
        words = f"string_split(lower(trim({c}, ' ')), ' ')"
        return f"nullif(array_to_string(list_transform({words}, lambda w: upper(w[1:1]) || w[2:]), ' '), '')"
    if c in FLAG_FIELDS:
        s = f"lower({_sql_strip(c)})"
        return (
            f"CASE WHEN {s} IN ('t', 'true', 'y', 'yes', '1') THEN true "
            f"WHEN {s} IN ('f', 'false', 'n', 'no', '0') THEN false END"
        )
    if c in COUNT_FIELDS:
        s = _sql_strip(c)
        return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"
    raise ValueError(c)


_LOGICAL_KEY_SQL = (
    "concat_ws('.', coalesce(trim(system_name, ' '), 'unknown_system'), "
    "coalesce(trim(database_name, ' '), 'unknown_database'), "
    "coalesce(trim(schema_name, ' '), 'unknown_schema'), trim(table_name, ' '))"
)

# Silver rows without the load stamp (which is a wall-clock time).
SILVER_COLUMNS_SQL = (
    "SELECT "
    + ", ".join(f"{_sql_clean(c)} AS {c}" for c in RAW_COLUMNS)
    + f", {_LOGICAL_KEY_SQL} AS logical_table_key FROM ({DEDUPE_RECORDS_SQL}) deduped"
)

REJECTED_RECORDS_SQL = f"""
WITH ranked AS ({RANKED_RECORDS_SQL}),
kept AS (SELECT trim(table_id, ' ') AS tk, trim(column_id, ' ') AS ck,
                table_id AS kept_table_id, column_id AS kept_column_id
         FROM ranked WHERE rn = 1)
SELECT {_RAW_LIST_SQL}, 'null_id' AS reason, CAST(NULL AS VARCHAR) AS kept_table_id,
       CAST(NULL AS VARCHAR) AS kept_column_id
FROM raw_metadata WHERE column_id IS NULL OR table_id IS NULL
UNION ALL
SELECT {", ".join("r." + c for c in RAW_COLUMNS)}, 'duplicate', k.kept_table_id, k.kept_column_id
FROM ranked r JOIN kept k ON trim(r.table_id, ' ') = k.tk AND trim(r.column_id, ' ') = k.ck
WHERE r.rn > 1
"""
