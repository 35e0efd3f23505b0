"""Archive and history jobs: keep every refresh's raw records, and the versions of
every column record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from govlens.operators import history as hist
from govlens.sources.store import TableStore, run_key
from govlens.sources.tables import RAW_COLUMNS

ARCHIVE_TABLE = "raw_history"
HISTORY_TABLE = "column_history"
# The refreshes that the stored history covers, with their sizes and checksums.
COVERED_TABLE = "column_history_refreshes"


def _content() -> list[Column]:
    """Number and checksum of raw records; neither depends on their order."""
    values = [part for c in RAW_COLUMNS for part in (F.col(c).isNull(), F.col(c))]
    checksum = F.sum(F.xxhash64(*values).cast("decimal(38,0)"))
    return [F.count(F.lit(1)).alias("records"), F.coalesce(checksum, F.lit(0)).alias("checksum")]


def _archive(rows: DataFrame, at: int, records: int, checksum: int, store: TableStore) -> None:
    """Put one refresh into the archive, unless it is there as it is. ``at`` is its
    time in microseconds."""
    run = str(at) if at >= 0 else f"before{-at}"
    figures = {"at": at, "records": int(records), "checksum": int(checksum)}
    archived = store.commits(ARCHIVE_TABLE).get(run_key(run))
    if archived is None or archived.figures != figures:
        store.write_run(rows, ARCHIVE_TABLE, run, figures)


def archive_refresh(raw: DataFrame, log: DataFrame, store: TableStore, earlier: DataFrame | None = None) -> DataFrame:
    """Archive the raw records under the time of the latest logged ingest; an empty
    log archives nothing. ``earlier`` holds refreshes archived elsewhere, which are
    taken over.

    Each refresh is written by itself and counts once it is complete, so a run that
    stops midway loses none, and the next one writes only what is missing or has
    changed. Returns each archived refresh with its size, the logged size (retried log
    rows once) and whether the two agree."""
    now = log.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    if now is not None:
        stamped = raw.select(F.timestamp_micros(F.lit(now)).alias("ingested_at"), *RAW_COLUMNS)
        _archive(stamped, now, *raw.agg(*_content()).first(), store)
    if earlier is not None:
        others = earlier.where(F.col("ingested_at").isNotNull()).select("ingested_at", *RAW_COLUMNS)
        # One row per refresh.
        for at, records, checksum in others.groupBy(F.unix_micros("ingested_at")).agg(*_content()).collect():
            if at != now:
                _archive(others.where(F.col("ingested_at") == F.timestamp_micros(F.lit(at))), at, records, checksum, store)
    archived = [(c.figures["at"], c.figures["records"]) for c in store.commits(ARCHIVE_TABLE).values() if c.figures["records"]]
    logged = log.distinct().groupBy("ingested_at").agg(F.sum("record_count").alias("logged_count"))
    return (
        raw.sparkSession.createDataFrame(archived, "at long, record_count long")
        .select(F.timestamp_micros("at").alias("ingested_at"), "record_count")
        .join(logged, "ingested_at", "left")
        .withColumn("counts_match", F.col("record_count") == F.col("logged_count"))
    )


def history_refresh(history: DataFrame, store: TableStore) -> DataFrame:
    """Write the versions of every column record. If the archive has only grown by
    newer refreshes since the last run, only those are cleaned and compared with
    the current versions; if any earlier one has other records now, by number or
    checksum, the history is built anew."""
    sizes = store.staged(history.groupBy("ingested_at").agg(*_content()), "archived_refreshes")
    versions = None
    if store.exists(COVERED_TABLE) and store.exists(HISTORY_TABLE):
        covered = store.read(COVERED_TABLE)
        last = covered.agg(F.max("ingested_at")).scalar()
        altered = covered.exceptAll(sizes).unionByName(sizes.where(F.col("ingested_at") <= last).exceptAll(covered))
        if not covered.isEmpty() and altered.isEmpty():
            if sizes.where(F.col("ingested_at") > last).isEmpty():
                return store.read(HISTORY_TABLE)
            stored = store.read(HISTORY_TABLE)
            newer = hist.column_history(history.where(F.col("ingested_at") > last), stored.where("is_current"), last)
            versions = stored.where("NOT is_current").unionByName(newer)
    versions = store.staged(hist.column_history(history) if versions is None else versions, "column_history")
    # Without its list of refreshes a half-written history is built anew.
    store.overwrite(sizes.limit(0), COVERED_TABLE)
    store.overwrite(versions, HISTORY_TABLE)
    store.overwrite(sizes, COVERED_TABLE)
    return store.read(HISTORY_TABLE)
