"""Keeping the Silver table current while raw records arrive as a stream.

Each micro-batch writes the chosen record of every trimmed (table_id, column_id)
pair in it as a set of changes, with the time of the batch. The record that comes
first in the dedupe order among all changes is the pair's Silver record, so neither
the order of the sets nor a repeated batch matters, and the stream itself remembers
nothing but which files it has read. Among equal raw values the earliest arrival
wins, so the time of the chosen record is that of the batch that last changed it,
which becomes ``_silver_loaded_at``.

Every ``MERGE_AFTER`` sets are merged into one table with a single record per pair,
and their folders are used again. Reading Silver thus takes that table and a bounded
number of sets, however long the stream has run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from govlens.operators.clean import clean_records, dedupe_records
from govlens.sources.store import TableStore, run_key
from govlens.sources.tables import RAW_COLUMNS, RAW_SCHEMA
from govlens.streaming.landing_stream import MAX_FILE_AGE

CHANGES_TABLE = "silver_changes"
MERGED_TABLE = "silver_merged"
#: Sets of changes after which they are merged.
MERGE_AFTER = 50
_ARRIVED = "_arrived_at"


def best_records(batch: DataFrame) -> DataFrame:
    """The chosen record of each trimmed id pair of a batch, with the present time."""
    return dedupe_records(batch).withColumn(_ARRIVED, F.current_timestamp())


def _chosen(store: TableStore) -> tuple[DataFrame | None, int, set[str]]:
    """The chosen record of each pair so far, the number of the newest set of changes
    and the runs that hold sets not merged yet."""
    # In this order, as sets that are merged in between are then read from the table.
    sets = store.commits(CHANGES_TABLE)
    merged = store.commits(MERGED_TABLE)
    merged_to = max((c.figures["merged_to"] for c in merged.values()), default=0)
    newest = max((c.figures["number"] for c in sets.values()), default=0)
    waiting = {run: c for run, c in sets.items() if c.figures["number"] > merged_to}
    parts = [store.read_commits(name, found) for name, found in ((MERGED_TABLE, merged), (CHANGES_TABLE, waiting)) if found]
    if not parts:
        return None, newest, set()
    return dedupe_records(reduce(DataFrame.unionByName, parts), then=[_ARRIVED]), newest, set(waiting)


def write_changes(batch: DataFrame, store: TableStore, merge_after: int = MERGE_AFTER) -> None:
    """Add the pairs of a batch as a set of changes, after merging earlier sets if
    ``merge_after`` of them wait. One stream at a time may write to a store."""
    chosen, newest, waiting = _chosen(store)
    if len(waiting) >= merge_after:
        store.write_run(chosen, MERGED_TABLE, "all", {"merged_to": newest})
        waiting = set()
    free = next(str(i) for i in range(merge_after) if run_key(i) not in waiting)
    store.write_run(batch, CHANGES_TABLE, free, {"number": newest + 1})


def start_silver_stream(
    spark: SparkSession,
    raw_folder: str,
    store: TableStore,
    checkpoint_location: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping Silver current from Parquet files of raw records landing
    in ``raw_folder``. A batch takes all waiting files, or at most
    ``files_per_batch``. Progress lives in ``checkpoint_location``."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", MAX_FILE_AGE).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(raw_folder)
        .writeStream.foreachBatch(lambda batch, _: write_changes(best_records(batch), store))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_silver(store: TableStore) -> DataFrame:
    """The Silver table as of the last written batch: the chosen record of each pair,
    cleaned, with the time it last changed."""
    chosen, _, _ = _chosen(store)
    if chosen is None:
        return clean_records(store.spark.createDataFrame([], RAW_SCHEMA), None).where(F.lit(False))
    return clean_records(chosen, F.col(_ARRIVED))
