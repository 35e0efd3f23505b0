"""Continuous landing ingest: workbooks become raw records as they arrive.

Spark's file stream source lists the landing folder and remembers every path
it has taken in the query's checkpoint, so each file is ingested exactly once
across stops and restarts. Files are taken in modification-time order; a file
that lands late with an older time is still taken (``maxFileAge`` is set far
beyond any realistic lag).

A file whose name starts with ``_`` or ``.`` counts as an upload in progress and
is taken once it is renamed.

Each micro-batch decodes its workbooks once and writes its raw records and
its log rows into folders named after the batch. A batch replayed after a
failure therefore replaces its own rows instead of adding them again.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from govlens.plans.bronze import LOG_TABLE, log_rows, utc_now
from govlens.sources import landing as landing_src
from govlens.sources.store import TableStore
from govlens.sources.tables import INGESTION_LOG_SCHEMA

STREAM_RAW_TABLE = "raw_metadata_stream"

# Files older than the newest seen file by more than this are still taken.
MAX_FILE_AGE = "36500d"


# The fixed layout of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def stream_id(progress: str) -> str:
    """A short name for the stream that keeps its progress in a folder."""
    return f"{zlib.crc32(progress.rstrip('/').encode()):08x}"


def batch_label(batch_id: int, progress: str) -> str:
    """The label of a batch. Batch numbers start anew with each progress folder,
    so the folder is part of it."""
    return f"{stream_id(progress)}batch{batch_id:012d}"


def landing_stream(spark: SparkSession, landing_folder: str, files_per_batch: int | None = None, source_name=None) -> DataFrame:
    """The landing folder as a stream of ``(path, modified_at, length, content)``.
    A batch takes all waiting files, or at most ``files_per_batch``.
    ``source_name`` maps the listed path (a URI) to the path to record."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .option("latestFirst", "false")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(landing_folder)
    path: Column = F.col("path") if source_name is None else source_name(F.col("path"))
    return stream.select(
        path.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )


def ingest_batch(batch: DataFrame, batch_id: int, store: TableStore, progress: str = "") -> None:
    """Decode one micro-batch of landing files and write its records and log rows.
    The decoded rows replace those of the stream's batch before."""
    label = batch_label(batch_id, progress)
    decoded = store.staged(landing_src.decode_landing(batch), f"decoded_{stream_id(progress)}")
    store.write_run(landing_src.records_of(decoded), STREAM_RAW_TABLE, label)
    store.write_run(log_rows(landing_src.checks_of(decoded), utc_now()), LOG_TABLE, label)


def start_landing_ingest(
    spark: SparkSession,
    landing_folder: str,
    store: TableStore,
    checkpoint_location: str,
    files_per_batch: int | None = None,
    source_name=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous ingest of a folder's files, as ``start_ingest`` does."""
    landing = landing_stream(spark, landing_folder, files_per_batch, source_name)
    return start_ingest(landing, store, checkpoint_location, available_now)


def start_ingest(landing: DataFrame, store: TableStore, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start the continuous ingest of a stream of landing files (path,
    modified_at, length, content). With ``available_now`` the query takes
    everything present, in batches, and stops; otherwise it keeps looking for
    more. Progress lives in ``checkpoint_location``."""
    writer = (
        landing.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, store, checkpoint_location))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_records(store: TableStore) -> DataFrame:
    """Every raw record the stream has ingested, with its source file (no
    rows before the first batch)."""
    if not store.exists(STREAM_RAW_TABLE):
        return store.spark.createDataFrame([], landing_src.INGEST_SCHEMA)
    return store.read(STREAM_RAW_TABLE).select(*[f.name for f in landing_src.INGEST_SCHEMA.fields])


def streamed_log(store: TableStore) -> DataFrame:
    """The log rows of the ingested files (no rows before the first batch)."""
    if not store.exists(LOG_TABLE):
        return store.spark.createDataFrame([], INGESTION_LOG_SCHEMA)
    return store.read(LOG_TABLE).select(*[f.name for f in INGESTION_LOG_SCHEMA.fields])
