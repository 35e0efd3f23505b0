"""Structured Streaming jobs: continuous landing ingest and continuous Silver upkeep."""

from govlens.streaming.landing_stream import start_landing_ingest, streamed_records, streamed_log
from govlens.streaming.silver_stream import start_silver_stream, current_silver

__all__ = ["start_landing_ingest", "streamed_records", "streamed_log", "start_silver_stream", "current_silver"]
