"""Structured Streaming jobs: feed ingestion into the grade history, first-party metric upserts
and running status counts. Each processes what is available and keeps its progress in a
checkpoint folder, so a restart resumes without loss or repeats."""

from .feed_and_master import stream_feed_and_master
from .metrics_ingest import stream_quality_metrics_ingest
from .status_counts import stream_status_counts

__all__ = ["stream_feed_and_master", "stream_quality_metrics_ingest", "stream_status_counts"]
