"""Structured Streaming jobs: current activities from a stream of lap exports,
and per-activity sensor metrics maintained with checkpointed state."""

from pacekeep.streaming.activities import ingest_activity_stream
from pacekeep.streaming.samples import sample_stream_metrics

__all__ = ["ingest_activity_stream"]
