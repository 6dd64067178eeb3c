"""Structured Streaming forms of the jobs and the query runner."""

from tidewater.streaming.runner import drain, per_batch, run_stream, trigger_options

__all__ = ["drain", "per_batch", "run_stream", "trigger_options"]
