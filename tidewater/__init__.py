"""tidewater: clickstream, advertising, commerce and sensor analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can push filters into scans, prune columns
and plan partial aggregation.  Jobs in :mod:`tidewater.plans` read raw tables
from a folder and return result frames; :mod:`tidewater.streaming` runs the
same logic as Structured Streaming queries with checkpoints.
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "plans", "streaming"]
