"""Streaming jobs over an input folder: ``job(spark, tables_dir) -> DataFrame``.

Each runs its stream over everything landed in the folder's response log
(stopping when caught up), and returns the maintained result table.
"""

from mediaseam.streaming.fetch_routing import stream_fetch_routing
from mediaseam.streaming.outages import stream_fetch_outages
from mediaseam.streaming.rate_limit_streaks import stream_rate_limit_streaks
from mediaseam.streaming.status_windows import stream_fetch_status_windows

__all__ = ["stream_fetch_outages", "stream_fetch_routing", "stream_fetch_status_windows", "stream_rate_limit_streaks"]
