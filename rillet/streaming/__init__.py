"""Incremental and streaming processing of landing folders.

Landing folders receive files over time; every job here remembers its progress in a
checkpoint (or a merge log) under a caller-given folder, so a stopped job resumes where it
stopped without losing or repeating input.
"""

from rillet.streaming.ingest import ingest_export_files, ingest_water_files
from rillet.streaming.merge import current_totals, merge_category_totals, merge_files_batch
from rillet.streaming.sales_feed import load_sales_feed
from rillet.streaming.totals import (
    latest_per_key,
    stream_category_totals,
    stream_daily_revenue,
)
from rillet.streaming.water_refresh import refresh_water_panel

__all__ = [
    "current_totals", "ingest_export_files", "ingest_water_files", "latest_per_key", "load_sales_feed",
    "merge_category_totals", "merge_files_batch", "refresh_water_panel", "stream_category_totals", "stream_daily_revenue",
]
