"""Structured Streaming jobs over the API sales feed."""

from parcelmark.streaming.feed_stream import (
    compact_store,
    feed_stream_ingest,
    feed_stream_monthly_volume,
    monthly_counts_view,
    read_feed_stream,
    store_view,
)

__all__ = ["compact_store", "feed_stream_ingest", "feed_stream_monthly_volume", "monthly_counts_view",
           "read_feed_stream", "store_view"]
