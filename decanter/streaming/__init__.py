"""Structured Streaming jobs: sales ingest and weekly county totals."""

from decanter.streaming.ingest import (
    ingest_sales_stream,
    read_ingested,
    read_weekly_totals,
    weekly_totals_stream,
)

__all__ = ["ingest_sales_stream", "read_ingested", "read_weekly_totals", "weekly_totals_stream"]
