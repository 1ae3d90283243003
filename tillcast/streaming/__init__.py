"""Streaming jobs. Each starts a Structured Streaming query and returns it.

Late-arriving sales are always counted, so no watermark could safely evict a day's running totals. The
totals are therefore kept in the output tables instead of Spark's state store: each micro-batch is
aggregated first, and only the changed rows are written alongside the existing data.
"""
