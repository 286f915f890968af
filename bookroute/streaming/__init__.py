"""Structured Streaming versions of the incremental jobs."""

from bookroute.streaming.reports import LANDING_SCHEMA, ReportStream

__all__ = ["LANDING_SCHEMA", "ReportStream"]
