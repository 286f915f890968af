"""Composed jobs over the input tables: context, backfill, daily run, snapshot."""

from bookroute.plans.context import Context

__all__ = ["Context"]
