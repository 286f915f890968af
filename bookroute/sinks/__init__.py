"""Writers: reports, audits, outbox, archive, snapshot, ledger and workbooks."""

from bookroute.sinks.store import Store

__all__ = ["Store"]
