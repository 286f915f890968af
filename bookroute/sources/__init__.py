"""Readers: landed extracts, the ledger and the rule tables."""

from bookroute.sources.extracts import (
    counted_extracts,
    extract_layout,
    header_check,
    read_extracts,
    tag_period,
)
from bookroute.sources.ledger import legacy_keys
from bookroute.sources.rules import RuleLists
from bookroute.sources.tables import Tables
from bookroute.sources.workbooks import read_workbooks, read_xlsx

__all__ = [
    "RuleLists",
    "Tables",
    "counted_extracts",
    "extract_layout",
    "header_check",
    "legacy_keys",
    "read_extracts",
    "read_workbooks",
    "read_xlsx",
    "tag_period",
]
