"""Reading the ERP exports and storing published tables."""

from tierwise.sources.exports import (
    Exports,
    SchemaMismatch,
    check_schema,
    export_path,
    load_exports,
    load_history,
    read_export,
    scan_source,
)
from tierwise.sources.roster import Roster, load_segments

__all__ = [
    "Exports",
    "Roster",
    "SchemaMismatch",
    "check_schema",
    "export_path",
    "load_exports",
    "load_history",
    "load_segments",
    "read_export",
    "scan_source",
]
