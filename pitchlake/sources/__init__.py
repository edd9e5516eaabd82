"""Reading raw sources and writing model outputs."""

from pitchlake.sources.tables import (
    Sources,
    inline_table,
    payload_scan,
    read_sources,
    source_scan,
)
from pitchlake.sources.sinks import current_table, materialize_table, materialize_view

__all__ = [
    "Sources",
    "current_table",
    "inline_table",
    "materialize_table",
    "materialize_view",
    "payload_scan",
    "read_sources",
    "source_scan",
]
