"""Sources and sinks: typed table reads, CSV in and out, workbook ingestion."""

from unitwise.sources.tables import (
    SCHEMAS,
    checked_broadcast,
    publish_table,
    read_table,
)

__all__ = ["SCHEMAS", "checked_broadcast", "publish_table", "read_table"]
