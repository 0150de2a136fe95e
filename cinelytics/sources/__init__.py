"""Collections in and out: declared schemas, readers, writers and validated ingestion."""

from cinelytics.sources.collections import (
    read_collection,
    read_table,
    schema_report,
    table_path,
    upsert_by_key,
    write_collection,
)

__all__ = [
    "read_collection",
    "read_table",
    "schema_report",
    "table_path",
    "upsert_by_key",
    "write_collection",
]
