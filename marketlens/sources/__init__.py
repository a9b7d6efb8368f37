"""Reading raw extracts and reading and writing warehouse tables."""

from marketlens.sources.raw import RawSourceError, ingest_check, read_raw, read_raw_tables
from marketlens.sources.warehouse import (
    export_text,
    read_table,
    read_text_export,
    write_staging,
    write_table,
)

__all__ = [
    "RawSourceError", "export_text", "ingest_check", "read_raw", "read_raw_tables",
    "read_table", "read_text_export", "write_staging", "write_table",
]
