"""Raw loads: fixed all-text schemas and readers."""

from arrears.sources.raw import RAW_COLUMNS, raw_schema, read_raw, source_row_counts

__all__ = ["RAW_COLUMNS", "raw_schema", "read_raw", "source_row_counts"]
