"""Readers for raw and typed inputs."""

from rillet.sources.export_lines import (
    permissive_records,
    strict_drop_reason,
    strict_records,
)
from rillet.sources.files import load_table, read_delimited, read_lines, read_parquet

__all__ = [
     "load_table",
    "permissive_records", "read_delimited", "read_lines", "read_parquet", "strict_drop_reason",
    "strict_records",
]
