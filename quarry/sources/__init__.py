"""Sources and sinks: lines, CSV, whole files, Parquet tables and work folders."""

from quarry.sources.files import (
    read_csv,
    read_csv_by_header,
    read_lines,
    read_table,
    read_whole_files,
    write_lines,
    write_table,
)

__all__ = [
    "read_csv",
    "read_csv_by_header",
    "read_lines",
    "read_table",
    "write_lines",
    "write_table",
]
