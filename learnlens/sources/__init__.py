"""Readers for stored tables, text and CSV files, and literal rows."""

from learnlens.sources.files import (from_rows, read_csv_glob, read_csv_header,
                                     read_csv_inferred, read_csv_positional, read_text)
from learnlens.sources.tables import load_table, table_path

__all__ = ["from_rows", "read_csv_glob", "read_csv_header", "read_csv_inferred",
           "read_csv_positional", "read_text", "load_table", "table_path"]
