"""Readers and writers: line tables, text folders, file listings and text sinks."""

from rowmill.sources.sinks import write_bucketed, write_lines, write_routed, write_table, write_tsv
from rowmill.sources.tables import distinct_lines, read_table
from rowmill.sources.text import file_inventory, read_lines, read_small_files, split_by_source

__all__ = [
    "distinct_lines",
    "file_inventory",
    "read_lines",
    "read_small_files",
    "read_table",
    "split_by_source",
    "write_bucketed",
    "write_lines",
    "write_routed",
    "write_table",
    "write_tsv",
]
