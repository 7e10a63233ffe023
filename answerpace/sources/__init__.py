"""Readers and writers: catalog tables, XML dumps, staging files and text reports."""

from answerpace.sources.catalog import scan_table, sink_table
from answerpace.sources.dumps import (
    ingest_posts_xml,
    ingest_users_xml,
    load_posts_dump,
    load_users_dump,
    xml_rows_to_map,
)
from answerpace.sources.files import read_table, sink_overwrite, stage_compressed
from answerpace.sources.sequence_files import read_sequence_files, write_sequence_files
from answerpace.sources.text import scan_numbered_lines, scan_text_lines
from answerpace.sources.tsv import read_tsv, sink_tsv

__all__ = [
    "ingest_posts_xml",
    "ingest_users_xml",
    "load_posts_dump",
    "load_users_dump",
    "read_sequence_files",
    "read_table",
    "read_tsv",
    "scan_numbered_lines",
    "scan_table",
    "scan_text_lines",
    "sink_overwrite",
    "sink_table",
    "sink_tsv",
    "stage_compressed",
    "write_sequence_files",
    "xml_rows_to_map",
]
