"""Readers for the input tables and text formats."""

from tabulon.sources.files import read_csv, read_libsvm, to_vectors
from tabulon.sources.tables import (
    SCHEMAS,
    TUMOR_COLUMNS,
    WHOLESALE_SPEND_COLUMNS,
    read_table,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "TUMOR_COLUMNS",
    "WHOLESALE_SPEND_COLUMNS",
    "read_csv",
    "read_libsvm",
    "read_table",
    "table_path",
    "to_vectors",
]
