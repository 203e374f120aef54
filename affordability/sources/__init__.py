"""Source tables (declared schemas, loading) and stored-table sinks."""

from affordability.sources.schemas import (
    BRANCHES,
    CATEGORIES,
    COUNTRIES,
    ECONOMIES,
    PAYROLL,
    PRICES,
    SCHEMAS,
    SOURCE_TABLES,
    MissingColumnError,
)
from affordability.sources.sinks import read_stored, replace_table, run_folder, scratch_root
from affordability.sources.tables import Sources, load_sources, read_table, table_path

__all__ = [
    "BRANCHES",
    "CATEGORIES",
    "COUNTRIES",
    "ECONOMIES",
    "PAYROLL",
    "PRICES",
    "SCHEMAS",
    "SOURCE_TABLES",
    "MissingColumnError",
    "Sources",
    "load_sources",
    "read_stored",
    "read_table",
    "replace_table",
    "run_folder",
    "scratch_root",
    "table_path",
]
