"""Reading raw extracts and writing, publishing and reloading clean tables."""

from loanbook.sources.raw import RawTables, read_raw, read_raw_tables
from loanbook.sources.workspace import work_dir

__all__ = ["RawTables", "read_raw", "read_raw_tables", "work_dir"]
