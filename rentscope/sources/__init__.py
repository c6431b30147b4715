"""Table access: reading inputs, writing layered tables, work folders."""

from rentscope.sources.schemas import INPUT_SCHEMAS, conform_schema
from rentscope.sources.tables import (
    INPUT_TABLES,
    read_boundaries_csv,
    read_table,
    table_path,
    write_table,
    read_written,
    materialize_once,
)
from rentscope.sources.workdir import work_root, new_run_dir

__all__ = [
    "INPUT_SCHEMAS",
    "INPUT_TABLES",
    "conform_schema",
    "read_boundaries_csv",
    "read_table",
    "table_path",
    "write_table",
    "read_written",
    "materialize_once",
    "work_root",
    "new_run_dir",
]
