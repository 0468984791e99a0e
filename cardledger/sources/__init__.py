"""Readers of the inputs and the versioned table store the jobs write to."""

from cardledger.sources.feed import (
    read_csv_inferred,
    read_csv_raw,
    read_csv_typed,
    read_input,
    write_csv_landing,
)
from cardledger.sources.snapshots import (
    append_to_table,
    ensure_table,
    has_tag,
    read_table,
    replace_table,
    table_exists,
    table_profile,
)
from cardledger.sources.workspace import new_run_dir, shared_dir

__all__ = [
    "append_to_table",
    "ensure_table",
    "has_tag",
    "new_run_dir",
    "read_csv_inferred",
    "read_csv_raw",
    "read_csv_typed",
    "read_input",
    "read_table",
    "replace_table",
    "shared_dir",
    "table_exists",
    "table_profile",
    "write_csv_landing",
]
