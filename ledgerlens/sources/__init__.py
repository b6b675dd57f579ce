"""Sources and sinks: declared schemas, validated reads, CSV loads, table writes, calendars."""

from ledgerlens.sources.calendar import day_spine, month_spine
from ledgerlens.sources.readers import (
    SchemaMismatch,
    Sources,
    load_csv,
    load_sources,
    read_jdbc_source,
    read_source,
    validate_schema,
)
from ledgerlens.sources.sinks import (
    materialize_table,
    materialize_view,
    replace_jdbc_table,
    replace_table,
    run_dir,
    shared_dir,
)

__all__ = [
    "SchemaMismatch",
    "Sources",
    "day_spine",
    "load_csv",
    "load_sources",
    "materialize_table",
    "materialize_view",
    "month_spine",
    "read_jdbc_source",
    "read_source",
    "replace_jdbc_table",
    "replace_table",
    "run_dir",
    "shared_dir",
    "validate_schema",
]
