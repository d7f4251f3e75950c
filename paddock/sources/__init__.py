"""Sources and sinks: declared-schema readers, Parquet writers, the shared work folder."""

from paddock.sources.readers import (
    CSV_OPTIONS,
    audit_columns,
    read_lap_lines,
    read_source,
    read_sources,
    run_timestamp,
    source_path,
)
from paddock.sources.schemas import (
    DIMENSION_TABLES,
    EVENT_TABLES,
    SOURCE_DDL,
    SOURCE_TABLES,
    source_schema,
)
from paddock.sources.sinks import (
    counts_frame,
    job_folder,
    run_concurrently,
    run_folder,
    shared_root,
    union_all,
    write_counted,
    write_table,
)

__all__ = [
    "CSV_OPTIONS",
    "DIMENSION_TABLES",
    "EVENT_TABLES",
    "SOURCE_DDL",
    "SOURCE_TABLES",
    "audit_columns",
    "counts_frame",
    "job_folder",
    "run_concurrently",
    "write_counted",
    "read_lap_lines",
    "read_source",
    "read_sources",
    "run_folder",
    "run_timestamp",
    "shared_root",
    "source_path",
    "source_schema",
    "union_all",
    "write_table",
]
