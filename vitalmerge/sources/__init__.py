"""Sources and sinks: declared schemas, batch/stream readers, Parquet table writers."""

from .schemas import HOSPITALS, LOAD_RUNS, QUALITY_METRICS, RAW_SCHEMAS, SAFETY_GRADES
from .sinks import append_table, read_table, register_partitioned_table, replace_partitions, write_table
from .tables import (
    read_hospitals,
    read_load_runs,
    read_quality_metrics,
    read_safety_grades,
    read_source,
    stream_source,
    table_path,
)
from .workspace import new_run_dir, shared_dir

__all__ = [
    "HOSPITALS",
    "LOAD_RUNS",
    "QUALITY_METRICS",
    "RAW_SCHEMAS",
    "SAFETY_GRADES",
    "append_table",
    "new_run_dir",
    "read_hospitals",
    "read_load_runs",
    "read_quality_metrics",
    "read_safety_grades",
    "read_source",
    "read_table",
    "register_partitioned_table",
    "replace_partitions",
    "shared_dir",
    "stream_source",
    "table_path",
    "write_table",
]
