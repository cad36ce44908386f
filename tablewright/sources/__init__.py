"""Readers, writers, API payload landing, database tables and output audits."""

from tablewright.sources.files import (
    audit_written,
    flatten_structs,
    footprint,
    read_by_suffix,
    read_csv,
    read_json_flatten,
    read_parquet,
    shape_of,
    write_by_suffix,
    write_csv,
    write_outputs,
    write_parquet,
)

__all__ = [
    "audit_written",
    "flatten_structs",
    "footprint",
    "read_by_suffix",
    "read_csv",
    "read_json_flatten",
    "read_parquet",
    "shape_of",
    "write_by_suffix",
    "write_csv",
    "write_outputs",
    "write_parquet",
]
