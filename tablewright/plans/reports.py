"""Run a set of named report outputs over one shared, persisted input."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tablewright.sources.files import write_outputs


def run_reports(source: DataFrame, builders: Mapping[str, Callable[[DataFrame], DataFrame]], out_dir: str,
                fmt: str = "csv") -> dict[str, str]:
    """Build every named report from ``source`` and write one folder per report.

    The source is persisted (memory, spilling to disk) for the duration of the
    writes, so the raw files are scanned once rather than once per report.
    """
    shared = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_outputs({name: build(shared) for name, build in builders.items()}, out_dir, fmt)
    finally:
        shared.unpersist()
