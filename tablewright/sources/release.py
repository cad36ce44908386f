"""Several outputs published as one.

A release writes all its outputs into a folder of its own that no reader looks
at. Its last step adds the list of outputs to the manifest, in one file that
appears whole or not at all. Readers go by the newest list in the manifest, so
they see all outputs of one run or all of the run before, also while a run is
going on and after one has failed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.files import read_csv, read_parquet, write_csv, write_parquet

MANIFEST = "release STRING, output STRING, format STRING, path STRING, rows BIGINT"


class Release:
    """Outputs of one run under ``out_dir``, invisible until :meth:`publish`."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark, self.out_dir = spark, out_dir.rstrip("/")
        self.name = f"{time.time_ns():020}-{uuid.uuid4().hex[:8]}"
        self.outputs: list[tuple[str, str, str, str, int]] = []

    def path(self, output: str, fmt: str) -> str:
        return f"{self.out_dir}/releases/{self.name}/{output}.{fmt}"

    def add(self, output: str, fmt: str, written: DataFrame) -> None:
        """List an output that lies at its :meth:`path`; ``written`` is what is read back from there."""
        self.outputs.append((self.name, output, fmt, self.path(output, fmt), written.count()))

    def write(self, output: str, fmt: str, df: DataFrame) -> DataFrame:
        """Write an output as CSV or Parquet and return what is read back."""
        path = self.path(output, fmt)
        back = (read_csv(self.spark, write_csv(df, path), df.schema) if fmt == "csv"
                else read_parquet(self.spark, write_parquet(df, path)))
        self.add(output, fmt, back)
        return back

    def publish(self) -> DataFrame:
        """Make all outputs visible at once; returns output, format and rows of each."""
        listed = self.spark.createDataFrame(self.outputs, MANIFEST)
        listed.coalesce(1).write.mode("append").parquet(f"{self.out_dir}/manifest")
        return listed.select("output", "format", "rows")


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Output, format, path and rows of the newest release."""
    manifest = read_parquet(spark, f"{out_dir.rstrip('/')}/manifest", MANIFEST)
    newest = manifest.agg(F.max("release")).first()[0]
    return manifest.where(F.col("release") == newest).drop("release")


def read_published(spark: SparkSession, out_dir: str, output: str, fmt: str, schema: T.StructType | str | None = None
                   ) -> DataFrame:
    """One output of the newest release."""
    row = published(spark, out_dir).where((F.col("output") == output) & (F.col("format") == fmt)).first()
    if row is None:
        raise FileNotFoundError(f"no published output {output} ({fmt}) in {out_dir}")
    return read_csv(spark, row.path, schema) if fmt == "csv" else read_parquet(spark, row.path, schema)
