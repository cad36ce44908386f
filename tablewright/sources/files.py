"""File readers and writers with explicit schemas and faithful CSV settings.

CSV is written so that it reads back unchanged: quotes are doubled (not
backslash-escaped), leading and trailing spaces are kept, NULL is written as
nothing and empty text as ``""`` so the two stay distinct, and values may span
lines. Outputs are directories of part files, as Spark writes them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writer options that make CSV round trips exact.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

# Reader options matching CSV_WRITE_OPTIONS. An unquoted empty field is NULL
# and a quoted one empty text: the parser hands unquoted empty fields over as
# ``nullValue``, so it is set to a control character no text field holds.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

# File suffixes and the Spark format each one selects.
SUFFIX_FORMATS = {".csv": "csv", ".parquet": "parquet"}


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Parquet with an optional declared schema (columns are pruned and filters pushed to the scan)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             null_tokens: tuple[str, ...] = (), multi_line: bool = True) -> DataFrame:
    """CSV with a header. A declared schema avoids an inference pass over the data.

    With ``multi_line`` a quoted field may hold line breaks, and one task reads
    each file; without it large files are split among tasks.

    ``null_tokens`` (such as ``NA``) are read as NULL in string columns.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if null_tokens:
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        df = df.withColumns({c: F.when(F.col(c).isin(list(null_tokens)), None).otherwise(F.col(c))
                             for c in strings})
    return df


def read_csv_table(spark: SparkSession, path: str, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a CSV and register it as the named (replaceable) view ``name`` for SQL queries."""
    df = read_csv(spark, path, schema)
    df.createOrReplaceTempView(name)
    return df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV with a header into the directory ``path`` (replacing it by default)."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> str:
    """Parquet into the directory ``path``, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def format_for(path: str) -> str:
    """Spark format for a path's suffix; any other suffix is an error naming it."""
    suffix = os.path.splitext(path.rstrip("/"))[1].lower()
    if suffix not in SUFFIX_FORMATS:
        raise ValueError(f"unsupported file suffix {suffix!r} for {path}; expected one of {sorted(SUFFIX_FORMATS)}")
    return SUFFIX_FORMATS[suffix]


def read_by_suffix(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV or Parquet chosen by the suffix; the suffix is checked before any read.

    A missing path fails with Spark's own error.
    """
    fmt = format_for(path)
    return read_csv(spark, path, schema) if fmt == "csv" else read_parquet(spark, path, schema)


def write_by_suffix(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write CSV or Parquet chosen by the suffix; other suffixes fail before writing."""
    fmt = format_for(path)
    return write_csv(df, path, mode) if fmt == "csv" else write_parquet(df, path, mode)


def flatten_columns(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """``(path, dotted_name)`` for every leaf; nested structs are walked, arrays kept whole."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = f"{prefix}`{f.name}`" if not prefix else f"{prefix}.`{f.name}`"
        name = f.name if not prefix else f"{prefix.replace('`', '')}.{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(flatten_columns(f.dataType, path))
        else:
            out.append((path, name))
    return out


def flatten_structs(df: DataFrame) -> DataFrame:
    """One column per leaf, named with dots (``a.b.c``); arrays and maps stay whole."""
    return df.select(*[F.col(p).alias(n) for p, n in flatten_columns(df.schema)])


def read_json_flatten(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON documents (one per file, possibly multi-line, in any sub-folder) and flatten nested objects."""
    reader = spark.read.option("multiLine", "true").option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return flatten_structs(reader.json(path))


def write_outputs(outputs: Mapping[str, DataFrame], out_dir: str, fmt: str = "csv") -> dict[str, str]:
    """Write each named result into its own directory ``out_dir/name`` (CSV with header by default)."""
    written = {}
    for name, df in outputs.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        written[name] = write_csv(df, path) if fmt == "csv" else write_parquet(df, path)
    return written


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def audit_written(spark: SparkSession, source: DataFrame, path: str, schema: T.StructType | None = None,
                  fmt: str = "csv") -> DataFrame:
    """Reconcile a written output with the data it was written from.

    One row: row and column counts of both sides, rows missing from and extra in
    the written copy (as multisets, NULLs equal), and ``matches``. Fails when the
    output is absent. The source is computed once (persisted while it is
    compared) and the counts are returned as a one-row table.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"written output is absent: {path}")
    schema = schema or source.schema
    back = read_csv(spark, path, schema) if fmt == "csv" else read_parquet(spark, path, schema)
    shared = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        src = shared.select(*[F.col(f"`{c}`") for c in back.columns])
        source_rows, written_rows = shared.count(), back.count()
        missing, extra = src.exceptAll(back).count(), back.exceptAll(src).count()
    finally:
        shared.unpersist()
    matches = (source_rows == written_rows and len(source.columns) == len(back.columns)
               and missing == 0 and extra == 0)
    return spark.createDataFrame(
        [(source_rows, written_rows, len(source.columns), len(back.columns), missing, extra, matches)],
        "source_rows BIGINT, written_rows BIGINT, source_columns INT, written_columns INT, missing_rows BIGINT, "
        "extra_rows BIGINT, matches BOOLEAN")


def shape_of(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "csv") -> DataFrame:
    """``(rows, columns)`` of a written output, re-read from storage; fails when absent."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"written output is absent: {path}")
    back = read_csv(spark, path, schema) if fmt == "csv" else read_parquet(spark, path, schema)
    return back.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(back.columns)))


def footprint(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Data files and bytes per named output directory (e.g. CSV against Parquet).

    Uses the ``binaryFile`` source selecting only ``path`` and ``length``, so file
    contents are never read; hidden and marker files are excluded.
    """
    parts = []
    for name, path in paths.items():
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select("path", "length"))
        files = files.where(~F.regexp_extract("path", r"([^/]+)$", 1).rlike(r"^[._]"))
        parts.append(files.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
                     .select(F.lit(name).alias("dataset"), "files", F.coalesce("bytes", F.lit(0)).alias("bytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
