"""JSON API payloads: fetch in parallel, land untouched, parse the landed copy.

A table of requests becomes a table of response bodies: each task fetches the
requests of its partition through a *transport* (a function ``(url, timeout)
-> text``). Timeouts, HTTP errors and connection errors are not retried; they
fail the task and so abort the run. Bodies are landed as JSON text, many of them
end to end in one file with a table of their places, so the number of files
follows the bytes and not the requests. Every later step parses the landed copy,
so re-running an action never calls the API again.
"""

from __future__ import annotations

import math
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.plans.workspace import scratch_dir

# Seconds a request may take before it fails the run.
DEFAULT_TIMEOUT = 30
# Bytes of bodies that share a file; a longer body makes its file as much longer.
PACK_BYTES = 32 * 1024 * 1024
# Characters of bodies that a task holds before it hands them on.
FETCHED_BYTES = 4 * 1024 * 1024

Transport = Callable[[str, float], str]


def http_transport(url: str, timeout: float) -> str:
    """GET ``url`` and return the body as UTF-8 text; any error propagates."""
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read().decode("utf-8")


def fetch_batches(requests: Iterator[pa.RecordBatch], transport: Transport, timeout: float) -> Iterator[pa.RecordBatch]:
    """Ids and bodies of batches of ids and addresses, handed on whenever about ``FETCHED_BYTES`` have come in."""
    for batch in requests:
        first, bodies, held = 0, [], 0
        for i, url in enumerate(batch.column(1)):
            bodies.append(transport(url.as_py(), timeout))
            held += len(bodies[-1])
            if held >= FETCHED_BYTES or i + 1 == batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(bodies)), pa.array(bodies, pa.string())],
                                                 names=[batch.schema.names[0], "body"])
                first, bodies, held = i + 1, [], 0


def fetch_payloads(requests: DataFrame, transport: Transport = http_transport, timeout: float = DEFAULT_TIMEOUT,
                   id_col: str = "payload_id", url_col: str = "url") -> DataFrame:
    """``(payload_id, body)`` for every ``(payload_id, url)`` request, fetched inside the tasks."""
    schema = T.StructType([T.StructField(id_col, requests.schema[id_col].dataType), T.StructField("body", T.StringType())])
    return requests.select(id_col, url_col).mapInArrow(lambda batches: fetch_batches(batches, transport, timeout), schema)


def land_payloads(payloads: DataFrame, landing_dir: str, id_col: str = "payload_id", pack_bytes: int = PACK_BYTES) -> str:
    """Write all bodies unchanged to text files of about ``pack_bytes`` under ``landing_dir``.

    ``landing_dir/places`` tells for each payload its file, first byte and number
    of bytes. Answers are written down as they come in, so each is fetched once.
    """
    spark = payloads.sparkSession
    fetched = f"{scratch_dir(spark, 'fetched')}/answers"
    (payloads.select(F.monotonically_increasing_id().alias("n"), F.col(id_col).alias("payload_id"), "body")
     .write.parquet(fetched))
    answers = spark.read.parquet(fetched)
    size = F.octet_length("body").cast("bigint")
    packs = max(1, math.ceil((answers.agg(F.sum(size)).first()[0] or 0) / pack_bytes))
    answers = answers.withColumn("pack", F.pmod(F.xxhash64("n"), F.lit(packs)).cast("int"))
    before = Window.partitionBy("pack").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    (answers.select("n", "payload_id", "pack", size.alias("length"))
     .select("payload_id", "pack", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("first"), "length")
     .write.mode("overwrite").parquet(f"{landing_dir}/places"))
    (answers.groupBy("pack").agg(F.array_sort(F.collect_list(F.struct("n", "body"))).alias("held"))
     .select("pack", F.array_join(F.col("held.body"), "").alias("value"))
     .write.mode("overwrite").partitionBy("pack").text(f"{landing_dir}/bodies"))
    return landing_dir


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """``(payload_id, body)`` of every landed payload, cut out of its file byte for byte."""
    places = spark.read.parquet(f"{landing_dir}/places")
    files = spark.read.text(f"{landing_dir}/bodies", wholetext=True)
    if "pack" not in files.columns:  # nothing was landed
        return places.select("payload_id", F.lit(None).cast("string").alias("body"))
    files = files.select("pack", F.col("value").cast("binary").alias("bytes"))
    places = places.groupBy("pack").agg(F.collect_list(F.struct("payload_id", "first", "length")).alias("places"))
    cut = F.transform("places", lambda p: F.struct(p["payload_id"].alias("payload_id"), F.substring(
        F.col("bytes"), (p["first"] + 1).cast("int"), p["length"].cast("int")).cast("string").alias("body")))
    return files.join(places, "pack").select(F.explode(cut).alias("landed")).select("landed.*")


def audit_landed(payloads: DataFrame, landed: DataFrame, id_col: str = "payload_id") -> DataFrame:
    """Per payload: bytes fetched and landed, the landed copy's SHA-256, and whether every byte agrees.

    A payload without a landed copy has NULL sizes and hash and is not identical.
    """
    copy = landed.select(F.col("payload_id").cast(payloads.schema[id_col].dataType).alias(id_col),
                         F.col("body").cast("binary").alias("copy"))
    body = F.col("body").cast("binary")
    return payloads.join(copy, id_col, "left").select(
        id_col, F.octet_length(body).cast("bigint").alias("fetched_bytes"),
        F.octet_length("copy").cast("bigint").alias("landed_bytes"), F.sha2("copy", 256).alias("landed_sha256"),
        F.coalesce(body == F.col("copy"), F.lit(False)).alias("identical"))


def parse_records(landed: DataFrame, array_schema: T.ArrayType) -> DataFrame:
    """One row per record of each landed JSON array, parsed with a declared schema."""
    parsed = landed.select("payload_id", F.explode(F.from_json("body", array_schema)).alias("r"))
    return parsed.select("payload_id", "r.*")


def require_arrays(landed: DataFrame) -> None:
    """Fail unless every landed body is a JSON array; the error names some that are not."""
    wrong = [r["payload_id"] for r in landed.where(F.json_array_length("body").isNull()).select("payload_id").take(5)]
    if wrong:
        raise ValueError(f"answers that are no JSON array, for example those of requests {wrong}")
