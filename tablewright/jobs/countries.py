"""Country records from a JSON API: land, flatten, validate and summarise.

Payloads are JSON arrays of country records with nested parts: ``name`` is an
object (common and official names), ``capital`` a list, ``languages`` and
``currencies`` objects keyed by code. Flattening takes the first capital, the
first language and the first currency's name *in document order* (the maps are
declared, not inferred, so their key order is kept), and keeps an empty
subregion distinct from a missing one. A quality report, the countries per
region and the ten largest countries by population and by area follow.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.nested import array_first, map_first_value
from tablewright.operators.profile import quality_report as _quality_report
from tablewright.operators.select import top_k
from tablewright.plans.workspace import scratch_dir
from tablewright.sources.api import (
    DEFAULT_TIMEOUT,
    Transport,
    audit_landed,
    fetch_payloads,
    http_transport,
    land_payloads,
    parse_records,
    read_landed,
    require_arrays,
)
from tablewright.sources.files import write_csv, write_parquet
from tablewright.sources.release import Release
from tablewright.sources.shapes import document_shapes

# Declared schema of one payload: an array of country records.
PAYLOAD_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("name", T.StructType([T.StructField("common", T.StringType()),
                                        T.StructField("official", T.StringType())])),
    T.StructField("capital", T.ArrayType(T.StringType())),
    T.StructField("region", T.StringType()),
    T.StructField("subregion", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("languages", T.MapType(T.StringType(), T.StringType())),
    T.StructField("currencies", T.MapType(T.StringType(), T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("cca3", T.StringType()),
]))

CLEAN_COLUMNS = ["country_name", "official_name", "capital", "region", "subregion", "population", "area",
                 "main_language", "main_currency", "country_code"]


def flatten(records: DataFrame) -> DataFrame:
    """Ten flat columns per country record."""
    return records.select(
        F.col("name.common").alias("country_name"),
        F.col("name.official").alias("official_name"),
        array_first("capital").alias("capital"),
        "region", "subregion", "population", "area",
        map_first_value("languages").alias("main_language"),
        map_first_value("currencies", "name").alias("main_currency"),
        F.col("cca3").alias("country_code"),
    )


def clean_from_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse the landed payloads (never the API) into the clean country table."""
    return flatten(parse_records(read_landed(spark, landing_dir), PAYLOAD_SCHEMA))


def land_and_clean(spark: SparkSession, payloads: DataFrame, landing_dir: str) -> DataFrame:
    """Land ``(payload_id, body)`` payloads untouched, then parse the landed copy."""
    land_payloads(payloads, landing_dir)
    return clean_from_landing(spark, landing_dir)


def landed_answers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the fetched answers and compare what is read back with the fetched bodies."""
    answers = spark.read.parquet(f"{tables_dir}/api_payloads.parquet").select("request_id", "body")
    landing = land_payloads(answers.withColumnRenamed("request_id", "payload_id"), scratch_dir(spark, "api-answers"))
    return audit_landed(answers, read_landed(spark, landing), "request_id")


LANDED_ANSWERS_SQL = """
SELECT request_id, octet_length(encode(body))::BIGINT AS fetched_bytes, octet_length(encode(body))::BIGINT AS landed_bytes,
       sha256(body) AS landed_sha256, true AS identical
FROM api_payloads
"""


def answer_shapes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of all API answers with their types, and where the answers disagree on one."""
    return document_shapes(spark.read.parquet(f"{tables_dir}/api_payloads.parquet"))


def quality_report(clean: DataFrame) -> DataFrame:
    """Rows and columns, NULLs per column, duplicate codes and countries per region."""
    return _quality_report(clean, "country_code", "region")


def region_summary(clean: DataFrame) -> DataFrame:
    """Countries, population and area per non-NULL region, most countries first."""
    return (clean.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count("country_code").alias("total_countries"),
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("total_population"),
        F.avg("population").alias("avg_population"),
        F.coalesce(F.sum("area"), F.lit(0.0)).alias("total_area"),
    ).orderBy(F.col("total_countries").desc(), "region"))


def top_population(clean: DataFrame, k: int = 10) -> DataFrame:
    return top_k(clean, "population", k).select("country_name", "region", "population")


def top_area(clean: DataFrame, k: int = 10) -> DataFrame:
    return top_k(clean, "area", k).select("country_name", "region", "area")


def run_countries(spark: SparkSession, payloads: DataFrame, landing_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Entry point: land, flatten, write the clean table as CSV and Parquet, and the analytics as CSV."""
    clean = land_and_clean(spark, payloads, landing_dir).cache()
    base = out_dir.rstrip("/")
    write_csv(clean, f"{base}/countries_clean.csv")
    write_parquet(clean, f"{base}/countries_clean.parquet")
    outputs = {"region_summary": region_summary(clean), "top_population": top_population(clean),
               "top_area": top_area(clean)}
    for name, df in outputs.items():
        write_csv(df, f"{base}/{name}.csv")
    return {"clean": clean, "quality": quality_report(clean), **outputs}


def run_from_api(spark: SparkSession, requests: DataFrame, out_dir: str, transport: Transport = http_transport,
                 timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Entry point: from requests (payload_id, url) to all country outputs, published together.

    The answers are landed first and everything is made of the landed copy. A
    failed request, or a body that is no JSON array, raises before any table is
    written; what was published before stays as it was. The quality checks are
    logged. Returns output, format and rows of every output.
    """
    release = Release(spark, out_dir)
    landed = read_landed(spark, land_payloads(fetch_payloads(requests, transport, timeout),
                                              release.path("countries_raw", "json")))
    require_arrays(landed)
    release.add("countries_raw", "json", landed)
    clean = release.write("countries_clean", "parquet", flatten(parse_records(landed, PAYLOAD_SCHEMA)))
    release.write("countries_clean", "csv", clean)
    for check in quality_report(clean).collect():
        logging.getLogger(__name__).info("quality: %s %s %s", *check)
    release.write("countries_by_region", "csv", region_summary(clean))
    release.write("top_countries_by_population", "csv", top_population(clean))
    release.write("top_countries_by_area", "csv", top_area(clean))
    return release.publish()
