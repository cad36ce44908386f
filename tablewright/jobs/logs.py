"""Web server request-log analysis.

Nine report outputs answer "how much traffic, of what kind, where do errors
happen and which endpoints are slow": an overall summary, requests by method,
status and endpoint, errors by endpoint, latency per endpoint, the hourly
trend, the latency ranking and the gap between neighbouring ranks. Further
analyses cover daily error rates, approximate daily users, latency
percentiles, top users, user sessions, late-arriving rows and traffic per
endpoint with its spelling variants folded together.

All counts include re-sent copies unless a job says otherwise; endpoints and
methods are compared as exact text. The log is read with a declared schema and
registered as the ``server_logs`` view; :func:`run_log_reports` builds the nine
reports over one persisted scan and writes one CSV folder per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import normalize_path
from tablewright.operators.aggregates import mean_rounded
from tablewright.operators.select import where_compare
from tablewright.operators.windows import sessionize
from tablewright.plans.reports import run_reports
from tablewright.sources.files import read_parquet
from tablewright.streaming.late import split_late_rows

# Declared schema of the landed request log.
# Base-2 logarithm of the buckets of a distinct-user sketch.
SKETCH_SIZE = 14

LOG_SCHEMA = (
    "timestamp TIMESTAMP_NTZ, endpoint STRING, method STRING, status_code INT, response_time_ms BIGINT, "
    "user_id STRING, ip_address STRING, user_agent STRING, received_at TIMESTAMP_NTZ"
)


# Pages a buyer passes, in order.
FUNNEL_PAGES = ("/api/products", "/api/cart", "/api/checkout")


def load_logs(spark: SparkSession, path: str, view: str = "server_logs") -> DataFrame:
    """Read the log with its declared schema and register it as a named view."""
    df = read_parquet(spark, path, LOG_SCHEMA)
    df.createOrReplaceTempView(view)
    return df


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_logs(spark, f"{tables_dir}/server_logs.parquet")


# ---------------------------------------------------------------- report builders

def summary(logs: DataFrame) -> DataFrame:
    """Row count, distinct non-NULL users and endpoints, first and last request time."""
    return logs.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("endpoint").alias("unique_endpoints"),
        F.min("timestamp").alias("first_request"),
        F.max("timestamp").alias("last_request"),
    )


def requests_by(logs: DataFrame, key: str) -> DataFrame:
    """Requests per exact value of ``key`` (NULL forms its own row), most first."""
    return (logs.groupBy(key).agg(F.count(F.lit(1)).alias("total_requests"))
            .orderBy(F.col("total_requests").desc(), F.col(key).asc_nulls_last()))


def requests_by_method(logs: DataFrame) -> DataFrame:
    return requests_by(logs, "method")


def requests_by_status(logs: DataFrame) -> DataFrame:
    return requests_by(logs, "status_code")


def requests_by_endpoint(logs: DataFrame) -> DataFrame:
    return requests_by(logs, "endpoint")


def errors_by_endpoint(logs: DataFrame) -> DataFrame:
    """Requests with status 400 or above per endpoint; endpoints without errors are absent."""
    return (where_compare(logs, "status_code", ">=", 400).groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("total_errors"))
            .orderBy(F.col("total_errors").desc(), "endpoint"))


def endpoint_latency(logs: DataFrame) -> DataFrame:
    """Requests, mean (exactly rounded, 2 places) and max response time per endpoint, slowest first."""
    return (logs.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("total_requests"),
        mean_rounded("response_time_ms").alias("avg_response_time_ms"),
        F.max("response_time_ms").alias("max_response_time_ms"),
    ).orderBy(F.col("avg_response_time_ms").desc_nulls_last(), "endpoint"))


def hourly_trend(logs: DataFrame) -> DataFrame:
    """Requests and mean response time per hour of day, all dates pooled."""
    return (logs.groupBy(F.hour("timestamp").cast("int").alias("request_hour")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        mean_rounded("response_time_ms").alias("avg_response_time_ms"),
    ).orderBy("request_hour"))


def endpoint_rank(logs: DataFrame) -> DataFrame:
    """Latency per endpoint with ``RANK`` over the rounded mean, slowest first, NULL means last.

    The window runs over one row per endpoint (an aggregate whose size is the
    number of distinct endpoints, not the number of requests).
    """
    w = Window.orderBy(F.col("avg_response_time_ms").desc_nulls_last())
    return (endpoint_latency(logs).withColumn("performance_rank", F.rank().over(w).cast("int"))
            .orderBy("performance_rank", "endpoint"))


def endpoint_rank_gap(logs: DataFrame) -> DataFrame:
    """Each ranked endpoint's mean against the endpoint ranked just before it."""
    w = Window.orderBy("performance_rank", "endpoint")
    ranked = endpoint_rank(logs).drop("max_response_time_ms")
    prev = F.lag("avg_response_time_ms").over(w)
    return (ranked.withColumn("previous_avg_response_time", prev)
            .withColumn("difference_vs_previous",
                        F.col("avg_response_time_ms") - F.col("previous_avg_response_time"))
            .orderBy("performance_rank", "endpoint"))


# Report name -> builder, in the order the reports are written.
REPORTS = {
    "summary": summary,
    "requests_by_method": requests_by_method,
    "requests_by_status": requests_by_status,
    "requests_by_endpoint": requests_by_endpoint,
    "errors_by_endpoint": errors_by_endpoint,
    "endpoint_latency": endpoint_latency,
    "hourly_trend": hourly_trend,
    "endpoint_rank": endpoint_rank,
    "endpoint_rank_gap": endpoint_rank_gap,
}


def run_log_reports(spark: SparkSession, logs_path: str, out_dir: str) -> dict[str, str]:
    """Entry point: load the log once and write all nine reports, one CSV folder each."""
    return run_reports(load_logs(spark, logs_path), REPORTS, out_dir)


# ---------------------------------------------------------------- further analyses

def requests_by_normalized_endpoint(logs: DataFrame) -> DataFrame:
    """Requests per endpoint with its spelling variants folded together (case, trailing slash,
    query string), and how many raw spellings each one had."""
    return (logs.groupBy(normalize_path("endpoint").alias("endpoint")).agg(
        F.count(F.lit(1)).alias("total_requests"), F.count_distinct("endpoint").alias("variants"))
        .orderBy(F.col("total_requests").desc(), "endpoint"))


def checkout_funnel(logs: DataFrame, pages: tuple[str, str, str] = FUNNEL_PAGES) -> DataFrame:
    """Users by day of their first product view, and how many went on to the cart and then to checkout.

    Copies are merged first, so a user has at most one row per page and second;
    the windows have no order and spill, which keeps even a crawler's task small.
    """
    time, user = F.col("timestamp"), Window.partitionBy("user_id")
    visits = (logs.where(F.col("user_id").isNotNull()).select("user_id", "timestamp", normalize_path("endpoint").alias("page"))
              .where(F.col("page").isin(*pages)).distinct())
    steps = (visits.withColumn("viewed", F.min(F.when(F.col("page") == pages[0], time)).over(user))
             .withColumn("in_cart", F.min(F.when((F.col("page") == pages[1]) & (time >= F.col("viewed")), time)).over(user))
             .withColumn("paid", F.min(F.when((F.col("page") == pages[2]) & (time >= F.col("in_cart")), time)).over(user)))
    seconds = (F.col("paid") - F.col("viewed")).cast("interval second").cast("decimal(18,6)").cast("double")
    return (steps.where((F.col("page") == pages[0]) & (time == F.col("viewed")))
            .groupBy(F.col("viewed").cast("date").alias("day")).agg(
                F.count(F.lit(1)).alias("viewers"), F.count("in_cart").alias("cart_users"),
                F.count("paid").alias("checkout_users"), F.avg(seconds / 3600).alias("avg_hours_to_checkout")))


def daily_error_rate(logs: DataFrame) -> DataFrame:
    """Requests, server errors (status >= 500) and their ratio per day and endpoint."""
    return (logs.groupBy(F.to_date("timestamp").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 500).alias("server_errors"),
    ).withColumn("error_rate", F.col("server_errors") / F.col("requests")))


def daily_user_sketches(logs: DataFrame) -> DataFrame:
    """Requests and a mergeable sketch of the distinct users per day, for days that are counted in parts."""
    return logs.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"))


def combine_user_sketches(parts: DataFrame) -> DataFrame:
    """Requests and approximate distinct users per day from any number of sketch tables put together."""
    return parts.groupBy("day").agg(
        F.sum("requests").alias("requests"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).cast("bigint").alias("approx_users"))


def daily_unique_users_approx(logs: DataFrame) -> DataFrame:
    """Exact requests and approximate distinct users per day (standard error below 1%)."""
    return combine_user_sketches(daily_user_sketches(logs))


def latency_percentiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 response time per endpoint (rank error below 1/accuracy)."""
    timed = logs.where(F.col("response_time_ms").isNotNull())
    return timed.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    ).select("endpoint", "n", *[F.col("_p")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def top_users(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most requests, ties by user id; a bounded top-k, not a full sort."""
    counts = logs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("requests").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "requests")


def user_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user over the distinct requests with a user id."""
    distinct = logs.where(F.col("user_id").isNotNull()).dropDuplicates()
    return sessionize(distinct, "user_id", "timestamp", gap_minutes)


def late_rows(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(late, on_time)``: rows more than an hour behind what had already arrived."""
    return split_late_rows(logs, "timestamp", "received_at")


def quarantine_late_rows(spark: SparkSession, logs_path: str, quarantine_dir: str, reporting_dir: str) -> None:
    """Write late rows to a quarantine table and on-time rows to the reporting table."""
    late, on_time = late_rows(load_logs(spark, logs_path))
    late.write.mode("overwrite").parquet(quarantine_dir)
    on_time.write.mode("overwrite").parquet(reporting_dir)


# ---------------------------------------------------------------- queries over a tables folder

def summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary(_logs(spark, tables_dir))


def requests_by_method_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by_method(_logs(spark, tables_dir))


def requests_by_status_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by_status(_logs(spark, tables_dir))


def requests_by_endpoint_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by_endpoint(_logs(spark, tables_dir))


def errors_by_endpoint_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return errors_by_endpoint(_logs(spark, tables_dir))


def endpoint_latency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoint_latency(_logs(spark, tables_dir))


def hourly_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_trend(_logs(spark, tables_dir))


def endpoint_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoint_rank(_logs(spark, tables_dir))


def endpoint_rank_gap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoint_rank_gap(_logs(spark, tables_dir))


def requests_by_normalized_endpoint_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by_normalized_endpoint(_logs(spark, tables_dir))


def checkout_funnel_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout_funnel(_logs(spark, tables_dir))


def daily_error_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_error_rate(_logs(spark, tables_dir))


def daily_unique_users_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_unique_users_approx(_logs(spark, tables_dir))


def latency_percentiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_percentiles(_logs(spark, tables_dir))


def top_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users(_logs(spark, tables_dir))


def user_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(_logs(spark, tables_dir))


def late_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows(_logs(spark, tables_dir))[0]


# ---------------------------------------------------------------- expected-result SQL (DuckDB dialect)

# Exact half-away-from-zero rounding of a non-negative integer mean to 2 places.
_ROUNDED_MEAN = ("CASE WHEN count(response_time_ms) > 0 THEN "
                 "((200 * sum(response_time_ms) + count(response_time_ms)) // (2 * count(response_time_ms)))::DOUBLE"
                 " / 100 END")

SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_requests, count(DISTINCT user_id)::BIGINT AS unique_users,
       count(DISTINCT endpoint)::BIGINT AS unique_endpoints, min(timestamp) AS first_request,
       max(timestamp) AS last_request
FROM server_logs
"""

REQUESTS_BY_METHOD_SQL = """
SELECT method, count(*)::BIGINT AS total_requests FROM server_logs GROUP BY method ORDER BY total_requests DESC
"""

REQUESTS_BY_STATUS_SQL = """
SELECT status_code, count(*)::BIGINT AS total_requests FROM server_logs GROUP BY status_code
ORDER BY total_requests DESC
"""

REQUESTS_BY_ENDPOINT_SQL = """
SELECT endpoint, count(*)::BIGINT AS total_requests FROM server_logs GROUP BY endpoint ORDER BY total_requests DESC
"""

ERRORS_BY_ENDPOINT_SQL = """
SELECT endpoint, count(*)::BIGINT AS total_errors FROM server_logs WHERE status_code >= 400
GROUP BY endpoint ORDER BY total_errors DESC
"""

ENDPOINT_LATENCY_SQL = f"""
SELECT endpoint, count(*)::BIGINT AS total_requests, {_ROUNDED_MEAN} AS avg_response_time_ms,
       max(response_time_ms) AS max_response_time_ms
FROM server_logs GROUP BY endpoint ORDER BY avg_response_time_ms DESC NULLS LAST
"""

HOURLY_TREND_SQL = f"""
SELECT hour(timestamp)::INT AS request_hour, count(*)::BIGINT AS total_requests,
       {_ROUNDED_MEAN} AS avg_response_time_ms
FROM server_logs GROUP BY 1 ORDER BY 1
"""

ENDPOINT_RANK_SQL = f"""
WITH latency AS ({ENDPOINT_LATENCY_SQL})
SELECT *, (rank() OVER (ORDER BY avg_response_time_ms DESC NULLS LAST))::INT AS performance_rank
FROM latency ORDER BY performance_rank
"""

ENDPOINT_RANK_GAP_SQL = f"""
WITH ranked AS ({ENDPOINT_RANK_SQL}),
gap AS (
  SELECT endpoint, total_requests, avg_response_time_ms, performance_rank,
         lag(avg_response_time_ms) OVER (ORDER BY performance_rank, endpoint) AS previous_avg_response_time
  FROM ranked)
SELECT *, avg_response_time_ms - previous_avg_response_time AS difference_vs_previous FROM gap
"""

REQUESTS_BY_NORMALIZED_ENDPOINT_SQL = r"""
SELECT regexp_replace(regexp_replace(lower(endpoint), '\?.*$', ''), '(.)/+$', '\1') AS endpoint,
       count(*)::BIGINT AS total_requests, count(DISTINCT endpoint)::BIGINT AS variants
FROM server_logs GROUP BY 1 ORDER BY total_requests DESC
"""

CHECKOUT_FUNNEL_SQL = """
WITH v AS (SELECT user_id, timestamp AS t, rtrim(split_part(lower(endpoint), '?', 1), '/') AS page
           FROM server_logs WHERE user_id IS NOT NULL),
a AS (SELECT user_id, min(t) AS t1 FROM v WHERE page = '/api/products' GROUP BY 1),
b AS (SELECT user_id, min(t) AS t2 FROM v JOIN a USING (user_id) WHERE page = '/api/cart' AND t >= t1 GROUP BY 1),
c AS (SELECT user_id, min(t) AS t3 FROM v JOIN b USING (user_id) WHERE page = '/api/checkout' AND t >= t2 GROUP BY 1)
SELECT t1::DATE AS day, count(*) AS viewers, count(t2) AS cart_users, count(t3) AS checkout_users,
       avg(epoch(t3 - t1) / 3600) AS avg_hours_to_checkout
FROM a LEFT JOIN b USING (user_id) LEFT JOIN c USING (user_id) GROUP BY 1
"""

DAILY_ERROR_RATE_SQL = """
SELECT timestamp::DATE AS day, endpoint, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code >= 500)::BIGINT AS server_errors,
       (count(*) FILTER (WHERE status_code >= 500))::DOUBLE / count(*) AS error_rate
FROM server_logs GROUP BY 1, 2
"""

TOP_USERS_SQL = """
WITH c AS (SELECT user_id, count(*)::BIGINT AS requests FROM server_logs WHERE user_id IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY requests DESC, user_id))::INT AS rank, user_id, requests
FROM c ORDER BY requests DESC, user_id LIMIT 10
"""

USER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM server_logs WHERE user_id IS NOT NULL),
g AS (
  SELECT user_id, timestamp,
         CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp > lag(timestamp) OVER w + INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS s
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
n AS (
  SELECT user_id, timestamp,
         sum(s) OVER (PARTITION BY user_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS session_number
  FROM g)
SELECT user_id, session_number::INT AS session_number, min(timestamp) AS session_start,
       max(timestamp) AS session_end, count(*)::BIGINT AS requests
FROM n GROUP BY 1, 2
"""

LATE_ROWS_SQL = """
WITH a AS (SELECT received_at, max(timestamp) AS mx FROM server_logs GROUP BY 1),
p AS (SELECT received_at,
             max(mx) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM a)
SELECT l.* FROM server_logs l JOIN p USING (received_at)
WHERE l.timestamp < p.seen - INTERVAL 1 HOUR
"""
