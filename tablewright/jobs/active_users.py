"""Exact numbers of active users over any range of days, from bitmaps kept per day.

Every user gets a number once. A day is stored as bitmaps over these numbers,
each for a block of 32,768 users, so counting the users of many days means
joining bitmaps by a bitwise or; the log itself is not read again. Adding rows
twice, late or in any order changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.logs import load_logs
from tablewright.plans.workspace import scratch_dir
from tablewright.sources.files import path_exists

PERIODS = (1, 7, 30)
# Numbers given out by one run lie in blocks of this size, one block per task.
BLOCK = 1 << 33


def add_requests(spark: SparkSession, logs: DataFrame, store_dir: str) -> None:
    """Add log rows (timestamp and user_id) to the store; rows without a user only count as dates."""
    seen = logs.select(F.to_date("timestamp").alias("day"), "user_id").distinct().persist()
    try:
        users = seen.where("user_id is not null").select("user_id").distinct()
        first = 0
        if path_exists(spark, f"{store_dir}/users"):
            known = spark.read.parquet(f"{store_dir}/users")
            users = users.join(known, "user_id", "left_anti")
            first = ((known.agg(F.max("number")).first()[0] or 0) // BLOCK + 1) * BLOCK
        (users.select("user_id", (F.monotonically_increasing_id() + F.lit(first)).alias("number"))
         .write.mode("append").parquet(f"{store_dir}/users"))
        # A number is what the table says: a task that runs again may deal them out differently.
        numbered = seen.join(spark.read.parquet(f"{store_dir}/users"), "user_id")
        (numbered.groupBy("day", F.bitmap_bucket_number("number").alias("block"))
         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users"))
         .write.mode("append").parquet(f"{store_dir}/days"))
        seen.agg(F.min("day").alias("first"), F.max("day").alias("last")).write.mode("append").parquet(f"{store_dir}/dates")
    finally:
        seen.unpersist()


def active_users(spark: SparkSession, store_dir: str, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """day and, for each period of n days, users_nd: the distinct users of that day and the n - 1 before it."""
    days = spark.read.parquet(f"{store_dir}/days")
    out = (spark.read.parquet(f"{store_dir}/dates").agg(F.min("first").alias("first"), F.max("last").alias("last"))
           .where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day")))
    for n in periods:
        until = F.explode(F.sequence("day", F.date_add("day", n - 1))).alias("until")
        count = (days.select(until, "block", "users").groupBy("until", "block").agg(F.bitmap_or_agg("users").alias("users"))
                 .groupBy(F.col("until").alias("day")).agg(F.sum(F.bitmap_count("users")).alias(f"users_{n}d")))
        out = out.join(count, "day", "left")
    return out.select("day", *[F.coalesce(f"users_{n}d", F.lit(0)).cast("bigint").alias(f"users_{n}d") for n in periods])


def active_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per day, week and month up to every date of the request log."""
    store = scratch_dir(spark, "active-users")
    add_requests(spark, load_logs(spark, f"{tables_dir}/server_logs.parquet"), store)
    return active_users(spark, store)


ACTIVE_USERS_SQL = """
WITH seen AS (SELECT DISTINCT timestamp::DATE AS day, user_id FROM server_logs),
dates AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM seen)
SELECT d.day, count(DISTINCT user_id) FILTER (WHERE s.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (WHERE s.day > d.day - 7) AS users_7d, count(DISTINCT user_id) AS users_30d
FROM dates d LEFT JOIN seen s ON s.day <= d.day AND s.day > d.day - 30 GROUP BY d.day
"""
