"""Supplement study: merge daily health readings with doses, experiments and profiles.

Supplement doses get their experiment name (left join on ``experiment_id``)
and a dose in grams (milligram spellings divided by 1000). Every daily health
reading then joins every dose of the same user and day (or one empty dose),
and the user's profile gives the e-mail and an age band. Days without a dose
are labelled ``No intake``; sleep text such as ``7.5h`` becomes a number and
NaN readings become NULL. Dates are strict ``yyyy-MM-dd``: malformed text
fails the job.

The merged table is checked for NULLs in its required columns (reported, never
dropped) and summarised per experiment, placebo against active dose. The raw
health readings are profiled: NULL/NaN counts, descriptive statistics with
exact quartiles, and equal-width histograms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.functions.numbers import nan_to_null
from tablewright.functions.text import bin_right_closed, convert_milligrams, extract_number
from tablewright.operators.joins import small_side
from tablewright.operators.profile import check_not_null, describe_numeric, histogram, profile_nulls
from tablewright.sources.files import read_parquet

# Declared schemas of the four inputs.
HEALTH_SCHEMA = ("user_id STRING, date STRING, average_heart_rate DOUBLE, average_glucose DOUBLE, "
                 "sleep_hours STRING, activity_level DOUBLE")
USAGE_SCHEMA = ("user_id STRING, date STRING, supplement_name STRING, dosage DOUBLE, dosage_unit STRING, "
                "is_placebo BOOLEAN, experiment_id STRING")
EXPERIMENTS_SCHEMA = "experiment_id STRING, name STRING, description STRING"
PROFILES_SCHEMA = "user_id STRING, email STRING, age DOUBLE"

# Right-closed age bands: upper edges and their labels.
AGE_EDGES = [17, 25, 35, 45, 55, 65]
AGE_LABELS = ["18-25", "26-35", "36-45", "46-55", "56-65"]

# Numeric health readings that are profiled.
READINGS = ["average_heart_rate", "average_glucose", "activity_level"]

# Columns every merged row must have.
REQUIRED = ["user_id", "date", "email"]

MERGED_COLUMNS = ["user_id", "date", "email", "user_age_group", "experiment_name", "supplement_name",
                  "dosage_grams", "is_placebo", "average_heart_rate", "average_glucose", "sleep_hours",
                  "activity_level"]


def load_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Read the four inputs with declared schemas and register each as a named view."""
    tables = {}
    for name, schema in (("user_health", HEALTH_SCHEMA), ("supplement_usage", USAGE_SCHEMA),
                         ("experiments", EXPERIMENTS_SCHEMA), ("user_profiles", PROFILES_SCHEMA)):
        tables[name] = read_parquet(spark, f"{tables_dir}/{name}.parquet", schema)
        tables[name].createOrReplaceTempView(name)
    return tables


def clean_readings(health: DataFrame) -> DataFrame:
    """Daily readings with dates, NaN as NULL and the hours of sleep as a number."""
    return health.select(
        "user_id", parse_date("date").alias("date"),
        *[nan_to_null(c).alias(c) for c in READINGS],
        extract_number("sleep_hours").alias("sleep_hours"))


def merge_daily(health: DataFrame, usage: DataFrame, experiments: DataFrame, profiles: DataFrame) -> DataFrame:
    """The merged daily table (see the module description); rows form a multiset."""
    doses = (usage.withColumn("date", parse_date("date"))
             .join(small_side(experiments.select("experiment_id", F.col("name").alias("experiment_name"))),
                   "experiment_id", "left")
             .select("user_id", "date", "experiment_name", "supplement_name",
                     convert_milligrams("dosage", "dosage_unit").alias("dosage_grams"), "is_placebo"))
    readings = clean_readings(health)
    people = profiles.select("user_id", "email", nan_to_null("age").alias("age"))
    merged = readings.join(doses, ["user_id", "date"], "left").join(people, "user_id", "left")
    return merged.select(
        "user_id", "date", "email",
        bin_right_closed("age", AGE_EDGES, AGE_LABELS, below="Under 18", above="Over 65",
                         missing="Unknown").alias("user_age_group"),
        "experiment_name",
        F.coalesce("supplement_name", F.lit("No intake")).alias("supplement_name"),
        "dosage_grams", "is_placebo", "average_heart_rate", "average_glucose", "sleep_hours", "activity_level")


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return merge_daily(t["user_health"], t["supplement_usage"], t["experiments"], t["user_profiles"])


def required_check(merged: DataFrame) -> DataFrame:
    """NULL counts of the required columns; reports only."""
    return check_not_null(merged, REQUIRED)


def experiment_outcomes(merged: DataFrame) -> DataFrame:
    """Rows, users and mean readings per experiment and placebo flag (NULL flag is its own group)."""
    return merged.where(F.col("experiment_name").isNotNull()).groupBy("experiment_name", "is_placebo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.avg("sleep_hours").alias("avg_sleep_hours"),
        F.avg("average_heart_rate").alias("avg_heart_rate"),
        F.avg("average_glucose").alias("avg_glucose"),
    )


# Readings compared between days with and without a dose, and the names of their changes.
CHANGES = {"sleep_hours": "sleep_change", "average_heart_rate": "heart_rate_change", "average_glucose": "glucose_change"}


def dose_effect(health: DataFrame, usage: DataFrame, experiments: DataFrame) -> DataFrame:
    """Mean change of each reading on dose days against the same people's days without any supplement.

    One row per experiment and placebo flag; every person weighs the same. Sums
    and counts per person and day are all that is joined and shuffled.
    """
    daily = clean_readings(health).groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.struct(F.sum(c).alias("total"), F.count(c).alias("n")).alias(c) for c in CHANGES])
    doses = usage.withColumn("date", parse_date("date")).select("experiment_id", "is_placebo", "user_id", "date").distinct()

    def means(suffix: str) -> list:
        return [F.count("readings").alias(f"days_{suffix}"),
                *[F.try_divide(F.sum(f"{c}.total"), F.sum(f"{c}.n")).alias(f"{c}_{suffix}") for c in CHANGES]]

    free = daily.join(doses.select("user_id", "date"), ["user_id", "date"], "left_anti").groupBy("user_id").agg(*means("free"))
    names = experiments.groupBy("experiment_id").agg(F.min("name").alias("experiment_name"))
    people = (doses.join(small_side(names), "experiment_id").join(daily, ["user_id", "date"], "left")
              .groupBy("experiment_id", "is_placebo", "experiment_name", "user_id").agg(*means("dose"))
              .join(free, "user_id", "left"))
    return people.groupBy("experiment_id", "is_placebo", "experiment_name").agg(
        F.count_if((F.col("days_dose") > 0) & (F.col("days_free") > 0)).alias("users"),
        *[F.avg(F.col(f"{c}_dose") - F.col(f"{c}_free")).alias(change) for c, change in CHANGES.items()])


def dose_effect_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return dose_effect(t["user_health"], t["supplement_usage"], t["experiments"])


DOSE_EFFECT_SQL = r"""
WITH r AS (
    SELECT user_id, date, CASE WHEN NOT isnan(average_heart_rate) THEN average_heart_rate END AS heart,
           CASE WHEN NOT isnan(average_glucose) THEN average_glucose END AS glucose,
           nullif(regexp_extract(sleep_hours, '\d+(\.\d+)?'), '')::DOUBLE AS sleep
    FROM user_health
), f AS (
    SELECT user_id, avg(sleep) AS sleep, avg(heart) AS heart, avg(glucose) AS glucose FROM r
    WHERE NOT EXISTS (SELECT 1 FROM supplement_usage u WHERE u.user_id = r.user_id AND u.date = r.date) GROUP BY user_id
), g AS (SELECT DISTINCT experiment_id, is_placebo, user_id, date FROM supplement_usage),
d AS (
    SELECT experiment_id, is_placebo, user_id, avg(sleep) AS sleep, avg(heart) AS heart, avg(glucose) AS glucose
    FROM g JOIN r USING (user_id, date) GROUP BY ALL
), p AS (
    SELECT experiment_id, is_placebo, count(*) AS users, avg(d.sleep - f.sleep) AS sleep, avg(d.heart - f.heart) AS heart,
           avg(d.glucose - f.glucose) AS glucose
    FROM d JOIN f USING (user_id) GROUP BY ALL
)
SELECT a.experiment_id, a.is_placebo, e.name AS experiment_name, coalesce(users, 0)::BIGINT AS users,
       sleep AS sleep_change, heart AS heart_rate_change, glucose AS glucose_change
FROM (SELECT DISTINCT experiment_id, is_placebo FROM supplement_usage) a
JOIN (SELECT DISTINCT experiment_id, name FROM experiments) e USING (experiment_id)
LEFT JOIN p ON p.experiment_id = a.experiment_id AND p.is_placebo IS NOT DISTINCT FROM a.is_placebo
"""


def daily_merge_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _merged(spark, tables_dir)


def required_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return required_check(_merged(spark, tables_dir))


def experiment_outcomes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiment_outcomes(_merged(spark, tables_dir))


def _health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, f"{tables_dir}/user_health.parquet", HEALTH_SCHEMA)


def null_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL (or NaN) values per column of the raw health readings."""
    return profile_nulls(_health(spark, tables_dir))


def describe_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of each numeric reading."""
    return describe_numeric(_health(spark, tables_dir), READINGS)


def histogram_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 equal-width bins per numeric reading."""
    return histogram(_health(spark, tables_dir), READINGS, 100)


# ---------------------------------------------------------------- expected-result SQL (DuckDB dialect)

DAILY_MERGE_SQL = """
WITH u AS (
  SELECT u.user_id, strptime(u.date, '%Y-%m-%d')::DATE AS date, e.name AS experiment_name, u.supplement_name,
         CASE WHEN lower(u.dosage_unit) IN ('mg', 'milligram', 'milligrams') THEN u.dosage / 1000 ELSE u.dosage END
           AS dosage_grams, u.is_placebo
  FROM supplement_usage u LEFT JOIN experiments e ON u.experiment_id = e.experiment_id),
h AS (
  SELECT user_id, strptime(date, '%Y-%m-%d')::DATE AS date,
         CASE WHEN isnan(average_heart_rate) THEN NULL ELSE average_heart_rate END AS average_heart_rate,
         CASE WHEN isnan(average_glucose) THEN NULL ELSE average_glucose END AS average_glucose,
         CASE WHEN isnan(activity_level) THEN NULL ELSE activity_level END AS activity_level,
         nullif(regexp_extract(sleep_hours, '(\\d+\\.?\\d*)', 1), '')::DOUBLE AS sleep_hours
  FROM user_health),
p AS (SELECT user_id, email, CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM user_profiles)
SELECT h.user_id, h.date, p.email,
       CASE WHEN p.age IS NULL THEN 'Unknown' WHEN p.age <= 17 THEN 'Under 18' WHEN p.age <= 25 THEN '18-25'
            WHEN p.age <= 35 THEN '26-35' WHEN p.age <= 45 THEN '36-45' WHEN p.age <= 55 THEN '46-55'
            WHEN p.age <= 65 THEN '56-65' ELSE 'Over 65' END AS user_age_group,
       u.experiment_name, coalesce(u.supplement_name, 'No intake') AS supplement_name, u.dosage_grams,
       u.is_placebo, h.average_heart_rate, h.average_glucose, h.sleep_hours, h.activity_level
FROM h LEFT JOIN u ON h.user_id = u.user_id AND h.date = u.date LEFT JOIN p ON h.user_id = p.user_id
"""

REQUIRED_CHECK_SQL = f"""
WITH m AS ({DAILY_MERGE_SQL}),
c AS (SELECT count(*) FILTER (WHERE user_id IS NULL) AS a, count(*) FILTER (WHERE date IS NULL) AS b,
             count(*) FILTER (WHERE email IS NULL) AS e FROM m)
SELECT 'user_id' AS column_name, a::BIGINT AS violations, a = 0 AS passed FROM c
UNION ALL SELECT 'date', b::BIGINT, b = 0 FROM c
UNION ALL SELECT 'email', e::BIGINT, e = 0 FROM c
"""

EXPERIMENT_OUTCOMES_SQL = f"""
WITH m AS ({DAILY_MERGE_SQL})
SELECT experiment_name, is_placebo, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users,
       avg(sleep_hours) AS avg_sleep_hours, avg(average_heart_rate) AS avg_heart_rate,
       avg(average_glucose) AS avg_glucose
FROM m WHERE experiment_name IS NOT NULL GROUP BY 1, 2
"""

NULL_COUNTS_SQL = """
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_count FROM user_health
UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM user_health
UNION ALL SELECT 'average_heart_rate', count(*) FILTER (WHERE average_heart_rate IS NULL OR isnan(average_heart_rate))
  FROM user_health
UNION ALL SELECT 'average_glucose', count(*) FILTER (WHERE average_glucose IS NULL OR isnan(average_glucose))
  FROM user_health
UNION ALL SELECT 'sleep_hours', count(*) FILTER (WHERE sleep_hours IS NULL) FROM user_health
UNION ALL SELECT 'activity_level', count(*) FILTER (WHERE activity_level IS NULL OR isnan(activity_level))
  FROM user_health
"""

_CELLS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM user_health" for c in READINGS)

_NAMES = ", ".join(f"('{c}')" for c in READINGS)

DESCRIBE_READINGS_SQL = f"""
WITH cells AS (SELECT * FROM ({_CELLS}) WHERE value IS NOT NULL AND NOT isnan(value)),
names AS (SELECT * FROM (VALUES {_NAMES}) AS t(column_name)),
s AS (SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
             min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
             quantile_cont(value, 0.75) AS p75, max(value) AS max
      FROM cells GROUP BY column_name)
SELECT n.column_name, coalesce(s.count, 0)::BIGINT AS count, s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max
FROM names n LEFT JOIN s USING (column_name)
"""

HISTOGRAM_READINGS_SQL = f"""
WITH cells AS (SELECT * FROM ({_CELLS}) WHERE value IS NOT NULL AND NOT isnan(value)),
r AS (SELECT column_name,
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM cells GROUP BY 1),
b AS (SELECT c.column_name, lo, (hi - lo) / 100 AS w, i::INT AS bin
      FROM cells c JOIN r USING (column_name), range(1, 101) s(i)
      WHERE c.value >= lo + (i - 1) * ((hi - lo) / 100) AND (c.value < lo + i * ((hi - lo) / 100) OR i = 100))
SELECT column_name, bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end, count(*)::BIGINT AS count
FROM b GROUP BY column_name, bin, lo, w
"""
