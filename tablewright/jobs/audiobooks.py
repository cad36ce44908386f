"""Audiobook catalogue cleaning.

The scraped catalogue is all text. Cleaning strips the ``Writtenby:`` and
``Narratedby:`` prefixes, splits the rating text into stars and a rating count,
turns prices (``1,234.00``, ``Free``) into numbers converted at a fixed rate,
parses ``dd-MM-yy`` release dates with an explicit century pivot, capitalises
the language and turns durations (``2 hrs and 5 mins``) into minutes. Listings
repeated under the same (name, author, narrator, length, price) keep only the
latest loaded row (largest ``seq``).

Profiles of the raw catalogue -- duplicate surplus, the members of repeated
listings, the distinct raw languages and the level table of the star rating --
and a repeatable sample support the cleaning decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date_two_digit_year
from tablewright.functions.text import (
    capitalize_first,
    clean_price,
    duration_minutes,
    rating_count,
    rating_stars,
    replace_text,
)
from tablewright.operators.clean import category_levels, dedup_keep_last, duplicate_rows
from tablewright.operators.profile import duplicate_surplus, profile_nulls
from tablewright.operators.select import sample_rows
from tablewright.sources.files import read_csv, read_parquet, write_csv

# Declared schema of the raw catalogue.
CATALOGUE_SCHEMA = ("seq BIGINT, name STRING, author STRING, narrator STRING, time STRING, releasedate STRING, "
                    "language STRING, stars STRING, price STRING")

# Rupees to dollars, the rate the catalogue's prices are converted at.
PRICE_RATE = 0.012

# Columns that identify one listing.
LISTING_KEY = ["name", "author", "narrator", "time", "price"]

CLEAN_COLUMNS = ["name", "author", "narrator", "releasedate", "language", "price", "rating_stars", "n_ratings",
                 "time_mins"]


def load_catalogue(spark: SparkSession, path: str, view: str = "audiobooks") -> DataFrame:
    """Read the raw catalogue with its declared schema and register it as a named view."""
    df = read_parquet(spark, path, CATALOGUE_SCHEMA)
    df.createOrReplaceTempView(view)
    return df


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_catalogue(spark, f"{tables_dir}/audiobooks.parquet")


def parse_catalogue(raw: DataFrame, rate: float = PRICE_RATE) -> DataFrame:
    """Every raw row with parsed columns (no deduplication yet); ``seq`` is kept."""
    return raw.select(
        "seq", "name",
        replace_text("author", "Writtenby:", "").alias("author"),
        replace_text("narrator", "Narratedby:", "").alias("narrator"),
        parse_date_two_digit_year("releasedate").alias("releasedate"),
        capitalize_first("language").alias("language"),
        (clean_price("price") * F.lit(rate)).alias("price"),
        rating_stars("stars").alias("rating_stars"),
        rating_count("stars").alias("n_ratings"),
        duration_minutes("time").alias("time_mins"),
    )


def clean_catalogue(raw: DataFrame, rate: float = PRICE_RATE) -> DataFrame:
    """Parsed catalogue with one row per (name, author, narrator, time_mins, price), latest ``seq`` kept."""
    parsed = parse_catalogue(raw, rate)
    kept = dedup_keep_last(parsed, ["name", "author", "narrator", "time_mins", "price"], "seq")
    return kept.select(*CLEAN_COLUMNS)


def clean_profile(clean: DataFrame) -> dict[str, DataFrame]:
    """NULLs per column and duplicate surplus of the cleaned catalogue."""
    return {"nulls": profile_nulls(clean), "duplicates": duplicate_surplus(clean, {"all": clean.columns})}


def run_cleaning(spark: SparkSession, catalogue_path: str, out_path: str) -> dict[str, DataFrame]:
    """Entry point: clean the catalogue, write it as CSV with a header, return its profiles."""
    clean = clean_catalogue(load_catalogue(spark, catalogue_path))
    write_csv(clean, out_path)
    return clean_profile(read_csv(spark, out_path, clean.schema))


def language_summary(clean: DataFrame) -> DataFrame:
    """Titles, mean price, rated titles, mean rating and total ratings per cleaned language."""
    return clean.groupBy("language").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("price").alias("avg_price"),
        F.count("rating_stars").alias("rated"),
        F.avg("rating_stars").alias("avg_rating"),
        F.coalesce(F.sum("n_ratings"), F.lit(0.0)).alias("total_ratings"),
    )


def surplus_duplicates(raw: DataFrame) -> DataFrame:
    """Surplus rows over every column but ``seq``, and over the listing key."""
    everything = [c for c in raw.columns if c != "seq"]
    return duplicate_surplus(raw, {"all": everything, "listing_key": LISTING_KEY})


def listing_groups(raw: DataFrame) -> DataFrame:
    """All members of every listing key that occurs more than once, by name then seq."""
    return duplicate_rows(raw, LISTING_KEY).orderBy("name", "seq")


def distinct_languages(raw: DataFrame) -> DataFrame:
    """Distinct raw language labels, exact text."""
    return raw.select("language").distinct()


def rating_levels(raw: DataFrame) -> DataFrame:
    """Sorted level table of the star rating (before deduplication) with 0-based codes."""
    stars = raw.select(rating_stars("stars").alias("rating_stars"))
    return category_levels(stars, "rating_stars")


def sample(raw: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` catalogue rows."""
    return sample_rows(raw, n, seed)


def csv_round_trip(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]], out_dir: str) -> dict[str, DataFrame]:
    """Write each table as CSV with a header (replacing earlier output) and read it back with its schema."""
    back = {}
    for name, (df, schema) in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}.csv"
        write_csv(df, path)
        back[name] = read_csv(spark, path, schema)
    return back


# Declared schema of the experiments table, written beside the catalogue.
EXPERIMENTS_SCHEMA = "experiment_id STRING, name STRING, description STRING"


def clean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_catalogue(_catalogue(spark, tables_dir))


def language_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_summary(clean_catalogue(_catalogue(spark, tables_dir)))


def sample_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample(_catalogue(spark, tables_dir))


def profile_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surplus_duplicates(_catalogue(spark, tables_dir))


def duplicate_listing_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_groups(_catalogue(spark, tables_dir))


def distinct_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_languages(_catalogue(spark, tables_dir))


def rating_levels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_levels(_catalogue(spark, tables_dir))


def csv_round_trip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the catalogue and the experiments through CSV; returns the catalogue read back."""
    from tablewright.plans.workspace import scratch_dir

    experiments = read_parquet(spark, f"{tables_dir}/experiments.parquet", EXPERIMENTS_SCHEMA)
    back = csv_round_trip(spark, {"audiobooks": (_catalogue(spark, tables_dir), CATALOGUE_SCHEMA),
                                  "experiments": (experiments, EXPERIMENTS_SCHEMA)},
                          scratch_dir(spark, "catalogue-csv"))
    return back["audiobooks"]


# ---------------------------------------------------------------- expected-result SQL (DuckDB dialect)

PARSED_SQL = """
SELECT seq, name, replace(author, 'Writtenby:', '') AS author, replace(narrator, 'Narratedby:', '') AS narrator,
       make_date(CASE WHEN string_split(releasedate, '-')[3]::INT >= 69
                      THEN 1900 + string_split(releasedate, '-')[3]::INT
                      ELSE 2000 + string_split(releasedate, '-')[3]::INT END,
                 string_split(releasedate, '-')[2]::INT, string_split(releasedate, '-')[1]::INT) AS releasedate,
       upper(left(language, 1)) || lower(substr(language, 2)) AS language,
       (CASE WHEN replace(price, ',', '') = 'Free' THEN 0.0 ELSE replace(price, ',', '')::DOUBLE END)
         * 0.012::DOUBLE AS price,
       CASE WHEN stars = 'Not rated yet' THEN NULL
            ELSE nullif(regexp_extract(stars, '^([\\d.]+)', 1), '')::DOUBLE END AS rating_stars,
       CASE WHEN stars = 'Not rated yet' THEN NULL
            ELSE nullif(regexp_extract(replace(stars, ',', ''), '(\\d+) rating', 1), '')::DOUBLE END AS n_ratings,
       CASE WHEN time = 'Less than 1 minute' THEN 1
            ELSE coalesce(nullif(regexp_extract(time, '(\\d+) hr', 1), '')::BIGINT, 0) * 60
                 + coalesce(nullif(regexp_extract(time, '(\\d+) min', 1), '')::BIGINT, 0) END::BIGINT AS time_mins
FROM audiobooks
"""

CLEAN_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT name, author, narrator, releasedate, language, price, rating_stars, n_ratings, time_mins
FROM p QUALIFY row_number() OVER (PARTITION BY name, author, narrator, time_mins, price ORDER BY seq DESC) = 1
"""

LANGUAGE_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_SQL})
SELECT language, count(*)::BIGINT AS titles, avg(price) AS avg_price, count(rating_stars)::BIGINT AS rated,
       avg(rating_stars) AS avg_rating, coalesce(sum(n_ratings), 0.0) AS total_ratings
FROM c GROUP BY language
"""

PROFILE_DUPLICATES_SQL = """
SELECT 'all' AS subset,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, author, narrator, time, releasedate, language,
                                                         stars, price FROM audiobooks)))::BIGINT AS surplus
FROM audiobooks
UNION ALL
SELECT 'listing_key',
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, author, narrator, time, price FROM audiobooks)))::BIGINT
FROM audiobooks
"""

DUPLICATE_LISTING_GROUPS_SQL = """
SELECT *, count(*) OVER (PARTITION BY name, author, narrator, time, price) AS group_size
FROM audiobooks QUALIFY group_size > 1 ORDER BY name, seq
"""

DISTINCT_LANGUAGES_SQL = "SELECT DISTINCT language FROM audiobooks"

RATING_LEVELS_SQL = f"""
WITH p AS ({PARSED_SQL}),
l AS (SELECT DISTINCT rating_stars AS level FROM p WHERE rating_stars IS NOT NULL)
SELECT level, (row_number() OVER (ORDER BY level) - 1)::INT AS code FROM l
"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM audiobooks"
