"""Audiobook catalogue cleaning against expected-result SQL, plus parsing traps and the sample law."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewright.jobs import audiobooks
from tests.conftest import assert_matches_sql

CASES = [
    (audiobooks.clean_query, audiobooks.CLEAN_SQL),
    (audiobooks.language_summary_query, audiobooks.LANGUAGE_SUMMARY_SQL),
    (audiobooks.profile_duplicates_query, audiobooks.PROFILE_DUPLICATES_SQL),
    (audiobooks.duplicate_listing_groups_query, audiobooks.DUPLICATE_LISTING_GROUPS_SQL),
    (audiobooks.distinct_languages_query, audiobooks.DISTINCT_LANGUAGES_SQL),
    (audiobooks.rating_levels_query, audiobooks.RATING_LEVELS_SQL),
    (audiobooks.csv_round_trip_query, audiobooks.CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_catalogue_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_catalogue_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def _raw(spark, rows):
    return spark.createDataFrame(rows, audiobooks.CATALOGUE_SCHEMA)


def test_parsing_rules(spark):
    rows = [  # made-up catalogue rows covering each text format
        (1, "A", "Writtenby:Ann,Bo", "Narratedby:Cy", "2 hrs and 5 mins", "05-03-98", "mandarin_chinese",
         "4.5 out of 5 stars1,234 ratings", "1,234.00"),
        (2, "B", "Writtenby:Ann", "Narratedby:Cy", "1 hr", "31-12-05", "ENGLISH", "Not rated yet", "Free"),
        (3, "C", "Writtenby:Ann", "Narratedby:Cy", "45 mins", "01-01-69", "german", "5 out of 5 stars1 rating",
         "10.00"),
        (4, "D", "Writtenby:Ann", "Narratedby:Cy", "Less than 1 minute", "29-02-24", "español", "Not rated yet",
         "0.50"),
    ]
    got = {r.name: r for r in audiobooks.clean_catalogue(_raw(spark, rows)).collect()}
    a, b, c, d = got["A"], got["B"], got["C"], got["D"]
    assert (a.author, a.narrator) == ("Ann,Bo", "Cy")
    assert a.time_mins == 125 and b.time_mins == 60 and c.time_mins == 45 and d.time_mins == 1
    assert a.releasedate == dt.date(1998, 3, 5) and b.releasedate == dt.date(2005, 12, 31)
    assert c.releasedate == dt.date(1969, 1, 1) and d.releasedate == dt.date(2024, 2, 29)
    assert a.language == "Mandarin_chinese" and b.language == "English" and d.language == "Español"
    assert a.price == pytest.approx(1234.0 * 0.012) and b.price == 0.0
    assert (a.rating_stars, a.n_ratings) == (4.5, 1234.0) and (b.rating_stars, b.n_ratings) == (None, None)
    assert c.n_ratings == 1.0


def test_relisting_keeps_largest_seq(spark):
    rows = [  # made-up re-listing under a later seq and another release date
        (1, "A", "Writtenby:X", "Narratedby:Y", "1 hr", "01-01-20", "english", "Not rated yet", "5.00"),
        (9, "A", "Writtenby:X", "Narratedby:Y", "1 hr", "02-02-21", "english", "Not rated yet", "5.00"),
    ]
    got = audiobooks.clean_catalogue(_raw(spark, rows)).collect()
    assert len(got) == 1 and got[0].releasedate == dt.date(2021, 2, 2)


def test_bad_price_fails_the_job(spark):
    rows = [(1, "A", "Writtenby:X", "Narratedby:Y", "1 hr", "01-01-20", "english", "Not rated yet", "n/a")]
    with pytest.raises(Exception):
        audiobooks.clean_catalogue(_raw(spark, rows)).collect()


def test_sample_is_exact_repeatable_and_partition_independent(spark, sf001):
    raw = audiobooks.load_catalogue(spark, f"{sf001}/audiobooks.parquet")
    a = sorted(tuple(r) for r in audiobooks.sample(raw).collect())
    b = sorted(tuple(r) for r in audiobooks.sample(raw.repartition(5)).collect())
    assert a == b and len(a) == 10 and len(set(a)) == 10
    everything = {tuple(r) for r in raw.collect()}
    assert set(a) <= everything
    small = raw.limit(3)
    assert audiobooks.sample(small).count() == 3


def test_listing_key_surplus_at_least_all_columns(spark, sf001):
    got = {r.subset: r.surplus for r in audiobooks.profile_duplicates_query(spark, sf001).collect()}
    assert got["listing_key"] >= got["all"]


def test_round_trip_keeps_quotes_commas_spaces_and_empty_text(spark, scratch):
    rows = [  # made-up experiments with awkward text
        ("e1", "Trial, \"blind\"", "says \"hi\", then\nleaves"),
        ("e2", "  padded  ", ""),
        ("e3", "Ünïcödé", None),
    ]
    df = spark.createDataFrame(rows, audiobooks.EXPERIMENTS_SCHEMA)
    back = audiobooks.csv_round_trip(spark, {"experiments": (df, audiobooks.EXPERIMENTS_SCHEMA)}, scratch)
    assert sorted(tuple(r) for r in back["experiments"].collect()) == sorted(rows, key=lambda r: r[0])


def test_run_cleaning_writes_csv_and_profiles(spark, sf0001, scratch):
    profiles = audiobooks.run_cleaning(spark, f"{sf0001}/audiobooks.parquet", f"{scratch}/clean.csv")
    dup = profiles["duplicates"].collect()[0]
    assert dup.subset == "all" and dup.surplus == 0
    nulls = {r.column_name: r.null_count for r in profiles["nulls"].collect()}
    assert nulls["name"] == 0 and set(nulls) == set(audiobooks.CLEAN_COLUMNS)
