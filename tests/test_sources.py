"""Readers, writers and API payload landing, with a fake transport in place of the network."""

from __future__ import annotations

import json
import socket
import urllib.error

import pyarrow as pa
import pytest

from tablewright.jobs import countries
from tablewright.sources import api
from tablewright.sources.files import path_exists, read_by_suffix, read_json_flatten, write_by_suffix
from tablewright.sources.release import published, read_published

# Made-up country records; map keys are deliberately not in alphabetical order.
RECORDS = [
    {"name": {"common": "Alpha", "official": "Republic of Alpha"}, "capital": ["A City"], "region": "North",
     "subregion": "", "population": 10, "area": 1.5, "languages": {"zz": "Zed", "aa": "Ay"},
     "currencies": {"XCU": {"name": "Crown"}, "AAA": {"name": "Other"}}, "cca3": "ALP"},
    {"name": {"common": "Beta", "official": "Beta State"}, "capital": [], "region": "North",
     "population": 20, "area": None, "languages": {}, "cca3": "BET"},
]


def _requests(spark, n=2):
    return spark.createDataFrame([(i, f"https://api.example.test/page/{i}") for i in range(n)],
                                 "payload_id BIGINT, url STRING")


def fake_transport(url: str, timeout: float) -> str:
    page = int(url.rsplit("/", 1)[1])
    return json.dumps(RECORDS if page == 0 else [])


def test_fetch_land_and_parse_keeps_document_order(spark, scratch):
    payloads = api.fetch_payloads(_requests(spark), fake_transport)
    clean = countries.land_and_clean(spark, payloads, f"{scratch}/landing")
    rows = {r.country_name: r for r in clean.collect()}
    assert rows["Alpha"].main_language == "Zed" and rows["Alpha"].main_currency == "Crown"
    assert rows["Alpha"].subregion == "" and rows["Beta"].subregion is None
    assert rows["Beta"].capital is None and rows["Beta"].main_language is None and rows["Beta"].main_currency is None
    landed = {r.payload_id: r.body for r in api.read_landed(spark, f"{scratch}/landing").collect()}
    assert landed[0] == json.dumps(RECORDS)


@pytest.mark.parametrize("error", [
    socket.timeout("timed out"),
    urllib.error.HTTPError("https://api.example.test", 503, "unavailable", {}, None),
    urllib.error.URLError("connection refused"),
])
def test_failed_fetch_aborts(spark, error):
    def failing(url: str, timeout: float) -> str:
        raise error

    with pytest.raises(Exception):
        api.fetch_payloads(_requests(spark), failing).collect()


def test_transport_receives_the_timeout(spark):
    seen = []

    def recording(url: str, timeout: float) -> str:
        if timeout != api.DEFAULT_TIMEOUT:
            raise AssertionError(timeout)
        seen.append(url)
        return "[]"

    assert api.fetch_payloads(_requests(spark), recording).count() == 2


def test_suffix_picks_the_format_and_rejects_others(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", None), (2, "", "x")], "id BIGINT, t STRING, u STRING")
    for suffix in (".csv", ".parquet"):
        path = f"{scratch}/t{suffix}"
        write_by_suffix(df, path)
        back = read_by_suffix(spark, path, "id BIGINT, t STRING, u STRING")
        assert sorted(tuple(r) for r in back.collect()) == [(1, "a,b", None), (2, "", "x")]
    with pytest.raises(ValueError, match="json"):
        read_by_suffix(spark, f"{scratch}/t.json")
    with pytest.raises(ValueError, match="txt"):
        write_by_suffix(df, f"{scratch}/t.txt")
    with pytest.raises(Exception):
        read_by_suffix(spark, f"{scratch}/absent.parquet").collect()


def test_json_flatten_uses_dotted_names(spark, scratch):
    doc = [{"a": {"b": {"c": 1}, "d": "x"}, "e": [1, 2]}]  # made-up nested document
    path = f"{scratch}/doc"
    spark.createDataFrame([(json.dumps(doc),)], "value STRING").coalesce(1).write.text(path)
    df = read_json_flatten(spark, path)
    assert sorted(df.columns) == ["a.b.c", "a.d", "e"]
    assert df.collect()[0]["a.b.c"] == 1


def test_run_countries_writes_clean_table_and_analytics(spark, scratch):
    import os

    payloads = api.fetch_payloads(_requests(spark), fake_transport)
    out = countries.run_countries(spark, payloads, f"{scratch}/landing", f"{scratch}/out")
    for name in ("countries_clean.csv", "countries_clean.parquet", "region_summary.csv", "top_population.csv",
                 "top_area.csv"):
        assert os.path.isdir(f"{scratch}/out/{name}")
    report = {(r.check, r.subject): r.value for r in out["quality"].collect()}
    assert report[("row_count", "")] == 2 and report[("column_count", "")] == 10
    assert report[("null_count", "area")] == 1 and report[("region_count", "North")] == 2
    assert report[("duplicate_code", "country_code")] == 0


def test_multi_line_payloads_land_untouched_and_parse(spark, scratch):
    def pretty(url: str, timeout: float) -> str:
        page = int(url.rsplit("/", 1)[1])
        return json.dumps(RECORDS if page == 0 else [], indent=2, ensure_ascii=False) + "\n"

    payloads = api.fetch_payloads(_requests(spark), pretty)
    clean = countries.land_and_clean(spark, payloads, f"{scratch}/landing")
    assert sorted(r.country_name for r in clean.collect()) == ["Alpha", "Beta"]
    landed = {r.payload_id: r.body for r in api.read_landed(spark, f"{scratch}/landing").collect()}
    assert landed[0] == json.dumps(RECORDS, indent=2, ensure_ascii=False) + "\n"


def test_the_number_of_landed_files_follows_the_bytes(spark, scratch):
    import glob

    # Made-up bodies: line breaks of all kinds, white space at the ends, repeated, empty and missing ones.
    bodies = [" []\r\n", "", None, "é\u2028\x85\n", "x" * 5000, "[1]", "[1]"] + ["[%d]" % k for k in range(200)]
    payloads = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    api.land_payloads(payloads, scratch, pack_bytes=2000)
    assert {r.payload_id: r.body for r in api.read_landed(spark, scratch).collect()} == dict(enumerate(bodies))
    assert len(glob.glob(f"{scratch}/bodies/*/*.txt")) <= 4
    api.land_payloads(payloads.limit(0), scratch)
    assert api.read_landed(spark, scratch).count() == 0


def test_api_run_publishes_all_outputs_or_none(spark, scratch):
    def missing(url: str, timeout: float) -> str:
        if url.endswith("1"):
            raise urllib.error.HTTPError(url, 503, "unavailable", {}, None)
        return "[]"

    with pytest.raises(Exception):
        countries.run_from_api(spark, _requests(spark), scratch, missing)
    with pytest.raises(ValueError, match="no JSON array"):
        countries.run_from_api(spark, _requests(spark), scratch, lambda url, timeout: '{"message": "try later"}')
    assert not path_exists(spark, f"{scratch}/manifest")
    want = {("countries_raw", "json"): 2, ("countries_clean", "csv"): 2, ("countries_clean", "parquet"): 2,
            ("countries_by_region", "csv"): 1, ("top_countries_by_population", "csv"): 2, ("top_countries_by_area", "csv"): 1}
    got = countries.run_from_api(spark, _requests(spark), scratch, fake_transport).collect()
    assert {(r.output, r.format): r.rows for r in got} == want
    # A later run that fails leaves what was published, and one without records replaces it.
    with pytest.raises(ValueError):
        countries.run_from_api(spark, _requests(spark), scratch, lambda url, timeout: "[")
    clean = read_published(spark, scratch, "countries_clean", "parquet")
    assert sorted(r.country_name for r in clean.collect()) == ["Alpha", "Beta"]
    countries.run_from_api(spark, _requests(spark), scratch, lambda url, timeout: " []")
    assert {r.rows for r in published(spark, scratch).collect()} == {0, 2}


def test_fetched_bodies_are_handed_on_before_all_have_come():
    asked = []

    def transport(url: str, timeout: float) -> str:
        asked.append(url)
        return "x" * (api.FETCHED_BYTES // 2)

    requests = pa.RecordBatch.from_pydict({"payload_id": list(range(7)), "url": [f"u{k}" for k in range(7)]})
    batches = api.fetch_batches(iter([requests]), transport, 1)
    first = next(batches)
    assert (first.num_rows, asked) == (2, ["u0", "u1"])
    assert [k for b in [first, *batches] for k in b["payload_id"].to_pylist()] == list(range(7))
