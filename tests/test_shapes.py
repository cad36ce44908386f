"""Field catalogue of JSON documents, and flattening of documents that differ."""

from __future__ import annotations

import json

from tablewright.jobs import countries
from tablewright.sources.files import read_json_flatten
from tablewright.sources.shapes import document_shapes


def test_shapes_of_made_up_documents(spark):
    bodies = ['{"a": 1, "b": {"c": "x"}}', ' {"b": {"c": [1, "y", null]}, "a": null} \r\n', '{"a": 2.5, "a": ""}', "[]", "[{}, []]",
              '{"\\u0061": true}', "{", "", None, "NaN"]
    got = {(r.path, r.type): (r.occurrences, r.payloads, r.conflict)
           for r in document_shapes(spark.createDataFrame([(b,) for b in bodies], "body string").repartition(3)).collect()}
    assert got == {
        ("$", "object"): (4, 4, True), ("$", "array"): (2, 2, True), ("$", "invalid"): (4, 4, True),
        ("$[]", "object"): (1, 1, True), ("$[]", "array"): (1, 1, True),
        ("$.a", "number"): (2, 2, True), ("$.a", "null"): (1, 1, True), ("$.a", "string"): (1, 1, True), ("$.a", "boolean"): (1, 1, True),
        ("$.b", "object"): (2, 2, False), ("$.b.c", "string"): (1, 1, True), ("$.b.c", "array"): (1, 1, True),
        ("$.b.c[]", "number"): (1, 1, True), ("$.b.c[]", "string"): (1, 1, True), ("$.b.c[]", "null"): (1, 1, True)}


def test_answers_agree_on_their_fields(spark, sf001):
    rows = countries.answer_shapes_query(spark, sf001).collect()
    answers = spark.read.parquet(f"{sf001}/api_payloads.parquet")
    whole = {r.path: r for r in rows if r.type == "array"}["$"]
    assert whole.occurrences == whole.payloads == answers.count()
    records = sum(len(json.loads(r.body)) for r in answers.collect())
    assert {r.path: r for r in rows if r.type == "object"}["$[]"].occurrences == records


def test_documents_with_missing_and_conflicting_fields_are_flattened(spark, scratch):
    docs = [[{"a": {"b": 1, "c": "x"}, "d": [1]}, {"a": {"b": "two"}}], [{"e": True}, {"a": None}]]
    spark.createDataFrame([(k, json.dumps(d)) for k, d in enumerate(docs)], "file int, value string").repartition("file").write.partitionBy(
        "file").text(f"{scratch}/docs")
    got = read_json_flatten(spark, f"{scratch}/docs")
    assert got.columns == ["a.b", "a.c", "d", "e"]
    assert sorted(map(str, got.collect())) == sorted([
        "Row(a.b='1', a.c='x', d=[1], e=None)", "Row(a.b='two', a.c=None, d=None, e=None)",
        "Row(a.b=None, a.c=None, d=None, e=True)", "Row(a.b=None, a.c=None, d=None, e=None)"])
