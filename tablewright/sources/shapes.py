"""Which fields JSON documents hold, and where they disagree on a type.

Each task walks its documents and adds up what it sees per path and type; only
these sums are shuffled. The result tells how to declare a schema before any
document is parsed with one, and which documents would not fit it.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_WAITING = 100_000


class _Pairs(list):
    """Members of a JSON object in document order, repeated keys included."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def shapes(body: str | None) -> Counter:
    """How often each (path, type) occurs in one document; text that is no JSON is one value of type invalid."""
    try:
        waiting = [("$", json.loads(body or "", object_pairs_hook=_Pairs, parse_constant=_refuse))]
    except (ValueError, RecursionError):
        return Counter([("$", "invalid")])
    found: Counter = Counter()
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Pairs):
            kind = "object"
            waiting += [(f"{path}.{key}", inner) for key, inner in value]
        elif isinstance(value, list):
            kind = "array"
            waiting += [(f"{path}[]", inner) for inner in value]
        else:
            kind = ("null" if value is None else "boolean" if isinstance(value, bool)
                    else "string" if isinstance(value, str) else "number")
        found[path.encode("utf-8", "replace").decode(), kind] += 1
    return found


def document_shapes(documents: DataFrame, body_col: str = "body") -> DataFrame:
    """path, type, occurrences, payloads (documents with such a value) and conflict for all ``documents``.

    ``$`` is a whole document, ``.key`` a member of an object and ``[]`` any
    element of an array. conflict marks every row of a path that has two types
    or more besides null. NULL and empty bodies are invalid.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, bodies = Counter(), Counter()

        def totals() -> pa.RecordBatch:
            keys = list(values)
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                 pa.array([values[k] for k in keys], pa.int64()), pa.array([bodies[k] for k in keys], pa.int64())],
                names=["path", "type", "occurrences", "payloads"])

        for batch in batches:
            for body in batch.column(0):
                found = shapes(body.as_py())
                values.update(found)
                bodies.update(found.keys())
                if len(values) > MOST_WAITING:
                    yield totals()
                    values.clear()
                    bodies.clear()
        yield totals()

    seen = (documents.select(body_col).mapInArrow(run, "path string, type string, occurrences bigint, payloads bigint")
            .groupBy("path", "type").agg(F.sum("occurrences").alias("occurrences"), F.sum("payloads").alias("payloads")))
    kinds = seen.where("type <> 'null'").groupBy("path").agg((F.count("*") > 1).alias("conflict"))
    return seen.join(kinds, "path", "left").withColumn("conflict", F.coalesce("conflict", F.lit(False)))
