"""Helpers for parsed JSON documents (arrays, maps in document order, structs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def array_first(col: Column | str) -> Column:
    """First element; an empty or absent array gives NULL."""
    return F.try_element_at(_c(col), F.lit(1))


def map_first_value(col: Column | str, field: str | None = None) -> Column:
    """First value of a map in document order, optionally unwrapping a struct field.

    Maps parsed by ``from_json`` with a declared ``MapType`` keep the key order of
    the document, so "first" means first written. Empty or absent maps give NULL.
    """
    first = F.try_element_at(F.map_values(_c(col)), F.lit(1))
    return first.getField(field) if field else first
