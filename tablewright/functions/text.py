"""Text parsing helpers for scraped and exported columns.

Every helper is a native Spark expression, so whole tables are parsed inside
whole-stage codegen. A regular expression that does not match yields NULL
(never the empty string), and casts stay strict where bad input must fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units whose amounts are milligrams and must be divided by 1000 to give grams.
MILLIGRAM_UNITS = ("mg", "milligram", "milligrams")

# First number in a text such as "7.5h", "8 H" or "~6.5h".
NUMBER_PATTERN = r"(\d+\.?\d*)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def replace_text(col: Column | str, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` by ``new``."""
    return F.replace(_c(col), F.lit(old), F.lit(new))


def _extract(col: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(col, pattern, group), F.lit(""))


def extract_number(col: Column | str, pattern: str = NUMBER_PATTERN) -> Column:
    """First match of ``pattern`` as a double; no match (or NULL text) gives NULL."""
    return _extract(_c(col), pattern).cast("double")


def capitalize_first(col: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest (not every word)."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def slice_text(col: Column | str, start: int, length: int) -> Column:
    """Characters ``start`` (1-based, negative counts from the end) for ``length``."""
    return F.substring(_c(col), start, length)


def concat_text(*cols: Column | str, sep: str = "-") -> Column:
    """Join stringified columns with ``sep``; any NULL part makes the result NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_c(c).cast("string"))
    return F.concat(*parts)


def flag_equals(col: Column | str, token: str) -> Column:
    """True exactly when the value equals ``token``; anything else, NULL included, is false."""
    return _c(col).eqNullSafe(F.lit(token))


def convert_milligrams(amount: Column | str, unit: Column | str, units: Sequence[str] = MILLIGRAM_UNITS) -> Column:
    """Amount in grams when the lower-cased unit is a milligram spelling, else unchanged."""
    a = _c(amount)
    return F.when(F.lower(_c(unit)).isin(list(units)), a / 1000).otherwise(a)


def bin_right_closed(col: Column | str, edges: Sequence[float], labels: Sequence[str], *,
                     below: str | None = None, above: str | None = None, missing: str | None = None) -> Column:
    """Label right-closed bins: ``value <= edges[i]`` (and above the previous edge) gives ``labels[i]``.

    ``below`` labels values not above ``edges[0]`` when given, ``above`` values past
    the last edge, ``missing`` NULL values.
    """
    c = _c(col)
    expr = F.when(c.isNull(), F.lit(missing))
    if below is not None:
        expr = expr.when(c <= edges[0], F.lit(below))
    for edge, label in zip(edges[1:], labels):
        expr = expr.when(c <= edge, F.lit(label))
    return expr.otherwise(F.lit(above))


def clean_price(col: Column | str, free_token: str = "Free") -> Column:
    """Price text such as ``1,234.00`` or ``Free`` as a double; other text fails the job."""
    no_commas = F.replace(_c(col), F.lit(","), F.lit(""))
    return F.when(no_commas == F.lit(free_token), F.lit("0")).otherwise(no_commas).cast("double")


def rating_stars(col: Column | str, unrated: str = "Not rated yet") -> Column:
    """Leading number of a rating text (``4.5 out of 5 stars...``); NULL when unrated."""
    c = _c(col)
    return F.when(c == F.lit(unrated), F.lit(None).cast("double")).otherwise(
        _extract(c, r"^([\d.]+)").cast("double"))


def rating_count(col: Column | str, unrated: str = "Not rated yet") -> Column:
    """Digits before `` rating`` once commas are removed; NULL when unrated."""
    c = _c(col)
    no_commas = F.replace(c, F.lit(","), F.lit(""))
    return F.when(c == F.lit(unrated), F.lit(None).cast("double")).otherwise(
        _extract(no_commas, r"(\d+) rating").cast("double"))


def duration_minutes(col: Column | str, under_a_minute: str = "Less than 1 minute") -> Column:
    """``60 * hours + minutes`` from texts like ``2 hrs and 5 mins``; absent parts count 0."""
    c = _c(col)
    hours = F.coalesce(_extract(c, r"(\d+) hr").cast("bigint"), F.lit(0).cast("bigint"))
    minutes = F.coalesce(_extract(c, r"(\d+) min").cast("bigint"), F.lit(0).cast("bigint"))
    return F.when(c == F.lit(under_a_minute), F.lit(1).cast("bigint")).otherwise(hours * 60 + minutes)


def normalize_path(col: Column | str) -> Column:
    """URL path folded to one spelling: lower case, query string and trailing slashes removed ("/" stays)."""
    no_query = F.regexp_replace(F.lower(_c(col)), r"\?.*$", "")
    return F.regexp_replace(no_query, r"(.)/+$", "$1")
