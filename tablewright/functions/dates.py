"""Date helpers with explicit formats.

Formats are never inferred. Strict parsers fail the job on malformed text (ANSI
mode); lenient ones give NULL or a sentinel date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter month abbreviations, January first; position + 1 is the month number.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Date that stands for "unknown" in cleaned order tables.
SENTINEL_DATE = _dt.date(1900, 1, 1)

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Strict parse: malformed text raises an error under ANSI mode."""
    return F.to_date(_c(col), fmt)


def try_parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Lenient parse of text that is exactly ``yyyy-MM-dd`` and names a real date; else NULL."""
    c = _c(col)
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, fmt))
    return F.try_to_date(c, fmt)


def parse_date_or_sentinel(col: Column | str, sentinel: _dt.date = SENTINEL_DATE) -> Column:
    """Lenient ``yyyy-MM-dd`` parse where anything unparsable becomes ``sentinel``."""
    return F.coalesce(try_parse_date(col), F.lit(sentinel))


def parse_date_two_digit_year(col: Column | str, pivot: int = 69) -> Column:
    """Strict ``dd-MM-yy`` parse; years ``pivot``..99 are 19xx, the rest 20xx.

    Spark's ``yy`` always means 20xx, so the century is chosen explicitly.
    Malformed text or an impossible date fails the job.
    """
    parts = F.split(_c(col), "-")
    day = F.element_at(parts, 1).cast("int")
    month = F.element_at(parts, 2).cast("int")
    yy = F.element_at(parts, 3).cast("int")
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    shaped = _c(col).rlike(r"^\d{2}-\d{2}-\d{2}$")
    return F.when(shaped, F.make_date(year, month, day)).otherwise(
        F.raise_error(F.concat(F.lit("malformed dd-MM-yy date: "), _c(col).cast("string"))).cast("date"))


def date_from_parts(year: int | Column, month_abbrev: Column | str, day: Column | str) -> Column:
    """Date from a year, a three-letter month name in any case and a day; impossible dates fail."""
    y = F.lit(year) if isinstance(year, int) else year
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.array_position(names, F.lower(_c(month_abbrev))).cast("int")
    return F.make_date(y, month, _c(day).cast("int"))


def truncate_local(col: Column | str, minutes: int = 60) -> Column:
    """A ``TIMESTAMP_NTZ`` cut to whole steps of ``minutes`` since midnight, whatever the session's time zone."""
    c = _c(col)
    of_day = F.hour(c) * 60 + F.minute(c)
    return F.timestamp_add("MINUTE", of_day - F.pmod(of_day, F.lit(minutes)), F.to_date(c).cast("timestamp_ntz"))


def local_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a local time, from its date and time of day, whatever the time zone."""
    c = _c(col)
    return (F.unix_date(F.to_date(c)).cast("long") * 86_400_000_000
            + F.hour(c).cast("long") * 3_600_000_000
            + F.minute(c).cast("long") * 60_000_000
            + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long"))


def month_label(col: Column | str) -> Column:
    """``yyyy-MM`` text for a date."""
    return F.date_format(_c(col), "yyyy-MM")


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(_c(col).cast("date"), "month")
