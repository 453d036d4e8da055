"""Scalar column expressions shared by the operators.

All of these are built-in Spark expressions (they stay inside whole-stage
code generation), except ``html_unescape`` which needs Python's HTML5 entity
table and runs as a Python UDF.
"""

from __future__ import annotations

import html

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters Python's str.split() and re's \s treat as white space (str.isspace()).
WHITESPACE_CLASS = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(text: str | Column) -> Column:
    """First 19 characters of a zoned wall-time string as TIMESTAMP_NTZ; the offset is dropped.

    Values that do not parse become null. try_cast reads 'YYYY-MM-DD HH:MM:SS'
    as wall time without any zone arithmetic.
    """
    head = F.substring(col_of(text), 1, 19)
    return F.when(F.length(head) == 19, head.try_cast("timestamp_ntz"))


def utc_wall(instant: str | Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall time (TIMESTAMP_NTZ), whatever the session zone."""
    return F.timestamp_add("SECOND", F.unix_seconds(col_of(instant)), F.expr(EPOCH_NTZ))


def from_epoch_seconds(seconds: str | Column) -> Column:
    """Epoch seconds as UTC wall time (TIMESTAMP_NTZ)."""
    return F.timestamp_add("SECOND", col_of(seconds), F.expr(EPOCH_NTZ))


def midnight_ntz(day: str) -> Column:
    """Midnight of an ISO date as a TIMESTAMP_NTZ literal."""
    return F.lit(day).cast("date").cast("timestamp_ntz")


def normalize_spaces(text: str | Column) -> Column:
    """Every no-break space (U+00A0) becomes a plain space; nothing else changes."""
    return F.translate(col_of(text), "\u00a0", " ")


def normalize_title(title: str | Column) -> Column:
    """Null becomes the empty string, then lower case."""
    return F.lower(F.coalesce(col_of(title), F.lit("")))


def _html_unescape(text: str | None) -> str | None:
    """Decode named and numeric HTML character references by the HTML5 rules."""
    return html.unescape(text) if text and "&" in text else text


# Reports are long: without Arrow, Python holds a hundred of them at a time instead of ten thousand.
# Declared non-deterministic only so the optimizer never copies the call into a
# pushed-down filter, which would decode every text twice.
html_unescape = F.udf(_html_unescape, StringType(), useArrow=False).asNondeterministic()


def clean_filing_text(text: str | Column) -> Column:
    """Decode entities, delete table markers (keeping their contents), collapse blank lines.

    A stretch that starts with a line break, continues with any white space and
    ends with a line break becomes one line break (greedy, leftmost first).
    """
    decoded = html_unescape(col_of(text))
    unmarked = F.regexp_replace(decoded, "##TABLE_START|##TABLE_END", "")
    return F.regexp_replace(unmarked, "\\n" + WHITESPACE_CLASS + "*\\n", "\n")


def year_to_epoch_ns(year_text: str | Column) -> Column:
    """'2021' -> 1609459200000000000: 1 January of the year, 00:00 UTC, in epoch nanoseconds."""
    first_day = F.make_date(col_of(year_text).cast("int"), F.lit(1), F.lit(1))
    return F.unix_date(first_day).cast("bigint") * F.lit(86_400_000_000_000)


def chunk_id(business: str | Column, date: str | Column, index: str | Column) -> Column:
    """'business_date_index', the vector record id."""
    return F.concat_ws("_", col_of(business), col_of(date), col_of(index).cast("string"))


def format_two_decimals(value: str | Column) -> Column:
    """A number printed with exactly two decimals, half-up, no grouping separators."""
    rounded = F.round(col_of(value).cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return rounded.cast("string")


def utc_midnight(day: str) -> Column:
    """Midnight UTC of an ISO date as an instant (TIMESTAMP), whatever the session zone."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")

