"""Date parsing as column expressions.

A date cell is tried against a fixed, ordered list of layouts and the first
one that yields a real calendar date wins:

1. ``yyyy-M-d``, ``yyyy/M/d``, ``yyyyMMdd``, ``yyyy-M-d H:m:s``,
   ``yyyy/M/d H:m:s``, ``yyyy.M.d``;
2. an ISO 8601 date or date-time when the text starts with four digits and
   then ``-`` or ends there (the written calendar date is kept, any offset is
   ignored; ``yyyy`` and ``yyyy-MM`` mean the first day);
3. ``M/d/yyyy``, then ``d/M/yyyy``, then ``MMM d, yyyy``.

Anything else is null; there is no free-form guessing.  All layouts that
start with the year share one regular expression, which rewrites the text as
year, month and day, and the common ``yyyy-MM-dd`` is taken as it is.  The
cast to a date is strict: 2025-02-30 is null.  Year 0 is not a year.
Expressions are built as SQL text (see :mod:`basketindex.functions.text`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ident, present_sql, sql_regex

_YEAR = "((?!0000)[0-9]{4})"
_HMS = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"

# yyyy-MM-dd; without the day, or the day and the month, the first one is meant.
PLAIN_ISO = "^(?!0000)[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"
# One separator used twice, with a time only after - and /; no separator; or an ISO date-time.
YEAR_FIRST = ("^" + _YEAR + "(?:([-/.])([0-9]{1,2})\\2([0-9]{1,2})"
              "|([-/])([0-9]{1,2})\\5([0-9]{1,2}) " + _HMS +
              "|([0-9]{2})([0-9]{2})"
              "|-([0-9]{2})-([0-9]{2})[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\\.[0-9]+)?)?"
              "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)$")
# Groups of the alternatives that don't match are empty.
YEAR_MONTH_DAY = "$1-$3$6$8$10-$4$7$9$11"
SLASHED = "^([0-9]{1,2})/([0-9]{1,2})/" + _YEAR + "$"
NAMED_MONTH = "^(?i)[a-z]{3} [0-9]{1,2}, " + _YEAR + "$"


def date_of_text_sql(t: str) -> str:
    """SQL: date of trimmed, present text ``t`` in the first layout giving a real date."""
    def rewritten(pattern: str, groups: str) -> str:
        return f"regexp_replace({t}, {sql_regex(pattern)}, '{groups}')"

    return (f"coalesce(try_cast(CASE WHEN {t} RLIKE {sql_regex(PLAIN_ISO)} THEN {t} "
            f"WHEN {t} RLIKE {sql_regex(YEAR_FIRST)} THEN {rewritten(YEAR_FIRST, YEAR_MONTH_DAY)} END AS DATE), "
            f"CASE WHEN {t} RLIKE {sql_regex(SLASHED)} "
            f"THEN coalesce(try_cast({rewritten(SLASHED, '$3-$1-$2')} AS DATE), "
            f"try_cast({rewritten(SLASHED, '$3-$2-$1')} AS DATE)) END, "
            f"CASE WHEN {t} RLIKE {sql_regex(NAMED_MONTH)} THEN try_to_date(initcap(lower({t})), 'MMM d, yyyy') END)")


def date_of_text(name: str) -> Column:
    """Date of column ``name`` (trimmed, present text), else null."""
    return F.expr(date_of_text_sql(ident(name)))


def parse_date(name: str) -> Column:
    """Date of a raw cell in the first layout that gives a real date, else null."""
    return F.expr(date_of_text_sql(f"({present_sql(ident(name))})"))
