"""Number parsing as column expressions.

The feeds write numbers as free text.  Parsing is strict and the same for
every cell: full-width digits count as ASCII digits, a single underscore
between digits is dropped, and only plain decimal syntax is accepted
(no hex floats, no Java suffixes such as ``1d``, no ``inf`` or ``nan``,
no thousands separators or currency marks).  Expressions are built as SQL
text (see :mod:`basketindex.functions.text`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ident, present_sql, sql_regex, sql_string

FULLWIDTH_DIGITS = "".join(chr(0xFF10 + d) for d in range(10))
ASCII_DIGITS = "0123456789"

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
EXPONENT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+$"
INFINITY = "double('Infinity')"


def normalise_number_sql(p: str) -> str:
    """SQL: full-width digits to ASCII and drop underscores between digits."""
    ascii_text = f"translate({p}, {sql_string(FULLWIDTH_DIGITS)}, '{ASCII_DIGITS}')"
    return (f"CASE WHEN {p} RLIKE '[^0-9.]' "
            f"THEN regexp_replace({ascii_text}, {sql_regex('(?<=[0-9])_(?=[0-9])')}, '') "
            f"ELSE {p} END")


def long_of_number_sql(n: str) -> str:
    """SQL: integer value of normalised number text ``n``, else null.

    Every number is truncated toward zero if the result fits 64 bits. Plain
    text keeps the digits before a decimal point, and text with an
    exponent goes through a decimal, so no digit is lost to a double.
    Written flat so the optimizer has no nested conditionals to copy
    regular-expression tests into.
    """
    d = f"try_cast({n} AS DOUBLE)"
    whole = f"substring_index({n}, '.', 1)"
    return (f"coalesce(CASE WHEN {n} RLIKE {sql_regex(PLAIN_PATTERN)} "
            f"THEN try_cast(if({whole} IN ('', '+', '-'), '0', {whole}) AS BIGINT) END, "
            f"CASE WHEN {n} RLIKE {sql_regex(EXPONENT_PATTERN)} "
            f"THEN if(abs({d}) < 1, 0L, try_cast(try_cast({n} AS DECIMAL(38, 18)) AS BIGINT)) END)")


def double_of_number_sql(n: str) -> str:
    """SQL: finite double value of normalised number text ``n``, else null."""
    d = f"try_cast({n} AS DOUBLE)"
    return f"CASE WHEN {n} RLIKE {sql_regex(DECIMAL_PATTERN)} AND abs({d}) < {INFINITY} THEN {d} END"


def is_finite(x: Column) -> Column:
    """Neither NaN nor infinite; null stays null (false in a filter).

    Spark orders NaN above +inf, so one comparison rejects both.
    """
    return F.abs(x) < F.lit(float("inf"))


def positive_finite(x: Column) -> Column:
    """Above zero and finite; null and NaN fail."""
    return (x > 0) & (x < F.lit(float("inf")))


def normalise_number_text(name: str) -> Column:
    return F.expr(normalise_number_sql(ident(name)))


def long_of_number_text(name: str) -> Column:
    return F.expr(long_of_number_sql(ident(name)))


def double_of_number_text(name: str) -> Column:
    return F.expr(double_of_number_sql(ident(name)))


def parse_long(name: str) -> Column:
    """Integer value of a raw cell, or null when it is missing or bad."""
    return F.expr(long_of_number_sql(f"({normalise_number_sql('(' + present_sql(ident(name)) + ')')})"))


def parse_double(name: str) -> Column:
    """Finite double value of a raw cell, or null when it is missing or bad."""
    return F.expr(double_of_number_sql(f"({normalise_number_sql('(' + present_sql(ident(name)) + ')')})"))
