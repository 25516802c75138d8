"""Text cleaning as column expressions.

Feed cells arrive as raw text.  A cell is trimmed of every Unicode white
space character (not only ASCII spaces) and a fixed set of null tokens is
read as "missing".

Expressions are written as Spark SQL text and turned into a Column with one
``F.expr`` call: building the same trees from many ``functions`` calls costs
one JVM round trip per node, which for the cleaning expressions adds whole
seconds of driver time to every plan.  Everything still runs as native
Spark expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a cell: the characters Python's
# str.isspace() accepts, which are Unicode White_Space plus the ASCII
# separators U+001C-U+001F.
WHITESPACE_CHARS = tuple(
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000")

# Case-sensitive cell values that mean "no value" in the feeds.
NULL_TOKENS = ("", "null", "NULL", "None", "none", "nan", "NaN", "NAN", "NA", "#N/A")


def ident(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A SQL string literal; characters outside printable ASCII as \\uXXXX escapes."""
    out = []
    for ch in text:
        if ch in ("'", "\\") or not (" " <= ch <= "~"):
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def sql_regex(pattern: str) -> str:
    """A raw SQL string literal for a regular expression (no escape processing)."""
    if "'" in pattern:
        raise ValueError("patterns must not contain a single quote")
    return "r'" + pattern + "'"


_WHITESPACE = sql_string("".join(WHITESPACE_CHARS))
_TOKENS = sql_string(",".join(NULL_TOKENS))


def trim_sql(c: str) -> str:
    """SQL: SQL expression ``c`` without leading and trailing white space."""
    return f"trim(BOTH {_WHITESPACE} FROM {c})"


def present_of_trimmed_sql(t: str) -> str:
    """SQL: an already trimmed cell, or null when it is a null token.

    One search in the list of tokens makes a tenth of the code that comparing with each would.
    """
    return f"CASE WHEN find_in_set({t}, {_TOKENS}) > 0 THEN NULL ELSE {t} END"


def present_sql(c: str) -> str:
    return present_of_trimmed_sql(f"({trim_sql(c)})")


def trim_cell(name: str) -> Column:
    """Column ``name`` without leading and trailing white space."""
    return F.expr(trim_sql(ident(name)))


def present_of_trimmed(name: str) -> Column:
    """Column ``name`` (already trimmed), or null when it is a null token."""
    return F.expr(present_of_trimmed_sql(ident(name)))


def present_text(name: str) -> Column:
    """Trimmed cell text, or null when the cell is missing."""
    return F.expr(present_sql(ident(name)))


def clean_text(name: str) -> Column:
    """Trimmed cell text, with missing cells as the empty string."""
    return F.expr(f"coalesce({present_sql(ident(name))}, '')")
