"""Typing many raw text cells at once, in layered projections.

Trimming, null-token checks and number normalisation each read a cell
several times.  Written as one nested expression per output column, the
generated code repeats that work and can outgrow the JVM's 64 KB method
limit, which silently drops whole-stage code generation.  Here every layer
is its own ``select``: trimmed text, then present text, then normalised
number text, then the typed value.  Spark keeps the layers apart (it does
not inline an expensive expression that is read more than once), so each
cell is trimmed and normalised exactly once per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dates import date_of_text
from .numbers import double_of_number_text, long_of_number_text, normalise_number_text
from .text import present_of_trimmed, trim_cell

TEXT = "text"
LONG = "long"
DOUBLE = "double"
DATE = "date"
RAW = "raw"
_NUMERIC = (LONG, DOUBLE)


@dataclass(frozen=True)
class CellKinds:
    """One output column: ``alias`` typed as ``kind`` from raw cell ``source``.

    ``default`` replaces a missing or bad value (None keeps null).  ``RAW``
    passes the cell through untouched.
    """

    alias: str
    source: str
    kind: str
    default: object = None


def stage_cells(df: DataFrame, keep: list[str], cells: list[CellKinds]) -> DataFrame:
    """``keep`` columns plus one typed column per entry of ``cells``.

    The typed row leaves through a one-element ``inline`` generator.  Filters
    on typed columns cannot be pushed below a generator, so a later
    ``where(weight > 0)`` tests the finished value instead of being rewritten
    into (and multiplying) the whole parsing expression over the raw scan.
    """
    present_cols = set(df.columns)
    sources = []
    for c in cells:
        if c.kind != RAW and c.source not in sources:
            sources.append(c.source)
    raws = [c for c in cells if c.kind == RAW]

    def raw(name: str) -> Column:
        return F.col(name) if name in present_cols else F.lit(None).cast("string").alias(name)

    missing = [s for s in sources if s not in present_cols]
    if missing:
        df = df.select("*", *[raw(s) for s in missing])
    keep_cols = [F.col(k) for k in keep]
    raw_cols = [raw(c.source).alias(f"{c.alias}__raw") for c in raws]
    raw_refs = [F.col(f"{c.alias}__raw") for c in raws]

    trimmed = df.select(*keep_cols, *raw_cols,
                        *[trim_cell(s).alias(f"{s}__t") for s in sources])
    present = trimmed.select(*keep_cols, *raw_refs,
                             *[present_of_trimmed(f"{s}__t").alias(f"{s}__p") for s in sources])
    numeric = {c.source for c in cells if c.kind in _NUMERIC}
    normalised = present.select(
        *keep_cols, *raw_refs, *[F.col(f"{s}__p") for s in sources],
        *[normalise_number_text(f"{s}__p").alias(f"{s}__n") for s in sources if s in numeric])

    def typed(c: CellKinds) -> Column:
        if c.kind == RAW:
            return F.col(f"{c.alias}__raw").alias(c.alias)
        if c.kind == TEXT:
            value = F.col(f"{c.source}__p")
        elif c.kind == LONG:
            value = long_of_number_text(f"{c.source}__n")
        elif c.kind == DOUBLE:
            value = double_of_number_text(f"{c.source}__n")
        elif c.kind == DATE:
            value = date_of_text(f"{c.source}__p")
        else:
            raise ValueError(f"unknown cell kind {c.kind!r}")
        if c.default is not None:
            value = F.coalesce(value, F.lit(c.default))
        return value.alias(c.alias)

    row = F.struct(*keep_cols, *[typed(c) for c in cells])
    return normalised.select(F.inline(F.array(row)))
