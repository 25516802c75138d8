"""Column expressions used by the cleaning and index operators."""

from .dates import parse_date
from .numbers import is_finite, parse_double, parse_long, positive_finite
from .staging import CellKinds, stage_cells
from .text import NULL_TOKENS, clean_text, present_text, trim_cell

__all__ = [
    "NULL_TOKENS", "CellKinds", "clean_text", "is_finite", "parse_date",
    "parse_double", "parse_long", "positive_finite", "present_text", "stage_cells", "trim_cell",
]
