"""Cleaning of the raw feeds into typed tables.

Every step is a single ``select`` of native column expressions followed by a
row filter, so cleaning is a narrow, map-only stage: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.staging import DATE, DOUBLE, LONG, RAW, TEXT, CellKinds, stage_cells
from ..schemas import PRICE_COLUMNS
from .files import distinct_lines, loaded_lines, without_copies

BAD_PRODUCT_ID = "bad_product_id"
BAD_CHANGE_DATE = "bad_change_date"


def conform_columns(lines: DataFrame, columns=PRICE_COLUMNS, keep=("file_id", "line_no")) -> DataFrame:
    """Keep ``keep`` plus ``columns`` in order; a missing or null cell becomes ''.

    Columns absent from ``lines`` are added as ''; other columns are dropped.
    """
    present = set(lines.columns)
    cells = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in present else F.lit("").alias(c)
             for c in columns]
    return lines.select(*[F.col(k) for k in keep], *cells)


CATEGORY_CELLS = [
    CellKinds("category_id", "category_id", LONG, 0),
    CellKinds("category", "category", TEXT, ""),
    CellKinds("hierarchy", "hierarchy", LONG, 0),
    CellKinds("weight", "weight", DOUBLE, 0.0),
    CellKinds("price", "price", DOUBLE),
    CellKinds("parent", "parent", LONG),
]

PRODUCT_CELLS = [
    CellKinds("product_id", "product_id", LONG, 0),
    CellKinds("category_id", "category_id", LONG, 0),
    CellKinds("name", "name", TEXT, ""),
    CellKinds("weight", "weight", DOUBLE, 0.0),
    CellKinds("price", "price", DOUBLE),
    CellKinds("change_count", "change_count", LONG, 0),
]

PRICE_CELLS = [
    CellKinds("product_id", "product_id", LONG, 0),
    CellKinds("category_id", "category_id", LONG, 0),
    CellKinds("name", "name", TEXT, ""),
    CellKinds("price", "price", DOUBLE),
    CellKinds("change_date", "change_date", DATE),
]


def clean_categories(categories: DataFrame) -> DataFrame:
    """Typed category rows; only rows with a positive id survive."""
    typed = stage_cells(categories, [], CATEGORY_CELLS)
    return (typed.withColumn("hierarchy", F.coalesce(F.col("hierarchy").try_cast("int"), F.lit(0)))
            .where(F.col("category_id") > 0))


def clean_products(products: DataFrame, dt=None) -> DataFrame:
    """Typed product snapshot rows, stamped with ``dt`` (or each row's own ``dt``)."""
    source = products if dt is None else products.withColumn("dt", F.lit(dt).cast("date"))
    typed = stage_cells(source, ["dt"], PRODUCT_CELLS)
    return (typed.select(*[c.alias for c in PRODUCT_CELLS], "dt")
            .where(F.col("product_id") > 0))


def typed_price_lines(lines: DataFrame, extra_raw: tuple[str, ...] = (),
                      cells: list[CellKinds] | None = None) -> DataFrame:
    """Typed price cells of raw lines, before the row filter.

    ``lines`` carries ``file_id, line_no``, usually ``source_path``, and the
    raw cells; ``extra_raw`` names raw cells to carry along as
    ``<name>_text``.
    """
    chosen = (PRICE_CELLS if cells is None else cells) + \
        [CellKinds(f"{c}_text", c, RAW) for c in extra_raw]
    keep = [c for c in ("file_id", "line_no", "source_path") if c in lines.columns]
    return stage_cells(lines, keep, chosen)


def keep_usable_lines(typed: DataFrame) -> DataFrame:
    return typed.where((F.col("product_id") > 0) & F.col("change_date").isNotNull())


def typed_distinct_lines(lines: DataFrame, extra_raw: tuple[str, ...] = (), copies: bool = True) -> DataFrame:
    """Typed cells of raw lines, one row per ``(file_id, line_no)``, before the row filter.

    Copies are removed first, on the raw cells.  Lines without a copy are
    typed where they are read and never shuffled.  ``copies`` is false for
    lines that are known to hold none.
    """
    wanted = ["file_id", "line_no", "source_path", *[c for c in PRICE_COLUMNS if c in lines.columns]]
    chosen = lines.select(*wanted)
    return typed_price_lines(without_copies(chosen) if copies else chosen, extra_raw)


def typed_line_keys(lines: DataFrame) -> DataFrame:
    """Only what decides whether a line is kept: ``file_id, line_no, product_id, change_date``, typed, copies removed."""
    cells = [c for c in PRICE_CELLS if c.alias in ("product_id", "change_date")]
    return typed_price_lines(distinct_lines(lines.select("file_id", "line_no", *[c.source for c in cells])), cells=cells)


def usable_rows(typed: DataFrame) -> DataFrame:
    """Rows of typed lines that the price table keeps, in its column order."""
    return keep_usable_lines(typed).select(
        "file_id", "line_no", "product_id", "category_id", "name", "price",
        "change_date", "source_path")


OBSERVATION_COLUMNS = ("file_id", "line_no", "product_id", "category_id", "price", "change_date")
OBSERVATION_CELLS = [c for c in PRICE_CELLS if c.alias != "name"]


def price_observations(lines: DataFrame) -> DataFrame:
    """The numeric part of the price table: ``file_id, line_no, product_id,
    category_id, price, change_date`` for kept lines.

    Names and paths are dropped before copies are removed, so the
    deduplicating shuffle carries only the cells the indices need.
    """
    raw = lines.select("file_id", "line_no",
                       *[c.source for c in OBSERVATION_CELLS if c.source in lines.columns])
    typed = typed_price_lines(distinct_lines(raw), cells=OBSERVATION_CELLS)
    return keep_usable_lines(typed).select(*OBSERVATION_COLUMNS)


def store_observations(lines: DataFrame) -> DataFrame:
    """:func:`price_observations` with ``store_code``, cleaned as text ('' where it is missing)."""
    cells = [*OBSERVATION_CELLS, CellKinds("store_code", "store_code", TEXT, "")]
    raw = lines.select("file_id", "line_no", *[c.source for c in cells])
    typed = typed_price_lines(distinct_lines(raw), cells=cells)
    return keep_usable_lines(typed).select(*OBSERVATION_COLUMNS, "store_code")


def clean_price_lines(lines: DataFrame) -> DataFrame:
    """Clean raw price lines of loaded files (``source_path`` attached).

    Copies are removed, then cells typed; the row filter sits above the
    typing generator, so Catalyst cannot push date and number predicates
    back into the parsing expressions and each cell is parsed once.
    """
    return usable_rows(typed_distinct_lines(lines))


def clean_prices(price_lines: DataFrame, price_files: DataFrame) -> DataFrame:
    """The price table: lines of loaded files, typed, with a usable id and date."""
    return clean_price_lines(loaded_lines(price_lines, price_files))


def price_observations_of(price_lines: DataFrame, price_files: DataFrame) -> DataFrame:
    """:func:`price_observations` of the lines of loaded files."""
    return price_observations(loaded_lines(price_lines, price_files))


def rejected_price_lines(price_lines: DataFrame, price_files: DataFrame) -> DataFrame:
    """Lines of loaded files that cleaning drops, with the first failing reason."""
    lines = loaded_lines(price_lines, price_files)
    typed = typed_distinct_lines(lines, extra_raw=("product_id", "change_date"))
    reason = (F.when(F.col("product_id") <= 0, F.lit(BAD_PRODUCT_ID))
               .when(F.col("change_date").isNull(), F.lit(BAD_CHANGE_DATE)))
    return (typed.select("file_id", "line_no", reason.alias("reason"),
                         "product_id_text", "change_date_text", "source_path")
            .where(F.col("reason").isNotNull()))
