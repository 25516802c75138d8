"""Reports over a stored index result (``date, index_level, category_id,
category_name, index_type, index_value, base_date``).

The result is small next to the price data (dates x categories x 3 types),
but every report is still a DataFrame plan: filters prune the ``date``
partitions, pivots use a fixed value list (no extra job to discover it), and
top-k uses ``orderBy(...).limit`` which plans as a single
``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import INDEX_TYPES, LEVEL_CATEGORY, LEVEL_TOTAL, RESULT_COLUMNS

SLICE_ORDER = ("date", "index_type", "index_level", "category_id")
PREVIEW_ORDER = ("date", "index_level", "category_id", "index_type")


def result_slice(result: DataFrame, index_level: str | None = LEVEL_TOTAL,
                 category_id: int | None = None, start_date=None, end_date=None,
                 index_types=None) -> DataFrame:
    """Rows filtered by level, category, inclusive date bounds and types.

    ``None`` (or an empty type list) means no filter on that field.  Rows
    are ordered by date, type, then level and category.
    """
    out = result
    if index_level is not None:
        out = out.where(F.col("index_level") == index_level)
    if category_id is not None:
        out = out.where(F.col("category_id") == F.lit(category_id).cast("long"))
    if start_date is not None:
        out = out.where(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        out = out.where(F.col("date") <= F.lit(end_date).cast("date"))
    if index_types:
        out = out.where(F.col("index_type").isin(list(index_types)))
    return out.select(*RESULT_COLUMNS).orderBy(*SLICE_ORDER)


def result_summary(result: DataFrame) -> DataFrame:
    return result.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("date").alias("dates"))


def result_date_range(result: DataFrame) -> DataFrame:
    return result.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def type_counts(result: DataFrame, index_level: str = LEVEL_TOTAL) -> DataFrame:
    return (result.where(F.col("index_level") == index_level)
            .groupBy("index_type").agg(F.count(F.lit(1)).alias("rows")))


def available_categories(result: DataFrame) -> DataFrame:
    return (result.where(F.col("index_level") == LEVEL_CATEGORY)
            .select("category_id", "category_name").distinct()
            .orderBy("category_id", "category_name"))


def trend_table(result: DataFrame, index_level: str, category_id: int) -> DataFrame:
    """One row per date, one column per index type (null where a type is absent)."""
    rows = result.where((F.col("index_level") == index_level)
                        & (F.col("category_id") == F.lit(category_id).cast("long")))
    wide = (rows.groupBy("date", "category_id", "category_name", "base_date")
            .pivot("index_type", list(INDEX_TYPES)).agg(F.max("index_value")))
    return wide.select("date", "category_id", "category_name", *INDEX_TYPES,
                       "base_date").orderBy("date")


def series(result: DataFrame, index_level: str, category_id: int,
           index_type: str = "fisher") -> DataFrame:
    """``date, index_value`` of one level, category and type, by date."""
    return (result.where((F.col("index_level") == index_level)
                         & (F.col("category_id") == F.lit(category_id).cast("long"))
                         & (F.col("index_type") == index_type))
            .select("date", "index_value").orderBy("date"))


def total_series(result: DataFrame, index_type: str = "fisher") -> DataFrame:
    return series(result, LEVEL_TOTAL, 0, index_type)


def series_head_tail(points: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest points tagged 'head' and the ``n`` latest tagged 'tail'."""
    head = points.orderBy(F.col("date").asc()).limit(n).select(F.lit("head").alias("part"), "*")
    tail = points.orderBy(F.col("date").desc()).limit(n).select(F.lit("tail").alias("part"), "*")
    return head.unionByName(tail)


def top_categories(result: DataFrame, index_type: str = "fisher", n: int | None = 5) -> DataFrame:
    """Categories ranked by their value on the latest date of that type.

    Ties go to the smaller id.  ``n`` of 0 or None keeps all.
    """
    rows = result.where((F.col("index_level") == LEVEL_CATEGORY)
                        & (F.col("index_type") == index_type))
    latest = rows.agg(F.max("date").alias("date"))
    on_latest = rows.join(latest, "date", "left_semi")
    order = [F.col("index_value").desc(), F.col("category_id").asc()]
    if n:
        # Distributed top-k first; only the n survivors are numbered.
        on_latest = on_latest.orderBy(*order).limit(n)
    ranked = on_latest.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "category_id",
                         "category_name", "index_value").orderBy("rank")


def category_comparison(result: DataFrame, index_type: str = "fisher",
                        top_n: int | None = 5, start_date=None, end_date=None) -> DataFrame:
    """The chosen categories' series, long: one row per (date, category_id).

    The categories are the top ``top_n`` on the latest date of the slice;
    keyed by id, so two categories sharing a name stay apart.
    """
    rows = result_slice(result, LEVEL_CATEGORY, None, start_date, end_date, [index_type])
    chosen = top_categories(rows, index_type, top_n).select("category_id")
    return (rows.join(chosen, "category_id", "left_semi")
            .select("date", "category_id", "index_value").orderBy("date", "category_id"))


def comparison_table(long: DataFrame, category_ids: list[int]) -> DataFrame:
    """The comparison laid out wide: a row per date, a column per category id."""
    return (long.groupBy("date").pivot("category_id", category_ids)
            .agg(F.max("index_value")).orderBy("date"))


def result_preview(result: DataFrame, limit: int = 100) -> DataFrame:
    return result.select(*RESULT_COLUMNS).orderBy(*PREVIEW_ORDER).limit(limit)
