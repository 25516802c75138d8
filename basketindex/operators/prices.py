"""Operators on the cleaned price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import positive_finite

DAILY_PRICE_KEYS = ("change_date", "product_id", "category_id")


def valid_prices(prices: DataFrame) -> DataFrame:
    """Observations usable in an index: non-null, finite and positive prices."""
    return prices.where(positive_finite(F.col("price")))


def daily_geometric_price(valid: DataFrame) -> DataFrame:
    """Geometric mean price per day, product and category.

    ``exp(avg(ln p))`` is algebraic, so Spark aggregates partially before the
    shuffle: a product observed in many stores on one day (a hot key) is
    reduced inside each map task and reaches the exchange as one row per task.
    """
    return (valid.groupBy(*DAILY_PRICE_KEYS)
            .agg(F.exp(F.avg(F.ln("price"))).alias("price"),
                 F.count(F.lit(1)).alias("observations")))


def price_sums(valid: DataFrame) -> DataFrame:
    """Per day, product and category, the parts of the geometric mean that add up over loads: ``log_sum, observations``."""
    return (valid.groupBy(*DAILY_PRICE_KEYS)
            .agg(F.sum(F.ln("price")).alias("log_sum"), F.count(F.lit(1)).alias("observations")))


def daily_price_of_sums(sums: DataFrame) -> DataFrame:
    """:func:`daily_geometric_price` of all the prices behind ``sums``, the :func:`price_sums` of any number of loads."""
    return (sums.groupBy(*DAILY_PRICE_KEYS)
            .agg(F.exp(F.sum("log_sum") / F.sum("observations")).alias("price"),
                 F.sum("observations").alias("observations")))


def store_price_dispersion(valid: DataFrame) -> DataFrame:
    """The geometric mean of each day, product and category with the spread of the store prices behind it.

    ``cv`` is the standard deviation (divisor n) over the arithmetic mean, exactly 0 where all prices
    are equal. ``stores`` counts the distinct codes that are not empty. ``valid`` carries ``store_code``.
    """
    low, high = F.min("price"), F.max("price")
    return (valid.groupBy(*DAILY_PRICE_KEYS)
            .agg(F.exp(F.avg(F.ln("price"))).alias("price"),
                 F.count(F.lit(1)).alias("observations"),
                 low.alias("min_price"), high.alias("max_price"),
                 F.when(low == high, F.lit(0.0)).otherwise(F.stddev_pop("price") / F.avg("price")).alias("cv"),
                 F.count_distinct(F.when(F.col("store_code") != "", F.col("store_code"))).alias("stores")))


def price_date_range(valid: DataFrame) -> DataFrame:
    """One row: first and last date with a valid price (null when there is none)."""
    return valid.agg(F.min("change_date").alias("min_date"),
                     F.max("change_date").alias("max_date"))


def product_category_conflicts(valid: DataFrame) -> DataFrame:
    """Products priced under more than one category on the same day.

    Distinct (date, product, category) triples are formed first, which is
    aggregated map-side, so a product with very many observations per day
    contributes at most one row per category to the second aggregation.
    """
    triples = valid.select(*DAILY_PRICE_KEYS).distinct()
    return (triples.groupBy("change_date", "product_id")
            .agg(F.count(F.lit(1)).alias("categories"),
                 F.sort_array(F.collect_list("category_id")).alias("category_ids"))
            .where(F.col("categories") > 1))
