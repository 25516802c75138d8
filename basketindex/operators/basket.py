"""The base basket: quantity weights from the product snapshot of the base date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import positive_finite


def positive_weights(products: DataFrame) -> DataFrame:
    """Snapshot rows whose weight is finite and above zero."""
    return products.where(positive_finite(F.col("weight")))


def base_basket(products: DataFrame, base_date) -> DataFrame:
    """``product_id, weight`` of the snapshot dated ``base_date``, one row per listing.

    The equality on ``dt`` prunes a table partitioned by snapshot date to a
    single partition.
    """
    return (positive_weights(products)
            .where(F.col("dt") == F.lit(base_date).cast("date"))
            .select("product_id", "weight"))


def snapshot_duplicates(products: DataFrame) -> DataFrame:
    """Products listed more than once in one snapshot, with their weights."""
    return (products.groupBy("dt", "product_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.countDistinct("weight").alias("distinct_weights"),
                 F.sum("weight").alias("total_weight"))
            .where(F.col("listings") > 1))
