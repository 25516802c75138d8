"""The dated product snapshots as a history of each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_history(products: DataFrame) -> DataFrame:
    """From when to when each product was listed under which category and name.

    One row per longest run of consecutive snapshots with the same state; ``valid_to`` is the next
    snapshot after it, or null. If a snapshot lists a product several times, the smallest category and then
    name count. Only the table of snapshot dates, one row each, is numbered in one task.
    """
    every = Window.orderBy("dt")
    dates = (products.select("dt").distinct()
             .select("dt", F.row_number().over(every).alias("place"), F.lead("dt").over(every).alias("next_dt")))
    states = products.groupBy("product_id", "dt").agg(F.min(F.struct("category_id", "name")).alias("state")).join(F.broadcast(dates), "dt")
    # In a run, the place among all snapshots and the place among those with the same state grow alike.
    same = Window.partitionBy("product_id", "state").orderBy("dt")
    return (states.withColumn("run", F.col("place") - F.row_number().over(same))
            .groupBy("product_id", "state", "run")
            .agg(F.min("dt").alias("valid_from"), F.max(F.struct("dt", "next_dt")).alias("last"), F.count(F.lit(1)).alias("snapshots"))
            .select("product_id", "state.category_id", "state.name", "valid_from", F.col("last.next_dt").alias("valid_to"), "snapshots"))
