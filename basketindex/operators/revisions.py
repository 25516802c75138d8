"""How indices published early were revised as late price files arrived.

Prices are first reduced to sums of logarithms per day, product, category and day of arrival. Such
sums can be added up to any publication day, so the price lines are read once for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import INDEX_TYPES, LEVEL_CATEGORY, LEVEL_TOTAL, TOTAL_CATEGORY_ID
from .files import loaded_files
from .indices import GROUP_KEYS, guarded_values

DAILY_KEYS = ["change_date", "product_id", "category_id"]
MEAN = "exp(sum(logs) / sum(n)) AS price"


def arrival_sums(valid: DataFrame, price_files: DataFrame) -> DataFrame:
    """``logs`` (sum of ``ln(price)``) and ``n`` per day, product, category and ``arrived``, the day their file came first."""
    arrivals = loaded_files(price_files).select("file_id", F.col("arrived_at").cast("date").alias("arrived"))
    # One row per file first: the delivery log then meets far fewer rows than there are lines.
    per_file = valid.groupBy(*DAILY_KEYS, "file_id").agg(F.sum(F.ln("price")).alias("logs"), F.count(F.lit(1)).alias("n"))
    return per_file.join(arrivals, "file_id").groupBy(*DAILY_KEYS, "arrived").agg(F.sum("logs").alias("logs"), F.sum("n").alias("n"))


def daily_prices(sums: DataFrame) -> DataFrame:
    """The daily geometric means over all arrivals."""
    return sums.groupBy(*DAILY_KEYS).agg(F.expr(MEAN))


def known_base_prices(sums: DataFrame, base_date) -> DataFrame:
    """Per product, the count, sum and reciprocal sum of its base prices as they were known from ``since`` up to before ``until``.

    A price is known from the day after its file arrived. ``until`` is null for the last state.
    """
    base = sums.where(F.col("change_date") == F.lit(base_date).cast("date"))
    steps = base.select("product_id", F.date_add("arrived", 1).alias("since")).distinct()
    known = (steps.join(base, "product_id").where(F.col("arrived") < F.col("since"))
             .groupBy("product_id", "since", "category_id").agg(F.expr(MEAN))
             .groupBy("product_id", "since").agg(F.count(F.lit(1)).alias("n0"), F.sum("price").alias("s0"), F.sum(1 / F.col("price")).alias("r0")))
    return known.withColumn("until", F.lead("since").over(Window.partitionBy("product_id").orderBy("since")))


def published_values(sums: DataFrame, basket: DataFrame, base_date, lags: list[int]) -> DataFrame:
    """The three indices of each date as published ``lag_days`` later, from the files that had arrived before that day.

    Returns ``lag_days, date, index_level, category_id`` and a column per index type, null where it is withheld.
    """
    published = F.explode(F.array(*[F.lit(lag) for lag in lags])).alias("lag_days")
    current = (sums.where(F.col("change_date") >= F.lit(base_date).cast("date")).select("*", published)
               .withColumn("day", F.expr("date_add(change_date, lag_days)")).where(F.col("arrived") < F.col("day"))
               .groupBy("lag_days", "day", *DAILY_KEYS).agg(F.expr(MEAN)))
    weights = basket.groupBy("product_id").agg(F.sum("weight").alias("sw"), F.count(F.lit(1)).alias("nw"))
    pairs = (current.join(known_base_prices(sums, base_date).join(weights, "product_id"), "product_id")
             .where((F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))))
    total = F.grouping("category_id") == 1
    price = F.col("price")
    values = (pairs.withColumnRenamed("change_date", "date")
              .groupingSets([["lag_days", "date"], ["lag_days", "date", "category_id"]], "lag_days", "date", "category_id")
              .agg(F.sum(F.col("sw") * F.col("s0")).alias("sum_a"), F.sum(price * F.col("sw") * F.col("n0")).alias("sum_b"),
                   F.sum(price * price * F.col("sw") * F.col("r0")).alias("sum_c"), total.alias("total")))
    levels = values.select("lag_days", "date", F.when(F.col("total"), LEVEL_TOTAL).otherwise(LEVEL_CATEGORY).alias("index_level"),
                           F.when(F.col("total"), F.lit(TOTAL_CATEGORY_ID).cast("long")).otherwise(F.col("category_id")).alias("category_id"),
                           "sum_a", "sum_b", "sum_c")
    return guarded_values(levels, ("lag_days", *GROUP_KEYS))


def index_revisions(final: DataFrame, published: DataFrame, lags: list[int]) -> DataFrame:
    """Each value of the ``final`` long result beside the one published after each lag; ``revision`` is null where there was none."""
    keys = ["lag_days", *GROUP_KEYS, "index_type"]
    first = published.unpivot(["lag_days", *GROUP_KEYS], list(INDEX_TYPES), "index_type", "first_value")
    rows = final.select(F.explode(F.array(*[F.lit(lag) for lag in lags])).alias("lag_days"), *GROUP_KEYS, "index_type", F.col("index_value").alias("final_value"))
    # Adding 0.0 turns a negative zero into zero.
    revision = F.round(F.col("final_value") - F.col("first_value"), 9) + F.lit(0.0)
    return rows.join(first, keys, "left").select(*keys, "first_value", "final_value", revision.alias("revision"))
