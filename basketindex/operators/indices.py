"""Laspeyres, Paasche and Fisher price indices against a fixed base date.

For base date ``b`` and each date ``t >= b``, with ``p`` the daily geometric
mean price per (date, product, category) and ``w`` the base snapshot weight:

* the matched sample pairs every ``p`` row on ``t`` (``pt``, its category)
  with every basket listing of the product (``w``) and every ``p`` row of the
  product on ``b`` (``p0``, any category) - matching on the product only;
* per date (level ``total``) or per date and current category (level
  ``category``):  ``A = sum w*p0``, ``B = sum w*pt``, ``C = sum w*pt*pt/p0``;
* Laspeyres ``B/A``, Paasche ``C/B`` (current quantities imputed as
  ``w*pt/p0``), Fisher ``sqrt(L*P)``.  The base level is 1.0.

The pairs are never materialised for the index itself: the base side of a
product reduces to four numbers (``sum w * sum p0``, ``sum w * count p0``,
``sum w * sum 1/p0``, pair count), computed by a window per product over the
same daily rows, and both levels come out of a single grouping-sets
aggregate (one shuffle of date-level partial sums).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_finite
from ..schemas import (INDEX_TYPES, LEVEL_CATEGORY, LEVEL_TOTAL, TOTAL_CATEGORY_ID,
                       TOTAL_CATEGORY_NAME)

DENOMINATOR = "denominator"
NOT_FINITE = "not_finite"
NONPOSITIVE = "nonpositive"


def _base(base_date) -> F.Column:
    return F.lit(base_date).cast("date")


def matched_sample(daily: DataFrame, basket: DataFrame, base_date) -> DataFrame:
    """Every (current price, base weight, base price) pair, duplicates multiplying.

    ``daily``: ``change_date, product_id, category_id, price``;
    ``basket``: ``product_id, weight``.
    """
    base = _base(base_date)
    p0 = (daily.where(F.col("change_date") == base)
          .select("product_id", F.col("price").alias("base_price")))
    anchors = basket.join(p0, "product_id")
    current = daily.where(F.col("change_date") >= base)
    return (current.join(anchors, "product_id")
            .select(F.col("change_date").alias("date"), "product_id", "category_id",
                    "weight", "base_price", "price"))


def base_factors(daily: DataFrame, basket: DataFrame, base_date) -> DataFrame:
    """Per product, the base side of its pairs reduced to sums.

    ``k_a = sum(w) * sum(p0)``, ``k_b = sum(w) * count(p0)``,
    ``k_c = sum(w) * sum(1/p0)``, ``pairs = count(w) * count(p0)``.
    """
    base = _base(base_date)
    weights = basket.groupBy("product_id").agg(F.sum("weight").alias("sw"),
                                               F.count(F.lit(1)).alias("nw"))
    p0 = (daily.where(F.col("change_date") == base)
          .groupBy("product_id")
          .agg(F.count(F.lit(1)).alias("n0"), F.sum("price").alias("s0"),
               F.sum(1.0 / F.col("price")).alias("r0")))
    return weights.join(p0, "product_id").select(
        "product_id",
        (F.col("sw") * F.col("s0")).alias("k_a"),
        (F.col("sw") * F.col("n0")).alias("k_b"),
        (F.col("sw") * F.col("r0")).alias("k_c"),
        (F.col("nw") * F.col("n0")).alias("pairs"),
    )


def pair_contributions(daily: DataFrame, basket: DataFrame, base_date, dates=None) -> DataFrame:
    """One row per current price row with its share of A, B, C and pairs.

    ``dates`` optionally restricts the current side to a list of dates; the
    base side always comes from ``base_date``.

    The daily prices are read once: rows from the base date on are joined to
    the product's summed basket weights, and a window per product collects
    the base-date count, sum and reciprocal sum of prices from the same rows.
    Both the join and the window are keyed by product, so they share one
    shuffle of the (already aggregated) daily rows.
    """
    base = _base(base_date)
    current = daily.where(F.col("change_date") >= base)
    if dates is not None:
        wanted = [F.lit(d).cast("date") for d in dates]
        current = current.where(F.col("change_date").isin(wanted) | (F.col("change_date") == base))
    weights = basket.groupBy("product_id").agg(F.sum("weight").alias("sw"),
                                               F.count(F.lit(1)).alias("nw"))
    on_base = F.col("change_date") == base
    product = Window.partitionBy("product_id")
    with_base = (current.join(weights, "product_id")
                 .select("*",
                         F.count(F.when(on_base, F.lit(1))).over(product).alias("n0"),
                         F.sum(F.when(on_base, F.col("price"))).over(product).alias("s0"),
                         F.sum(F.when(on_base, 1.0 / F.col("price"))).over(product).alias("r0"))
                 .where(F.col("n0") > 0))
    if dates is not None:
        with_base = with_base.where(F.col("change_date").isin(wanted))
    return with_base.select(
        F.col("change_date").alias("date"), "product_id", "category_id",
        (F.col("sw") * F.col("s0")).alias("a"),
        (F.col("price") * F.col("sw") * F.col("n0")).alias("b"),
        (F.col("price") * F.col("price") * F.col("sw") * F.col("r0")).alias("c"),
        (F.col("nw") * F.col("n0")).alias("pairs"),
    )


def index_sums(contributions: DataFrame) -> DataFrame:
    """A, B, C and pair counts per date (total) and per date and category.

    One aggregate over grouping sets ``(date)`` and ``(date, category_id)``;
    the level comes from ``grouping()``, so a real category 0 never mixes
    with the total.
    """
    sums = (contributions
            .groupingSets([["date"], ["date", "category_id"]], "date", "category_id")
            .agg(F.sum("a").alias("sum_a"), F.sum("b").alias("sum_b"),
                 F.sum("c").alias("sum_c"), F.sum("pairs").alias("pairs"),
                 F.grouping("category_id").alias("_total")))
    level = F.when(F.col("_total") == 1, F.lit(LEVEL_TOTAL)).otherwise(F.lit(LEVEL_CATEGORY))
    return sums.select(
        "date", level.alias("index_level"),
        F.when(F.col("_total") == 1, F.lit(TOTAL_CATEGORY_ID).cast("long"))
         .otherwise(F.col("category_id")).alias("category_id"),
        "sum_a", "sum_b", "sum_c", "pairs")


def _ratio(num: str, den: str) -> F.Column:
    return F.try_divide(F.col(num), F.col(den))


def raw_values(sums: DataFrame) -> DataFrame:
    """Unguarded L, P and F next to the sums they come from."""
    lasp = _ratio("sum_b", "sum_a")
    paas = _ratio("sum_c", "sum_b")
    return (sums.withColumn("laspeyres", lasp).withColumn("paasche", paas)
            .withColumn("fisher", F.sqrt(F.try_multiply(F.col("laspeyres"), F.col("paasche")))))


def _not_finite(x: F.Column) -> F.Column:
    return ~F.coalesce(is_finite(x), F.lit(False))


GROUP_KEYS = ("date", "index_level", "category_id")


def guard_reasons(values: DataFrame, keys=GROUP_KEYS) -> DataFrame:
    """Why each value is withheld (null when it is kept)."""
    a_ok = F.col("sum_a") > 0
    b_ok = F.col("sum_b") > 0
    lasp_reason = (F.when(~a_ok | F.col("sum_a").isNull(), F.lit(DENOMINATOR))
                    .when(_not_finite(F.col("laspeyres")), F.lit(NOT_FINITE)))
    paas_reason = (F.when(~b_ok | F.col("sum_b").isNull(), F.lit(DENOMINATOR))
                    .when(_not_finite(F.col("paasche")), F.lit(NOT_FINITE)))
    fisher_reason = (F.when(~a_ok | ~b_ok | F.col("sum_a").isNull() | F.col("sum_b").isNull(),
                            F.lit(DENOMINATOR))
                      .when(~(F.col("laspeyres") > 0) | ~(F.col("paasche") > 0)
                            | F.col("laspeyres").isNull() | F.col("paasche").isNull(),
                            F.lit(NONPOSITIVE))
                      .when(_not_finite(F.col("fisher")), F.lit(NOT_FINITE)))
    return values.select(
        *keys,
        F.col("laspeyres"), F.col("paasche"), F.col("fisher"),
        lasp_reason.alias("laspeyres_reason"), paas_reason.alias("paasche_reason"),
        fisher_reason.alias("fisher_reason"))


def guarded_values(sums: DataFrame, keys=GROUP_KEYS) -> DataFrame:
    """L, P and F per group, each null where it is withheld as degenerate."""
    checked = guard_reasons(raw_values(sums), keys)
    return checked.select(
        *keys,
        *[F.when(F.col(f"{t}_reason").isNull(), F.col(t)).alias(t) for t in INDEX_TYPES])


def degenerate_values(sums: DataFrame) -> DataFrame:
    """One row per withheld value: ``date, index_level, category_id, index_type, reason``."""
    checked = guard_reasons(raw_values(sums))
    stacked = checked.select(
        "date", "index_level", "category_id",
        F.explode(F.array(*[F.struct(F.lit(t).alias("index_type"),
                                     F.col(f"{t}_reason").alias("reason"))
                            for t in INDEX_TYPES])).alias("v"))
    return (stacked.select("date", "index_level", "category_id", "v.index_type", "v.reason")
            .where(F.col("reason").isNotNull()))


def category_names(categories: DataFrame) -> DataFrame:
    """One name per category id: the smallest in code-point order."""
    return categories.groupBy("category_id").agg(F.min("category").alias("category_name"))


def name_groups(values: DataFrame, names: DataFrame) -> DataFrame:
    """Attach ``category_name``: 'ALL' for totals, '' for unknown categories.

    ``names`` is one row per category id after aggregation; the join is left
    to adaptive execution, which broadcasts it when its measured size is small.
    """
    joined = values.join(names, "category_id", "left")
    name = (F.when(F.col("index_level") == LEVEL_TOTAL, F.lit(TOTAL_CATEGORY_NAME))
             .otherwise(F.coalesce(F.col("category_name"), F.lit(""))))
    return joined.withColumn("category_name", name)


def long_result(named: DataFrame, base_date) -> DataFrame:
    """Stack the three index columns into the long result; withheld values are absent."""
    stacked = named.unpivot(
        ["date", "index_level", "category_id", "category_name"],
        list(INDEX_TYPES), "index_type", "index_value")
    return (stacked.where(F.col("index_value").isNotNull())
            .select("date", "index_level", "category_id", "category_name", "index_type",
                    "index_value", _base(base_date).alias("base_date")))


def compute_index_result(daily: DataFrame, basket: DataFrame, categories: DataFrame,
                         base_date, dates=None) -> DataFrame:
    """All three index types at both levels, long format, for dates from the base on."""
    sums = index_sums(pair_contributions(daily, basket, base_date, dates))
    named = name_groups(guarded_values(sums), category_names(categories))
    return long_result(named, base_date)


def index_values_by_base(tagged: DataFrame, products: DataFrame, bases: list) -> DataFrame:
    """L, P and F per ``base_date`` and group, of daily prices that are each tagged with a base date.

    Prices on a base date must carry that date as a tag of their own, as they are its base prices.
    """
    weights = (products.where((F.col("weight") > 0) & (F.col("weight") < F.lit(float("inf"))))
               .where(F.col("dt").isin([F.lit(b).cast("date") for b in bases]))
               .groupBy(F.col("dt").alias("base_date"), "product_id")
               .agg(F.sum("weight").alias("sw"), F.count(F.lit(1)).alias("nw")))
    on_base = F.col("change_date") == F.col("base_date")
    product = Window.partitionBy("base_date", "product_id")
    contributions = (tagged.join(weights, ["base_date", "product_id"])
                     .select("*",
                             F.count(F.when(on_base, F.lit(1))).over(product).alias("n0"),
                             F.sum(F.when(on_base, F.col("price"))).over(product).alias("s0"),
                             F.sum(F.when(on_base, 1.0 / F.col("price"))).over(product).alias("r0"))
                     .where(F.col("n0") > 0)
                     .select("base_date", F.col("change_date").alias("date"), "category_id",
                             (F.col("sw") * F.col("s0")).alias("a"),
                             (F.col("price") * F.col("sw") * F.col("n0")).alias("b"),
                             (F.col("price") * F.col("price") * F.col("sw") * F.col("r0")).alias("c"),
                             (F.col("nw") * F.col("n0")).alias("pairs")))
    sums = (contributions
            .groupingSets([["base_date", "date"], ["base_date", "date", "category_id"]],
                          "base_date", "date", "category_id")
            .agg(F.sum("a").alias("sum_a"), F.sum("b").alias("sum_b"),
                 F.sum("c").alias("sum_c"), F.sum("pairs").alias("pairs"),
                 F.grouping("category_id").alias("_total")))
    level = F.when(F.col("_total") == 1, F.lit(LEVEL_TOTAL)).otherwise(F.lit(LEVEL_CATEGORY))
    sums = sums.select("base_date", "date", level.alias("index_level"),
                       F.when(F.col("_total") == 1, F.lit(TOTAL_CATEGORY_ID).cast("long"))
                        .otherwise(F.col("category_id")).alias("category_id"),
                       "sum_a", "sum_b", "sum_c", "pairs")
    return guard_reasons(raw_values(sums), ("base_date",) + GROUP_KEYS).select(
        "base_date", *GROUP_KEYS,
        *[F.when(F.col(f"{t}_reason").isNull(), F.col(t)).alias(t) for t in INDEX_TYPES])


def multi_base_index_result(daily: DataFrame, products: DataFrame, categories: DataFrame,
                            bases: list) -> DataFrame:
    """The long index result for several base dates at once, in one plan.

    Each daily row is repeated once per base date on or before its date (at
    most ``len(bases)`` copies), weights come from each base's snapshot, and
    the per-product base sums and the grouping-sets aggregate simply gain a
    ``base_date`` key.  The daily prices are computed once for all bases.
    """
    if not bases:
        raise ValueError("at least one base date is needed")
    base_days = F.array(*[F.lit(b).cast("date") for b in sorted(bases)])
    tagged = daily.select("*", F.explode(F.filter(base_days, lambda b: b <= F.col("change_date")))
                          .alias("base_date"))
    checked = index_values_by_base(tagged, products, bases)
    named = name_groups(checked, category_names(categories))
    stacked = named.unpivot(["date", "index_level", "category_id", "category_name", "base_date"],
                            list(INDEX_TYPES), "index_type", "index_value")
    return (stacked.where(F.col("index_value").isNotNull())
            .select("date", "index_level", "category_id", "category_name", "index_type",
                    "index_value", "base_date"))


def coverage_of_contributions(contributions: DataFrame) -> DataFrame:
    """Distinct products and pairs behind each group that yields at least one index value.

    One grouping-sets aggregate gives the sums and the coverage together, so
    the groups kept are exactly those the index result has.
    """
    sums = (contributions
            .groupingSets([["date"], ["date", "category_id"]], "date", "category_id")
            .agg(F.sum("a").alias("sum_a"), F.sum("b").alias("sum_b"),
                 F.sum("c").alias("sum_c"), F.sum("pairs").alias("pairs"),
                 F.countDistinct("product_id").alias("products"),
                 F.grouping("category_id").alias("_total")))
    level = F.when(F.col("_total") == 1, F.lit(LEVEL_TOTAL)).otherwise(F.lit(LEVEL_CATEGORY))
    keyed = sums.select("date", level.alias("index_level"),
                        F.when(F.col("_total") == 1, F.lit(TOTAL_CATEGORY_ID).cast("long"))
                         .otherwise(F.col("category_id")).alias("category_id"),
                        "sum_a", "sum_b", "sum_c", "pairs", "products")
    checked = guard_reasons(raw_values(keyed), GROUP_KEYS + ("pairs", "products"))
    kept = F.lit(False)
    for t in INDEX_TYPES:
        kept = kept | F.col(f"{t}_reason").isNull()
    return checked.where(kept).select("date", "index_level", "category_id",
                                      "products", F.col("pairs").cast("long").alias("pairs"))


def matched_coverage(sample: DataFrame) -> DataFrame:
    """Distinct products and pairs behind each (date, level, category) group."""
    return (sample
            .groupingSets([["date"], ["date", "category_id"]], "date", "category_id")
            .agg(F.countDistinct("product_id").alias("products"),
                 F.count(F.lit(1)).alias("pairs"),
                 F.grouping("category_id").alias("_total"))
            .select("date",
                    F.when(F.col("_total") == 1, F.lit(LEVEL_TOTAL))
                     .otherwise(F.lit(LEVEL_CATEGORY)).alias("index_level"),
                    F.when(F.col("_total") == 1, F.lit(TOTAL_CATEGORY_ID).cast("long"))
                     .otherwise(F.col("category_id")).alias("category_id"),
                    "products", "pairs"))


def fisher_from_stored(stored: DataFrame) -> DataFrame:
    """Fisher values derived from stored Laspeyres and Paasche rows.

    Pairs rows of the same date, level, category and base date; both values
    must be above zero and their product finite.
    """
    keys = ["date", "index_level", "category_id", "base_date"]
    lasp = (stored.where(F.col("index_type") == "laspeyres")
            .select(*keys, F.col("index_value").alias("l")))
    paas = (stored.where(F.col("index_type") == "paasche")
            .select(*keys, F.col("index_value").alias("p")))
    product = F.try_multiply(F.col("l"), F.col("p"))
    return (lasp.join(paas, keys)
            .where((F.col("l") > 0) & (F.col("p") > 0) & is_finite(product))
            .select(*keys, F.sqrt(product).alias("index_value")))


def index_order_violations(stored: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Groups where Paasche >= Fisher >= Laspeyres fails beyond a relative tolerance."""
    wide = (stored.groupBy("date", "index_level", "category_id")
            .pivot("index_type", list(INDEX_TYPES)).agg(F.first("index_value")))
    full = wide.where(F.col("laspeyres").isNotNull() & F.col("paasche").isNotNull()
                      & F.col("fisher").isNotNull())
    bad = ((F.col("paasche") < F.col("fisher") * (1 - tolerance))
           | (F.col("fisher") < F.col("laspeyres") * (1 - tolerance)))
    return full.where(bad).select("date", "index_level", "category_id",
                                  "laspeyres", "paasche", "fisher")
