"""Queries computed straight from the landed feed tables, without storing anything.

Each function takes a session and the folder holding the four landing tables
(``category_feed``, ``product_snapshots``, ``price_files``, ``price_lines``
as Parquet) and returns a lazy DataFrame.  They share one cleaning pipeline
(:func:`clean_feeds`), so every query sees the same typed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.staging import DATE, DOUBLE, LONG, TEXT, CellKinds, stage_cells
from ..operators import base_date as base_ops
from ..operators import basket as basket_ops
from ..operators import cleaning, files, indices, prices
from ..schemas import DEFAULT_BASE_DATE, LEVEL_CATEGORY, LEVEL_TOTAL, PRICE_COLUMNS
from ..sources import RawFeeds, read_feed_tables



@dataclass(frozen=True)
class CleanFeeds:
    """The three cleaned tables, as lazy DataFrames.

    ``observations`` is the numeric part of ``prices`` (no names or paths),
    which is all the index computation reads.
    """

    categories: DataFrame
    products: DataFrame
    prices: DataFrame
    observations: DataFrame

    def valid_prices(self) -> DataFrame:
        return prices.valid_prices(self.observations)

    def daily_prices(self) -> DataFrame:
        return prices.daily_geometric_price(self.valid_prices())

    def basket(self, base_date) -> DataFrame:
        return basket_ops.base_basket(self.products, base_date)

    def index_result(self, base_date, dates=None) -> DataFrame:
        return indices.compute_index_result(self.daily_prices(), self.basket(base_date),
                                            self.categories, base_date, dates)

    def index_sums(self, base_date) -> DataFrame:
        contributions = indices.pair_contributions(self.daily_prices(), self.basket(base_date),
                                                   base_date)
        return indices.index_sums(contributions)

    def matched_sample(self, base_date) -> DataFrame:
        return indices.matched_sample(self.daily_prices(), self.basket(base_date), base_date)


def clean_feeds(feeds: RawFeeds) -> CleanFeeds:
    """Clean the raw feeds into the category, product and price tables (lazily)."""
    return CleanFeeds(
        categories=cleaning.clean_categories(feeds.categories),
        products=cleaning.clean_products(feeds.products),
        prices=cleaning.clean_prices(feeds.price_lines, feeds.price_files),
        observations=cleaning.price_observations_of(feeds.price_lines, feeds.price_files),
    )


def _feeds(spark: SparkSession, root: str) -> RawFeeds:
    return read_feed_tables(spark, root)


def _lines(spark: SparkSession, root: str, *cells: str) -> DataFrame:
    """The given cells of each loaded line; the others don't travel through the shuffle that removes copies."""
    feeds = _feeds(spark, root)
    lines = files.loaded_lines(feeds.price_lines, feeds.price_files)
    return files.distinct_lines(lines.select("file_id", "line_no", *cells))


# --- cleaning -------------------------------------------------------------

def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Loaded price lines with the five price cells as text, '' where absent."""
    return cleaning.conform_columns(_lines(spark, root, *PRICE_COLUMNS))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """The name cell of each loaded line, trimmed, null tokens as ''."""
    return stage_cells(_lines(spark, root, "name"), ["file_id", "line_no"],
                       [CellKinds("name_clean", "name", TEXT, "")])


def coerce_ints(spark: SparkSession, root: str) -> DataFrame:
    """The product id cell of each loaded line as an integer (0 or null when bad)."""
    typed = stage_cells(_lines(spark, root, "product_id"), ["file_id", "line_no"],
                        [CellKinds("value_or_null", "product_id", LONG)])
    return typed.select("file_id", "line_no",
                        F.coalesce("value_or_null", F.lit(0).cast("long")).alias("value_or_zero"),
                        "value_or_null")


def coerce_floats(spark: SparkSession, root: str) -> DataFrame:
    """The price cell of each loaded line as a finite double (0.0 or null when bad)."""
    typed = stage_cells(_lines(spark, root, "price"), ["file_id", "line_no"],
                        [CellKinds("value_or_null", "price", DOUBLE)])
    return typed.select("file_id", "line_no",
                        F.coalesce("value_or_null", F.lit(0.0)).alias("value_or_zero"),
                        "value_or_null")


def coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    """The change date cell of each loaded line as a date (null when bad)."""
    return stage_cells(_lines(spark, root, "change_date"), ["file_id", "line_no"],
                       [CellKinds("value", "change_date", DATE)])


def clean_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category table: typed columns, defaults, positive ids only."""
    return cleaning.clean_categories(_feeds(spark, root).categories)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """The product table: every snapshot row with a positive id, under its snapshot date."""
    return cleaning.clean_products(_feeds(spark, root).products)


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """The price table: lines of loaded files with a usable id and date."""
    feeds = _feeds(spark, root)
    return cleaning.clean_prices(feeds.price_lines, feeds.price_files)


def rejected_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of loaded files that cleaning drops, with the reason."""
    feeds = _feeds(spark, root)
    return cleaning.rejected_price_lines(feeds.price_lines, feeds.price_files)


def snapshot_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Products listed more than once in one snapshot, with their weights."""
    return basket_ops.snapshot_duplicates(cleaning.clean_products(_feeds(spark, root).products))


def price_file_selection(spark: SparkSession, root: str) -> DataFrame:
    """Which delivered files a load reads: CSV paths, earliest delivery of each."""
    return files.select_price_files(_feeds(spark, root).price_files)


def price_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and business date per loaded price file."""
    feeds = _feeds(spark, root)
    loaded = files.loaded_files(feeds.price_files)
    lines = feeds.price_lines.join(loaded.select("file_id"), "file_id", "left_semi")
    return files.price_load_report(loaded, cleaning.typed_line_keys(lines))


# --- prices and basket ----------------------------------------------------

def valid_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price observations usable in an index (non-null, finite, above zero)."""
    return (clean_feeds(_feeds(spark, root)).valid_prices()
            .select("file_id", "line_no", "product_id", "category_id", "change_date", "price"))


def price_date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last date with a valid price."""
    return prices.price_date_range(clean_feeds(_feeds(spark, root)).valid_prices())


def daily_geometric_price(spark: SparkSession, root: str) -> DataFrame:
    """Geometric mean price per day, product and category."""
    return clean_feeds(_feeds(spark, root)).daily_prices()


def product_category_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Products priced under more than one category on the same day."""
    return prices.product_category_conflicts(clean_feeds(_feeds(spark, root)).valid_prices())


def base_basket(spark: SparkSession, root: str) -> DataFrame:
    """Products and weights of the snapshot dated on the base date."""
    return clean_feeds(_feeds(spark, root)).basket(DEFAULT_BASE_DATE)


def matched_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every (current price, base weight, base price) pair from the base date on."""
    return clean_feeds(_feeds(spark, root)).matched_sample(DEFAULT_BASE_DATE)


def resolve_base_date(spark: SparkSession, root: str) -> DataFrame:
    """Base resolution for the default base and for an early date with no snapshot.

    Resolution asks a few small questions of the valid prices; they are kept
    on the executors while it runs instead of being parsed again for each.
    """
    clean = clean_feeds(_feeds(spark, root))
    valid = clean.valid_prices().select("product_id", "change_date") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        resolutions = [base_ops.resolve_base(valid, clean.products, b)
                       for b in (DEFAULT_BASE_DATE, "2025-01-01")]
    finally:
        valid.unpersist()
    return base_ops.resolutions_frame(spark, resolutions)


# --- indices --------------------------------------------------------------

def all_indices(spark: SparkSession, root: str) -> DataFrame:
    """All three index types at both levels, long format, not stored."""
    return clean_feeds(_feeds(spark, root)).index_result(DEFAULT_BASE_DATE)


def _one_index(spark: SparkSession, root: str, level: str, index_type: str) -> DataFrame:
    return (all_indices(spark, root)
            .where((F.col("index_level") == level) & (F.col("index_type") == index_type))
            .select("date", "category_id", "category_name", "index_value"))


def laspeyres_total(spark: SparkSession, root: str) -> DataFrame:
    """Overall Laspeyres index per date."""
    return _one_index(spark, root, LEVEL_TOTAL, "laspeyres")


def paasche_total(spark: SparkSession, root: str) -> DataFrame:
    """Overall Paasche index per date."""
    return _one_index(spark, root, LEVEL_TOTAL, "paasche")


def fisher_total(spark: SparkSession, root: str) -> DataFrame:
    """Overall Fisher index per date."""
    return _one_index(spark, root, LEVEL_TOTAL, "fisher")


def laspeyres_category(spark: SparkSession, root: str) -> DataFrame:
    """Laspeyres index per date and category."""
    return _one_index(spark, root, LEVEL_CATEGORY, "laspeyres")


def paasche_category(spark: SparkSession, root: str) -> DataFrame:
    """Paasche index per date and category."""
    return _one_index(spark, root, LEVEL_CATEGORY, "paasche")


def fisher_category(spark: SparkSession, root: str) -> DataFrame:
    """Fisher index per date and category."""
    return _one_index(spark, root, LEVEL_CATEGORY, "fisher")


def degenerate_guards(spark: SparkSession, root: str) -> DataFrame:
    """Index values computed but withheld (zero denominators, overflow, ...)."""
    return indices.degenerate_values(clean_feeds(_feeds(spark, root)).index_sums(DEFAULT_BASE_DATE))


def matched_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Products and pairs behind each computed index group."""
    clean = clean_feeds(_feeds(spark, root))
    contributions = indices.pair_contributions(clean.daily_prices(), clean.basket(DEFAULT_BASE_DATE),
                                               DEFAULT_BASE_DATE)
    return indices.coverage_of_contributions(contributions)


def multi_base_indices(spark: SparkSession, root: str) -> DataFrame:
    """The full index result against every snapshot date as base, in one plan.

    The snapshot dates are a handful of values (one per product file); the
    daily prices are aggregated once and shared by all bases.
    """
    clean = clean_feeds(_feeds(spark, root))
    bases = [r[0] for r in clean.products.select("dt").distinct().collect()]
    return indices.multi_base_index_result(clean.daily_prices(), clean.products,
                                           clean.categories, bases)


def store_price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Per day, product and category: how far the prices of the stores lie apart."""
    feeds = _feeds(spark, root)
    lines = files.loaded_lines(feeds.price_lines, feeds.price_files)
    return prices.store_price_dispersion(prices.valid_prices(cleaning.store_observations(lines)))
