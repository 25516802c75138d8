"""Named jobs and reports that go through the stored tables.

Each function takes a session and the folder of landing tables, runs the
import and compute jobs into a warehouse under the cluster's shared folder
(``spark.checkpoint.dir``) and returns what the job returns or a report over
the stored result.  Jobs that change the stored tables use a warehouse of
their own; reports share one stored result per landing folder and session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import indices, reports
from ..schemas import (CLEAN_CATEGORY_COLUMNS, CLEAN_PRICE_COLUMNS, CLEAN_PRODUCT_COLUMNS,
                       LEVEL_CATEGORY, LEVEL_TOTAL)
from ..sources import RawFeeds, read_feed_tables
from ..sources.feeds import FEED_TABLES, deliveries_before, table_path
from . import export, jobs
from .store import Store, new_store_folder

BASE_DATE = jobs.DEFAULT_BASE_DATE
EXAMPLE_CATEGORY = 10101
EXAMPLE_DAY = "2025-06-10"

_stored_results: dict[tuple, str] = {}


def _fresh_store(spark: SparkSession, purpose: str) -> Store:
    store = Store(spark, new_store_folder(spark, purpose))
    store.ensure_tables()
    return store


def _feeds(spark: SparkSession, root: str) -> RawFeeds:
    return read_feed_tables(spark, root)


def standard_store(spark: SparkSession, root: str) -> Store:
    """A warehouse holding the full import and the indices against the default base.

    Built once per Spark application and state of the landing files, then
    reused by the read-only reports.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(root, t) for t in FEED_TABLES])
               .agg(F.sum("length"), F.max("modificationTime"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
    key = (spark.sparkContext.applicationId, root, *listing)
    folder = _stored_results.get(key)
    if folder is not None:
        store = Store(spark, folder)
        store.ensure_tables()
        return store
    store = _fresh_store(spark, "indices")
    feeds = _feeds(spark, root)
    jobs.full_import(feeds, store)
    jobs.compute_indices_all(store, BASE_DATE)
    _stored_results[key] = store.root
    return store


def stored_result(spark: SparkSession, root: str) -> DataFrame:
    """The stored index result of the shared warehouse for a landing folder."""
    return jobs.stored_result(standard_store(spark, root))


# --- imports --------------------------------------------------------------

def full_import(spark: SparkSession, root: str) -> DataFrame:
    """Load every feed into the three clean tables; rows written per table."""
    return jobs.full_import(_feeds(spark, root), _fresh_store(spark, "import"))


def import_categories(spark: SparkSession, root: str) -> DataFrame:
    """Replace the category table from the category feed; its rows."""
    return jobs.import_categories(_feeds(spark, root), _fresh_store(spark, "categories"))


def import_product_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Load the base-date snapshot, replacing that date only; its rows."""
    store = _fresh_store(spark, "snapshot")
    return jobs.import_product_snapshot(_feeds(spark, root), store, BASE_DATE)


def import_prices(spark: SparkSession, root: str) -> DataFrame:
    """Load every pending price file; rows loaded and the last business date."""
    return jobs.import_prices(_feeds(spark, root), _fresh_store(spark, "prices"))


def import_prices_for_date(spark: SparkSession, root: str) -> DataFrame:
    """Load the single price file named for the base date."""
    store = _fresh_store(spark, "prices-day")
    return jobs.import_prices_for_date(_feeds(spark, root), store, BASE_DATE)


def _price_table(store: Store) -> DataFrame:
    return store.committed_prices().select(*CLEAN_PRICE_COLUMNS)


def incremental_price_load(spark: SparkSession, root: str) -> DataFrame:
    """Two batches (files arrived before May 1st, then all); the table ends as one load."""
    feeds = _feeds(spark, root)
    store = _fresh_store(spark, "incremental")
    early = deliveries_before(feeds.price_files, "2025-05-01 00:00:00")
    jobs.load_price_files(feeds, store, early)
    jobs.load_price_files(feeds, store)
    return _price_table(store)


def verify_counts(spark: SparkSession, root: str) -> DataFrame:
    """Table counts right after a full import (index_result still empty)."""
    store = _fresh_store(spark, "verify")
    jobs.full_import(_feeds(spark, root), store)
    return jobs.verify_counts(store)


# --- computes -------------------------------------------------------------

def compute_indices_all(spark: SparkSession, root: str) -> DataFrame:
    """Full import, then every index from the resolved base, stored."""
    store = _fresh_store(spark, "compute")
    jobs.full_import(_feeds(spark, root), store)
    return jobs.compute_indices_all(store, BASE_DATE)


def compute_indices_for_date(spark: SparkSession, root: str) -> DataFrame:
    """Recompute one day after a full compute; that day's rows."""
    store = _fresh_store(spark, "compute-day")
    jobs.full_import(_feeds(spark, root), store)
    jobs.compute_indices_all(store, BASE_DATE)
    return jobs.compute_indices_for_date(store, EXAMPLE_DAY, BASE_DATE)


def compute_latest(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the latest day with a valid price; its rows."""
    store = _fresh_store(spark, "compute-latest")
    jobs.full_import(_feeds(spark, root), store)
    return jobs.compute_latest(store, BASE_DATE)


def run_full_job(spark: SparkSession, root: str) -> DataFrame:
    """Import, compute and report table counts as one run."""
    return jobs.run_full_job(_feeds(spark, root), _fresh_store(spark, "full-job"), BASE_DATE)


def replace_result_date(spark: SparkSession, root: str) -> DataFrame:
    """The stored result after clearing one date."""
    store = _fresh_store(spark, "replace-day")
    jobs.full_import(_feeds(spark, root), store)
    jobs.compute_indices_all(store, BASE_DATE)
    return jobs.replace_result_date(store, EXAMPLE_DAY)


def replace_all_results(spark: SparkSession, root: str) -> DataFrame:
    """A result for an earlier base, then a full recompute for the default base."""
    store = _fresh_store(spark, "replace-all")
    jobs.full_import(_feeds(spark, root), store)
    jobs.compute_indices_all(store, "2025-05-01")
    return jobs.compute_indices_all(store, BASE_DATE, recompute=True)


def recompute_affected_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates touched by price files that land after a first compute; they are recomputed."""
    feeds = _feeds(spark, root)
    store = _fresh_store(spark, "late-files")
    jobs.import_categories(feeds, store)
    jobs.import_all_products(feeds, store)
    jobs.load_price_files(feeds, store, deliveries_before(feeds.price_files, "2025-06-15 00:00:00"))
    jobs.compute_indices_all(store, BASE_DATE)
    ledger = jobs.load_price_files(feeds, store)
    return jobs.recompute_after_load(store, ledger, BASE_DATE)


# --- exports --------------------------------------------------------------

def export_indices_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the stored indices of a date range as one CSV file; read back."""
    store = standard_store(spark, root)
    folder = f"{store.root}/exports/indices_20250517_20250630"
    export.export_indices_csv(jobs.stored_result(store), folder, BASE_DATE, "2025-06-30")
    return export.read_indices_csv(spark, folder)


def export_clean_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean tables as CSV; records read back per table."""
    store = standard_store(spark, root)
    tables = {
        "category": store.read("category").select(*CLEAN_CATEGORY_COLUMNS),
        "product_full": store.read("product_full").select(*CLEAN_PRODUCT_COLUMNS),
        "product_price": _price_table(store).drop("file_id", "line_no"),
    }
    schemas = {name: df.schema for name, df in tables.items()}
    written = export.export_tables_csv(tables, f"{store.root}/exports/clean_tables")
    return export.count_csv_records(spark, written, schemas)


# --- reports over the stored result ----------------------------------------

def fisher_from_stored(spark: SparkSession, root: str) -> DataFrame:
    """Fisher values derived from stored Laspeyres and Paasche rows."""
    return indices.fisher_from_stored(stored_result(spark, root))


def index_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Groups where Paasche >= Fisher >= Laspeyres fails (none expected)."""
    return indices.index_order_violations(stored_result(spark, root))


def result_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct dates."""
    return reports.result_summary(stored_result(spark, root))


def result_date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last stored date."""
    return reports.result_date_range(stored_result(spark, root))


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored overall rows per index type."""
    return reports.type_counts(stored_result(spark, root))


def available_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories with category-level results, with names."""
    return reports.available_categories(stored_result(spark, root))


def result_slice(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of one category, a date range and two index types."""
    return reports.result_slice(stored_result(spark, root), LEVEL_CATEGORY, EXAMPLE_CATEGORY,
                                "2025-05-20", EXAMPLE_DAY, ["laspeyres", "fisher"])


def total_trend_table(spark: SparkSession, root: str) -> DataFrame:
    """Overall series, one row per date and a column per index type."""
    return reports.trend_table(stored_result(spark, root), LEVEL_TOTAL, 0)


def category_trend_table(spark: SparkSession, root: str) -> DataFrame:
    """One category's series, one row per date and a column per index type."""
    return reports.trend_table(stored_result(spark, root), LEVEL_CATEGORY, EXAMPLE_CATEGORY)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the highest latest Fisher value."""
    return reports.top_categories(stored_result(spark, root), "fisher", 5)


def category_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Fisher series of the top five categories, one row per date and category."""
    return reports.category_comparison(stored_result(spark, root), "fisher", 5)


def result_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 stored rows in a fixed order."""
    return reports.result_preview(stored_result(spark, root), 100)


def total_series(spark: SparkSession, root: str) -> DataFrame:
    """Overall Fisher series."""
    return reports.total_series(stored_result(spark, root))


def category_series(spark: SparkSession, root: str) -> DataFrame:
    """One category's Fisher series."""
    return reports.series(stored_result(spark, root), LEVEL_CATEGORY, EXAMPLE_CATEGORY)


def series_head_tail(spark: SparkSession, root: str) -> DataFrame:
    """First and last five points of the overall Fisher series."""
    return reports.series_head_tail(reports.total_series(stored_result(spark, root)), 5)
