"""Import and compute jobs over a :class:`~basketindex.plans.store.Store`.

Imports clean the raw feeds and write the stored tables; computes read the
stored tables and write ``index_result``.  Every job is rerunnable: imports
replace what they load (prices skip files already committed), computes
replace the dates they produce.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..intermediate import written
from ..operators import base_date as base_ops
from ..operators import basket as basket_ops
from ..operators import cleaning, files, indices, prices
from ..schemas import DEFAULT_BASE_DATE, RESULT_COLUMNS
from ..sources import RawFeeds
from .store import REPORTED_TABLES, Store, path_exists, session_conf

log = logging.getLogger(__name__)

#: Price lines take about 8 bytes each in Parquet, so the usual 128 MB would give a task 16 million of them.
PRICE_SPLIT_BYTES = 32 * 1024 * 1024


class ComputeError(RuntimeError):
    """The inputs cannot give an index (no valid price, or no usable base)."""


def _stamp(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.current_timestamp())


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- imports --------------------------------------------------------------

def import_categories(feeds: RawFeeds, store: Store) -> DataFrame:
    """Replace the category table with the cleaned category feed."""
    store.ensure_tables()
    store.overwrite("category", _stamp(cleaning.clean_categories(feeds.categories), "load_time"))
    return store.read("category").drop("load_time")


def import_product_snapshot(feeds: RawFeeds, store: Store, snapshot_date: str) -> DataFrame:
    """Load the snapshot of one date, replacing only that date's partition.

    ``snapshot_date`` must be a strict ``yyyy-MM-dd`` text.
    """
    day = dt.date.fromisoformat(snapshot_date)
    if day.isoformat() != snapshot_date:
        raise ValueError(f"snapshot date must be yyyy-MM-dd, got {snapshot_date!r}")
    store.ensure_tables()
    rows = feeds.products.where(F.col("dt") == F.lit(day))
    clean = cleaning.clean_products(rows, dt=day)
    store.replace_partition("product_full", day.isoformat(), _stamp(clean, "load_time"))
    return store.read("product_full").where(F.col("dt") == F.lit(day)).drop("load_time")


def import_all_products(feeds: RawFeeds, store: Store) -> None:
    """Replace product_full with every snapshot, each row under its own date."""
    store.ensure_tables()
    store.overwrite("product_full", _stamp(cleaning.clean_products(feeds.products), "load_time"))


def _pending_files(feeds: RawFeeds, store: Store) -> DataFrame:
    """Deliveries to load now: selected files whose path is not yet committed."""
    committed = store.read("price_loads").select(F.col("source_path").alias("path"))
    return files.loaded_files(feeds.price_files).join(committed, "path", "left_anti")


def load_price_files(feeds: RawFeeds, store: Store, selected: DataFrame | None = None) -> DataFrame:
    """Append the price files not yet committed; return their ledger rows.

    ``selected`` optionally narrows the deliveries considered (``file_id,
    path, arrived_at``).  The new files' lines are typed once and put in the
    shared folder for the writes that follow: rows go to ``product_price``
    and their daily sums to ``price_sums`` under a new load id first, and the
    ledger rows that make both visible are written last.  A stop in between
    leaves nothing visible and a rerun loads the files again.  A file without any
    line is reported with no rows but not committed: its lines may still land.
    """
    store.ensure_tables()
    _ensure_sums(store)
    deliveries = feeds.price_files if selected is None else selected
    pending = _pending_files(feeds.with_price_files(deliveries), store).select("file_id", "path", "arrived_at")
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    load_id = uuid.uuid4().hex
    raw = feeds.lines_of(pending).join(F.broadcast(pending.select("file_id", F.col("path").alias("source_path"))),
                                       "file_id")
    try:
        with session_conf(store.spark, "spark.sql.files.maxPartitionBytes", PRICE_SPLIT_BYTES):
            typed = written(cleaning.typed_distinct_lines(raw, copies=feeds.copies))
            rows = cleaning.usable_rows(typed).withColumn("load_id", F.lit(load_id))
            store.append("product_price", _stamp(rows, "load_time"))
            store.append("price_sums", prices.price_sums(prices.valid_prices(rows)).withColumn("load_id", F.lit(load_id)))
        present = pending.join(typed.select("file_id").distinct(), "file_id", "left_semi")
        report = files.price_load_report(present, typed)
        ledger = report.select(F.col("path").alias("source_path"), "file_id",
                               F.lit(load_id).alias("load_id"), "kept_rows", "business_date")
        store.append("price_loads", _stamp(ledger, "load_time"))
    finally:
        pending.unpersist()
    loaded = store.read("price_loads").where(F.col("load_id") == load_id)
    without_lines = _pending_files(feeds.with_price_files(deliveries), store).select(
        F.col("path").alias("source_path"), "file_id", F.lit(load_id).alias("load_id"), F.lit(0).cast("long").alias("kept_rows"),
        files.file_name_date(F.col("path")).alias("business_date"))
    return loaded.unionByName(without_lines, allowMissingColumns=True)


def import_prices(feeds: RawFeeds, store: Store, selected: DataFrame | None = None) -> DataFrame:
    """Load pending price files; one row ``total_rows, last_date`` for this load."""
    return _load_summary(load_price_files(feeds, store, selected))


def _load_summary(ledger: DataFrame) -> DataFrame:
    return ledger.agg(
        F.coalesce(F.sum("kept_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.max_by(F.when(F.col("business_date").isNotNull(), F.col("business_date")),
                 F.when(F.col("business_date").isNotNull(), F.col("source_path")))
         .alias("last_date"))


def import_prices_for_date(feeds: RawFeeds, store: Store, day: str,
                           folder: str = "daily_price") -> DataFrame:
    """Load the single file ``<folder>/daily_prices_YYYYMMDD.csv`` of one date.

    Raises ``FileNotFoundError`` (and writes nothing) when no such file was
    delivered.  A rerun loads nothing and reports the file as it was loaded.
    """
    key = f"{folder}/daily_prices_{dt.date.fromisoformat(day).strftime('%Y%m%d')}.csv"
    deliveries = feeds.price_files.where(F.col("path") == key)
    if deliveries.limit(1).count() == 0:
        raise FileNotFoundError(key)
    report = load_price_files(feeds, store, deliveries)
    committed = store.read("price_loads").where(F.col("source_path") == key)
    return _load_summary(committed if committed.limit(1).count() else report)


def full_import(feeds: RawFeeds, store: Store) -> DataFrame:
    """Replace all three clean tables from the feeds; rows per table."""
    store.ensure_tables()
    import_categories(feeds, store)
    import_all_products(feeds, store)
    # The ledger goes first: after a stop in between, every file counts as pending again.
    store.overwrite("price_loads", store.empty("price_loads"))
    store.overwrite("product_price", store.empty("product_price"))
    store.overwrite("price_sums", store.empty("price_sums"))
    load_price_files(feeds, store)
    return _union_all([store.count_rows(t) for t in ("category", "product_full", "product_price")]) \
        .withColumnRenamed("row_count", "rows")


def verify_counts(store: Store) -> DataFrame:
    """Rows per stored table, -1 for a table that does not exist."""
    store.open_tables()
    return _union_all([store.count_rows(t) for t in REPORTED_TABLES])


# --- computes -------------------------------------------------------------

def _ensure_sums(store: Store) -> None:
    """Write ``price_sums`` from ``product_price`` in a warehouse where no write of them has ever been completed."""
    if path_exists(store.spark, f"{store.location('price_sums')}/_SUCCESS") or not path_exists(store.spark, store.location("product_price")):
        return
    store.ensure_tables(["price_sums"])
    valid = prices.valid_prices(store.read("product_price"))
    store.overwrite("price_sums", valid.groupBy("load_id", *prices.DAILY_PRICE_KEYS).agg(
        F.sum(F.ln("price")).alias("log_sum"), F.count(F.lit(1)).alias("observations")))


def _committed_sums(store: Store) -> DataFrame:
    """The daily sums of all committed loads: at most one row per load, day, product and category, however many prices."""
    _ensure_sums(store)
    return store.of_loads("price_sums", store.read("price_loads"))


def _daily(store: Store) -> DataFrame:
    return prices.daily_price_of_sums(_committed_sums(store))


def resolve_stored_base(store: Store, requested: str) -> base_ops.BaseResolution:
    return base_ops.resolve_base(_committed_sums(store), store.read("product_full"), requested)


def _index_rows(store: Store, base, dates=None) -> DataFrame:
    basket = basket_ops.base_basket(store.read("product_full"), base)
    result = indices.compute_index_result(_daily(store), basket, store.read("category"),
                                          base, dates)
    return _stamp(result, "compute_time")


def compute_indices_all(store: Store, base_date: str = DEFAULT_BASE_DATE,
                        recompute: bool = False) -> DataFrame:
    """Compute every date from the resolved base and store it.

    Replaces the dates produced (everything when ``recompute``); raises
    :class:`ComputeError` and writes nothing when the base is not usable.
    """
    store.ensure_tables()
    return _compute_all(store, _usable_base(store, base_date), recompute)


def _usable_base(store: Store, base_date: str) -> dt.date:
    resolution = resolve_stored_base(store, base_date)
    if not resolution.usable:
        raise ComputeError(f"cannot compute indices: {resolution}")
    return resolution.resolved_base


def _compute_all(store: Store, base: dt.date, recompute: bool) -> DataFrame:
    included = [r[0] for r in _loads_to_compute(store).collect()]
    rows = _index_rows(store, base)
    if recompute:
        store.overwrite("index_result", rows)
    else:
        store.overwrite_partitions("index_result", rows)
    _mark_computed(store, included)
    written = stored_result(store).agg(F.count(F.lit(1)), F.countDistinct("date")).first()
    log.info("index_result holds %d rows over %d dates", *written)
    return stored_result(store)


def _loads_to_compute(store: Store) -> DataFrame:
    """Ids of committed price loads that the stored indices don't include yet."""
    return store.read("price_loads").select("load_id").distinct().join(store.read("computed_loads"), "load_id", "left_anti")


def _mark_computed(store: Store, load_ids: list[str]) -> None:
    if load_ids:
        store.append("computed_loads", store.spark.createDataFrame([(x,) for x in load_ids], "load_id string"))


def compute_indices_for_dates(store: Store, days: list, base_date: str = DEFAULT_BASE_DATE) -> None:
    """Recompute the given dates (base prices still from the base date) and replace them.

    The rows of all listed dates are computed in one plan and written with a
    dynamic partition overwrite; a listed date that now has no rows is
    cleared explicitly.
    """
    store.ensure_tables()
    _compute_dates(store, days, _usable_base(store, base_date))


def _compute_dates(store: Store, days: list, base: dt.date) -> None:
    days = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})
    wanted = [d for d in days if d >= base]
    produced: set = set()
    if wanted:
        rows = _index_rows(store, base, wanted).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            produced = {r[0] for r in rows.select("date").distinct().collect()}
            if produced:
                store.overwrite_partitions("index_result", rows)
        finally:
            rows.unpersist()
    for d in days:
        if d not in produced:
            store.replace_partition("index_result", d.isoformat(), store.empty("index_result"))


def compute_indices_for_date(store: Store, day: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Recompute one date and replace it in ``index_result``; return its rows."""
    compute_indices_for_dates(store, [day], base_date)
    target = dt.date.fromisoformat(str(day))
    return stored_result(store).where(F.col("date") == F.lit(target))


def compute_latest(store: Store, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Recompute the latest date with a valid price; nothing when there is none."""
    store.open_tables()
    latest = prices.price_date_range(_committed_sums(store)).first()["max_date"]
    if latest is None:
        return stored_result(store).limit(0)
    return compute_indices_for_date(store, latest.isoformat(), base_date)


def replace_result_date(store: Store, day: str, rows: DataFrame | None = None) -> DataFrame:
    """Replace the stored rows of one date (with nothing when ``rows`` is None).

    Raises ``ValueError`` and changes nothing when ``rows`` holds any other date.
    """
    store.ensure_tables()
    if rows is not None and rows.where(~F.col("date").eqNullSafe(F.lit(day).cast("date"))).limit(1).count():
        raise ValueError(f"rows of other dates than {day}")
    replacement = rows if rows is not None else store.empty("index_result")
    store.replace_partition("index_result", day, replacement)
    return stored_result(store)


def recompute_after_load(store: Store, ledger: DataFrame,
                         base_date: str = DEFAULT_BASE_DATE, fixed_base: bool = False) -> DataFrame:
    """Recompute the dates that the files of a load touched; return those dates.

    Touched dates are the dates from the base on with a valid price from the
    load (``ledger``: its rows in ``price_loads``) or from an earlier load that
    was stopped before its dates were recomputed.  New base-date prices, or
    a resolved base that differs from the stored one, move every date, so
    then everything is recomputed.  With ``fixed_base`` nothing is computed
    until the requested base itself is usable (a stream that has not yet
    seen the base date's prices waits for them).  The distinct dates are a
    handful of rows per load.
    """
    requested = dt.date.fromisoformat(str(base_date))
    resolution = resolve_stored_base(store, base_date)
    base = resolution.resolved_base if resolution.usable else requested
    open_loads = [r[0] for r in _loads_to_compute(store).collect()]
    loads = ledger.select("load_id").union(_loads_to_compute(store)).distinct()
    touched = (store.of_loads("price_sums", loads).where(F.col("change_date") >= F.lit(base))
               .select(F.col("change_date").alias("date")).distinct())
    if not resolution.usable or (fixed_base and base != requested):
        return touched
    days = [r[0] for r in touched.collect()]
    stored_bases = {r[0] for r in store.read("index_result").select("base_date").distinct().collect()}
    if base in days or (stored_bases and stored_bases != {base}):
        _compute_all(store, base, recompute=True)
    elif days:
        _compute_dates(store, days, base)
    still_open = {r[0] for r in _loads_to_compute(store).collect()}
    _mark_computed(store, [x for x in open_loads if x in still_open])
    return store.spark.createDataFrame([(day,) for day in days], touched.schema)


def stored_result(store: Store) -> DataFrame:
    """The stored index result in report column order."""
    return store.read("index_result").select(*RESULT_COLUMNS)


def run_full_job(feeds: RawFeeds, store: Store, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Import everything, compute everything, report table counts and result dates."""
    full_import(feeds, store)
    compute_indices_all(store, base_date)
    counts = verify_counts(store).select(F.col("table_name").alias("name"),
                                         F.col("row_count").alias("value"))
    dates = store.read("index_result").agg(F.countDistinct("date").alias("value")) \
        .select(F.lit("index_result_dates").alias("name"), "value")
    return counts.unionByName(dates)
