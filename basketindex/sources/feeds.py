"""Raw retail feeds as DataFrames.

A feed set is four DataFrames of raw text cells:

* ``categories``   one row per line of the category file
* ``products``     one row per product snapshot line, with its snapshot ``dt``
* ``price_files``  one row per delivered price file (the delivery log):
                   ``file_id, path, arrived_at`` and, when known, ``encoding``
                   and ``header``
* ``price_lines``  one row per data line of a price file: the cells
                   ``product_id, category_id, name, price, change_date`` (a null
                   cell means the file has no such column), ``file_id`` and
                   ``line_no``

The same shape comes from Parquet landing tables (:func:`read_feed_tables`)
or from CSV files read by :mod:`basketindex.sources.csv_files`, so every
cleaning and index operator works on either.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = ("category_feed", "product_snapshots", "price_files", "price_lines")

# Column layout of the landing tables.  Declaring it spares Spark a schema
# inference job per table and fails fast on a table delivered in another shape.
FEED_SCHEMAS = {
    "category_feed": "category_id string, category string, hierarchy string, weight string, "
                     "price string, parent string",
    "product_snapshots": "product_id string, category_id string, name string, weight string, "
                         "price string, change_count string, dt date",
    "price_files": "file_id bigint, path string, encoding string, header string, "
                   "arrived_at timestamp_ntz",
    "price_lines": "product_id string, category_id string, name string, price string, "
                   "change_date string, store_code string, file_id bigint, line_no int",
}


#: Partition column of landed price lines: the day on which their file arrived.
ARRIVAL_DAY = "arrival_day"


@dataclass(frozen=True)
class RawFeeds:
    categories: DataFrame
    products: DataFrame
    price_files: DataFrame
    price_lines: DataFrame

    root: str | None = None
    #: Whether a price line may be there more than once; not so where lines are numbered as they are read.
    copies: bool = True

    def lines_of(self, files: DataFrame) -> DataFrame:
        """The part of ``price_lines`` that can hold lines of ``files`` (``file_id, arrived_at``), to be joined with them.

        One row about the files becomes a filter that the scan uses: folders of other arrival days are not
        listed (see :func:`land_price_lines`), and Parquet row groups with other file ids are skipped.
        """
        day = F.to_date("arrived_at")
        ids = files.agg(F.min("file_id").alias("low"), F.max("file_id").alias("high"), F.collect_set(day).alias("days"),
                        F.count_if(day.isNull()).alias("undated")).first()
        lines = self.price_lines.where(F.col("file_id").between(F.lit(ids["low"]), F.lit(ids["high"])))
        if ARRIVAL_DAY not in lines.columns:
            return lines
        arrived = F.col(ARRIVAL_DAY).isin(ids["days"])
        return lines.where(arrived | F.col(ARRIVAL_DAY).isNull() if ids["undated"] else arrived)

    def reread(self) -> "RawFeeds":
        """The same feeds with the files that their folder holds by now."""
        return self if self.root is None else read_feed_tables(self.price_lines.sparkSession, self.root)

    def with_price_files(self, price_files: DataFrame) -> "RawFeeds":
        """The same feeds restricted to another delivery log (e.g. one batch)."""
        return replace(self, price_files=price_files)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed_tables(spark: SparkSession, root: str) -> RawFeeds:
    """Read the four landing tables stored as ``<root>/<name>.parquet``."""
    def read(name: str) -> DataFrame:
        return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(root, name))

    return RawFeeds(
        categories=read("category_feed"),
        products=read("product_snapshots"),
        price_files=read("price_files"),
        price_lines=read("price_lines"),
        root=root,
    )


def land_price_lines(lines: DataFrame, price_files: DataFrame, root: str) -> None:
    """Append price lines to the landing table under ``root``, in one folder per day on which their files arrived.

    A later load then reads only the days of its own files. Lines are sorted by file, so within a day it
    reads little more than those files. Lines of files missing in ``price_files`` land as undated.
    """
    arrivals = price_files.select("file_id", F.to_date("arrived_at").alias(ARRIVAL_DAY)).dropDuplicates(["file_id"])
    (lines.join(arrivals, "file_id", "left").hint("rebalance", ARRIVAL_DAY).sortWithinPartitions(ARRIVAL_DAY, "file_id")
     .write.mode("append").partitionBy(ARRIVAL_DAY).parquet(table_path(root, "price_lines")))


def deliveries_before(price_files: DataFrame, cutoff: str) -> DataFrame:
    """Deliveries that arrived strictly before ``cutoff`` (a wall-clock timestamp text).

    Arrival times carry no time zone, so the cutoff is compared as written.
    """
    return price_files.where(F.col("arrived_at") < F.lit(cutoff).cast("timestamp_ntz"))
