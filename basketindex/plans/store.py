"""The stored tables: category, product_full, product_price, index_result.

A :class:`Store` is a warehouse folder holding the four tables as Parquet
(partitioned by date where single dates are read or replaced) plus ``price_loads``, the
ledger of price files committed to ``product_price``, ``price_sums``, what
each load adds to the daily mean prices, and ``computed_loads``, the loads
that the stored indices already include.  The tables are registered in a
catalog database named after the folder, so the usual ``INSERT OVERWRITE ...
PARTITION`` statements replace exactly one day.

Price loads are exactly-once per file: rows are appended under a fresh
``load_id`` and become visible only when the ledger row of their file is
written.  A load that stops part-way leaves rows no reader sees, and the
restarted load writes the file again under a new id.
"""

from __future__ import annotations

import contextlib
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..intermediate import COMPRESSION, shared_folder
from ..schemas import FORMER_PARTITION_COLUMN, PARTITION_COLUMN, TABLE_SCHEMAS

TABLES = ("category", "product_full", "product_price", "price_sums", "index_result", "price_loads",
          "computed_loads")
REPORTED_TABLES = ("category", "product_full", "product_price", "index_result")

#: Load ids that every executor may hold: at about 60 bytes each, 30 MB.
BROADCAST_LOADS = 500_000


def new_store_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique warehouse folder under the shared folder."""
    return f"{shared_folder(spark)}/basketindex/{purpose}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _has_folders(spark: SparkSession, path: str, column: str) -> bool:
    """Whether the data under ``path`` lies in folders by the values of ``column``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


def _ddl_columns(table: str) -> str:
    if table not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {table!r}; known: {', '.join(TABLES)}")
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[table].fields)


class Store:
    """The stored tables under one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = "basketindex_" + hashlib.sha1(self.root.encode()).hexdigest()[:16]

    # --- catalog --------------------------------------------------------

    def location(self, table: str) -> str:
        if table not in TABLE_SCHEMAS:
            raise ValueError(f"unknown table {table!r}; known: {', '.join(TABLES)}")
        return f"{self.root}/{table}"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def partition_column(self, table: str) -> str | None:
        """The column that the table is partitioned by, if any; a table keeps the layout that its folder has."""
        former = FORMER_PARTITION_COLUMN.get(table)
        if former and _has_folders(self.spark, self.location(table), former):
            return former
        return PARTITION_COLUMN.get(table)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def ensure_tables(self, tables=TABLES) -> None:
        """Create the tables if missing; pick up data already in their folders."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} "
                       f"LOCATION '{self.root}/_catalog'")
        for table in tables:
            if self.exists(table):
                continue
            part = self.partition_column(table)
            partitioned = f" PARTITIONED BY ({part})" if part else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl_columns(table)}) "
                           f"USING parquet OPTIONS (compression '{COMPRESSION}'){partitioned} LOCATION '{self.location(table)}'")
            if part and path_exists(self.spark, self.location(table)):
                self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    def open_tables(self) -> None:
        """Register the tables whose folders exist, e.g. after a change of catalog."""
        self.ensure_tables([t for t in TABLES if path_exists(self.spark, self.location(t))])

    # --- reads ----------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        """The table with its columns in schema order (partition column last)."""
        return self.spark.table(self.name(table)).select(*TABLE_SCHEMAS[table].fieldNames())

    def committed_prices(self) -> DataFrame:
        """``product_price`` rows whose file load was committed to the ledger."""
        return self.of_loads("product_price", self.read("price_loads"))

    def of_loads(self, table: str, loads: DataFrame) -> DataFrame:
        """The rows of ``table`` that the given loads (``load_id``) wrote.

        One load may have written most of the table, so the rows stay where they are: the ids are
        counted and broadcast. Spark joins by shuffle beyond :data:`BROADCAST_LOADS`.
        """
        ids = loads.select("load_id").distinct()
        return self.read(table).join(F.broadcast(ids) if ids.count() <= BROADCAST_LOADS else ids, "load_id", "left_semi")

    def count_rows(self, table: str) -> DataFrame:
        """One row ``table_name, row_count`` (-1 when the table does not exist)."""
        if not self.exists(table):
            return self.spark.range(1).select(F.lit(table).alias("table_name"),
                                              F.lit(-1).cast("long").alias("row_count"))
        source = self.committed_prices() if table == "product_price" else self.read(table)
        return source.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count")

    def empty(self, table: str) -> DataFrame:
        """An empty frame with the table's columns (safe to write into that table)."""
        return self.spark.createDataFrame([], TABLE_SCHEMAS[table])

    # --- writes ---------------------------------------------------------

    def _ordered(self, table: str, df: DataFrame) -> DataFrame:
        """Columns in table order; rows of a partitioned table grouped by partition.

        The rebalance hint hash-distributes rows on the partition column and
        lets adaptive execution merge small and split large partitions, so
        each date gets a few right-sized files instead of one file per task.
        """
        out = df.select(*TABLE_SCHEMAS[table].fieldNames())
        part = self.partition_column(table)
        return out.hint("rebalance", part) if part else out

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the whole table."""
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            self._ordered(table, df).write.insertInto(self.name(table), overwrite=True)

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; others stay."""
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            self._ordered(table, df).write.insertInto(self.name(table), overwrite=True)

    def replace_partition(self, table: str, value, df: DataFrame) -> None:
        """Replace one partition with ``df``'s rows, clearing it even when ``df`` is empty."""
        part = PARTITION_COLUMN[table]
        cols = [c for c in TABLE_SCHEMAS[table].fieldNames() if c != part]
        view = f"_replace_{uuid.uuid4().hex[:12]}"
        df.select(*cols).createOrReplaceTempView(view)
        try:
            with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
                self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} "
                               f"PARTITION ({part} = DATE '{value}') "
                               f"SELECT {', '.join(cols)} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def append(self, table: str, df: DataFrame) -> None:
        self._ordered(table, df).write.insertInto(self.name(table), overwrite=False)
