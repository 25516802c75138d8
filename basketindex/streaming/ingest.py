"""Continuous price ingestion with Structured Streaming.

Delivered price files are announced as *delivery notices*: Parquet files in
a landing folder, one row per delivered file (``file_id, path, encoding,
header, arrived_at``).  A file stream over that folder feeds ``foreachBatch``,
which runs the same exactly-once file load as the batch import:

* paths already committed to the ``price_loads`` ledger are skipped, so a
  redelivery adds nothing and a micro-batch replayed after a restart writes
  nothing twice;
* with ``update_indices``, the dates from the base on that the batch's files
  priced are recomputed and replaced in ``index_result`` (all dates when the
  base date itself got prices).  The touched dates are taken from the ledger
  rows of the batch's paths, so a replay recomputes them again even when the
  load itself was already committed.

Progress lives in the checkpoint folder; a stopped stream restarts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import files as file_ops
from ..plans import jobs
from ..plans.store import Store
from ..sources import RawFeeds

NOTICE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])


def process_notices(feeds: RawFeeds, store: Store, notices: DataFrame, update_indices: bool,
                    base_date: str = jobs.DEFAULT_BASE_DATE) -> None:
    """Load one batch of delivered files; optionally recompute the dates they touch.

    The price lines are listed again for each batch, since they go on landing while the stream runs.
    """
    jobs.load_price_files(feeds.reread(), store, notices)
    if not update_indices:
        return
    paths = file_ops.loaded_files(notices).select(F.col("path").alias("source_path"))
    ledger = store.read("price_loads").join(paths, "source_path", "left_semi")
    jobs.recompute_after_load(store, ledger, base_date, fixed_base=True)


def start_price_stream(spark: SparkSession, notices_folder: str, feeds: RawFeeds, store: Store,
                       checkpoint: str, update_indices: bool = False,
                       base_date: str = jobs.DEFAULT_BASE_DATE,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every notice is processed.

    Notice files are taken oldest first, ``files_per_batch`` at a time, so
    files are loaded in arrival order.
    """
    store.ensure_tables()
    notices = (spark.readStream.schema(NOTICE_SCHEMA)
               .option("maxFilesPerTrigger", files_per_batch)
               .parquet(notices_folder))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_notices(feeds, store, batch, update_indices, base_date)

    writer = (notices.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"price_ingest_{store.database}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
