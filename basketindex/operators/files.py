"""Which delivered price files a load reads, and what each file yielded.

A price file is loaded when its path ends in ``.csv`` (case-sensitive) and
the delivery is the earliest of its path (smallest ``arrived_at``, then
smallest ``file_id``).  Later deliveries of a loaded path are redeliveries
and add nothing.  The delivery log has one row per file, so the window below
shuffles metadata only, never price lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOADED = "loaded"
NOT_CSV = "not_csv"
REDELIVERY = "redelivery"


def is_price_csv(path_col) -> F.Column:
    return path_col.endswith(".csv")


def select_price_files(price_files: DataFrame) -> DataFrame:
    """One row per delivery: ``file_id, path, loaded, reason``."""
    first = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    csv = is_price_csv(F.col("path"))
    earliest = F.row_number().over(first) == 1
    return price_files.select(
        "file_id", "path",
        (csv & earliest).alias("loaded"),
        F.when(~csv, F.lit(NOT_CSV)).when(earliest, F.lit(LOADED))
         .otherwise(F.lit(REDELIVERY)).alias("reason"),
    )


def loaded_files(price_files: DataFrame) -> DataFrame:
    """The deliveries a load reads: ``file_id, path`` (plus any other columns)."""
    first = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    return (price_files.where(is_price_csv(F.col("path")))
            .withColumn("_rank", F.row_number().over(first))
            .where(F.col("_rank") == 1).drop("_rank"))


LINE_KEY = ["file_id", "line_no"]


def loaded_lines(price_lines: DataFrame, price_files: DataFrame) -> DataFrame:
    """Price lines of loaded files with ``source_path``, copies not yet removed.

    The delivery log has one row per file, so it is broadcast and the lines stay where they are.
    """
    files = loaded_files(price_files).select("file_id", F.col("path").alias("source_path"))
    return price_lines.join(F.broadcast(files), "file_id", "inner")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``.

    Lines repeated under one key are exact copies, so removing equal rows
    removes the repeats.  A whole-row ``distinct`` is a hash aggregate on
    the row's values; deduplicating on the key alone would keep the other
    columns in ``first()`` buffers, which for text columns forces Spark into
    a sort-based aggregate.
    """
    return lines.distinct()


#: A file with more repeated lines than this is searched for copies as a whole.
LISTED_REPEATS = 100


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Files in which a line number occurs more than once: ``file_id, repeats``.

    ``repeats`` holds these numbers, or is empty for a file with more than :data:`LISTED_REPEATS` of them.
    64 neighbouring lines of a file share one row of two bit sets, the numbers seen and those seen an odd
    number of times. So where files lie together, hardly anything is shuffled. A number seen twice is in the first
    set only; when more lines are surplus than that shows, some occur three times or more and all 64 count as repeated.
    """
    bit = F.expr("shiftleft(1L, line_no & 63)")
    even = F.col("seen").bitwiseAND(F.bitwise_not("odd"))
    surplus = F.col("n") - F.bit_count("seen")
    blocks = (lines.groupBy("file_id", F.expr("line_no >> 6").alias("block"))
              .agg(F.count("line_no").alias("n"), F.bit_or(bit).alias("seen"), F.bit_xor(bit).alias("odd"))
              .where(surplus > 0)
              .select("file_id", "block", F.when(surplus == F.bit_count(even), even).otherwise(F.col("seen")).alias("bits")))
    numbers = F.expr("transform(filter(sequence(0, 63), i -> getbit(bits, i) = 1), i -> cast(block * 64 + i AS int))")
    few = F.sum(F.bit_count("bits")) <= LISTED_REPEATS
    return (blocks.groupBy("file_id")
            .agg(F.when(few, F.flatten(F.collect_list(numbers))).otherwise(F.array().cast("array<int>")).alias("repeats")))


def without_copies(lines: DataFrame) -> DataFrame:
    """The rows of :func:`distinct_lines`, for wide lines: only those whose number repeats in their file are shuffled.

    Equal rows have equal keys, so a line whose key occurs once passes as it is. The broadcast side has at most one row per file.
    """
    marked = lines.join(F.broadcast(repeated_lines(lines.select("file_id", "line_no"))), "file_id", "left")
    again = F.col("file_id").isNull() | F.col("line_no").isNull() | F.coalesce((F.size("repeats") == 0) | F.array_contains("repeats", F.col("line_no")), F.lit(False))
    return (marked.where(~again).select(*lines.columns)
            .unionByName(marked.where(again).select(*lines.columns).distinct()))


def file_name_date(path_col) -> F.Column:
    """Date from the first run of eight digits in the last path segment."""
    name = F.regexp_extract(path_col, r"([^/]*)$", 1)
    digits = F.regexp_extract(name, r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def price_load_report(loaded: DataFrame, typed: DataFrame) -> DataFrame:
    """Per loaded file: ``file_id, path, kept_rows, business_date, skipped``.

    ``loaded``: the selected deliveries (``file_id, path``);
    ``typed``: their lines, copies removed, with ``file_id, line_no, product_id,
    change_date`` parsed.  A line is kept when its id is positive and its date parsed.
    The business date is the first parseable ``change_date`` in line order,
    else the date in the file name; header-only files still get a row.
    """
    usable = (F.col("product_id") > 0) & F.col("change_date").isNotNull()
    per_file = typed.groupBy("file_id").agg(
        F.count_if(usable).alias("kept_rows"),
        F.min_by(F.col("change_date"),
                 F.when(F.col("change_date").isNotNull(), F.col("line_no"))).alias("first_date"))
    business = F.coalesce(F.col("first_date"), file_name_date(F.col("path")))
    return (loaded.select("file_id", "path")
            .join(per_file, "file_id", "left")
            .select("file_id", "path",
                    F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
                    business.alias("business_date"),
                    business.isNull().alias("skipped")))


def last_business_date(report: DataFrame) -> DataFrame:
    """One row ``last_date``: the business date of the last dated file in path order."""
    return (report.where(F.col("business_date").isNotNull())
            .agg(F.max_by("business_date", "path").alias("last_date")))
