"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


#: Codec of all tables that are written. With very many products, names and ids repeat too rarely for Parquet's
#: dictionaries; Zstandard then needs about half the bytes of Spark's default codec, at nearly the same speed.
COMPRESSION = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Plans that read it several times compute it once, loops don't grow their
    lineage, and a lost executor costs no more than the step it was in.
    """
    path = f"{shared_folder(df.sparkSession)}/basketindex/steps/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
