"""Reading the columns that the text operators work on."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every document; a null text becomes empty.

    Rows without a ``doc_id`` can't be reported on and take no part.  Other
    columns are left behind, so their names can't clash with an operator's.
    """
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def free_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps.

    It does so once the plans that wrote them are collected as garbage, which
    can otherwise take longer than the whole job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
