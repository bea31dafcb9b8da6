"""Small helpers on DataFrames and the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark, "llm"), name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of learning: a third of all, by a checksum of its id."""
    checksum = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(checksum % 3 == 1, F.lit(False))
