"""Readers and small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.session import work_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write a derived table once to the shared checkpoint folder and read it from there.

    Every executor can read the copy, so a lost executor costs no recomputation.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fold(column: str, parts: int, kept_out: int):
    """(is held out) for a k-fold split on the crc32 of an id written as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts == kept_out
