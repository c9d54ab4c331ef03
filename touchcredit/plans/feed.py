"""Feed queries over a folder of tables, as (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.sources import feed as FD
from touchcredit.sources.tables import read_touch_feed


def csv_raw_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.csv_raw_read(read_touch_feed(spark, data_dir))


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.csv_typed_read(read_touch_feed(spark, data_dir))


def touch_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.quarantined_lines(FD.classify_lines(read_touch_feed(spark, data_dir)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.late_arrival_report(FD.classify_lines(read_touch_feed(spark, data_dir)))
