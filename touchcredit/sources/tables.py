"""Typed readers for the attribution tables (Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas; every field is nullable.
TOUCHPOINT_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("interaction", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("conversion", T.IntegerType()),
])

CAMPAIGN_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("total_spend_in_dollars", T.DoubleType()),
    T.StructField("channel_spend", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("campaign_start_date", T.TimestampType()),
])

JOURNEY_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("first_interaction", T.StringType()),
    T.StructField("last_interaction", T.StringType()),
    T.StructField("conversion", T.IntegerType()),
    T.StructField("visiting_order", T.ArrayType(T.IntegerType())),
])

ATTRIBUTION_SCHEMA = T.StructType([
    T.StructField("attribution_model", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("attribution_percent", T.DoubleType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# The stored log: touches with the landed file and line that they came from, NULL for those of the first load.
BRONZE_SCHEMA = T.StructType([
    *TOUCHPOINT_SCHEMA.fields,
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
])
TOUCH_FIELDS = TOUCHPOINT_SCHEMA.names


def without_origin(touchpoints: DataFrame) -> DataFrame:
    """Touches in the columns of the stored log, with no file or line."""
    rows = conform(touchpoints, TOUCHPOINT_SCHEMA)
    return rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA.fields[len(TOUCH_FIELDS):]])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "touchpoints"), TOUCHPOINT_SCHEMA)


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "campaigns"), CAMPAIGN_SCHEMA)


def read_journey_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "journey_snapshot"), JOURNEY_SCHEMA)


def read_attribution_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "attribution_snapshot"), ATTRIBUTION_SCHEMA)


def read_touch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "touch_feed"), FEED_SCHEMA)
