"""Readers of the raw tables with declared schemas.

Schemas are declared, never inferred, so that a day without some key or a
file written by an older loader cannot change a column's type. Each reader
takes the folder (or URI) that holds ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRIGGER_LOG = StructType(
    [
        StructField("trigger_id", StringType()),
        StructField("time", StringType()),
        StructField("detail_type", StringType()),
        StructField("source", StringType()),
        StructField("account", StringType()),
        StructField("region", StringType()),
        StructField("resources", ArrayType(StringType())),
        StructField("detail", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

SCHEDULE_FEED = StructType(
    [
        StructField("request_date", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

PBP_FEED = StructType(
    [
        StructField("game_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

GAME_DATA = StructType(
    [
        StructField("game_id", StringType()),
        StructField("partition_date", DateType()),
        StructField("event", StringType()),
    ]
)

SHIFT_CHARTS = StructType(
    [
        StructField("game_id", LongType()),
        StructField("season", IntegerType()),
        StructField("team_id", LongType()),
        StructField("player_id", LongType()),
        StructField("position_code", StringType()),
        StructField("period", IntegerType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
    ]
)

SCHEMAS = {
    "trigger_log": TRIGGER_LOG,
    "schedule_feed": SCHEDULE_FEED,
    "pbp_feed": PBP_FEED,
    "game_data": GAME_DATA,
    "shift_charts": SHIFT_CHARTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def trigger_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trigger_log")


def schedule_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule_feed")


def pbp_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pbp_feed")


def game_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_data")


def shift_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shift_charts")
