"""Common starting points of the jobs: raw inputs read from a data folder and the staged and
cleaned views derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart import schema
from gridmart.operators import cleaning
from gridmart.sources import readers


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_history(spark, readers.table_path(data_dir, schema.HISTORY_TABLE))


def live(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_live(spark, readers.table_path(data_dir, schema.LIVE_TABLE))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_weather(spark, readers.table_path(data_dir, schema.WEATHER_TABLE))


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_revisions(spark, readers.table_path(data_dir, schema.REVISIONS_TABLE))


def staged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_history(history(spark, data_dir))


def filled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings with outputs zero-filled: what the analyses read."""
    return cleaning.zero_filled_readings(staged_history(spark, data_dir))


def consumed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw history rows that carry a consumption figure, no parsing beyond that."""
    return history(spark, data_dir).where("consumption IS NOT NULL")


def staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_weather(weather(spark, data_dir))


def staged_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_live(live(spark, data_dir))
