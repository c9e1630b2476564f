"""Loading the landed tables of a data folder and the shared derived tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators.table import feature_table
from marketframe.sources.bars import bars_from_landed

LANDED_TABLES = ("raw_bars", "bar_downloads", "quote_payloads", "watchlist")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated, de-duplicated bars of a data folder (not stored)."""
    return bars_from_landed(load(spark, data_dir, "raw_bars"), load(spark, data_dir, "bar_downloads"))


def features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """The feature table of a data folder (not stored)."""
    return feature_table(bars(spark, data_dir), **settings)
