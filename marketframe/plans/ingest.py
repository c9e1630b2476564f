"""Batch jobs that land bars and build the stored feature table."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketframe.operators.table import feature_table
from marketframe.schema import BARS_SCHEMA
from marketframe.sources.bars import checked_lines, latest_good_bars, quarantine
from marketframe.sources.storage import read_by_ticker, write_by_ticker

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("reason", T.StringType()),
])


@dataclass(frozen=True)
class StoreLayout:
    """Where one deployment keeps its tables, all under one root folder."""

    root: str

    @property
    def bars(self) -> str:
        return os.path.join(self.root, "bars")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def features(self) -> str:
        return os.path.join(self.root, "features")

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "ledger")

    @property
    def metrics(self) -> str:
        return os.path.join(self.root, "metrics")

    @property
    def experiment_log(self) -> str:
        return os.path.join(self.root, "experiment_log")

    @property
    def prediction_log(self) -> str:
        return os.path.join(self.root, "prediction_log")

    @property
    def models(self) -> str:
        return os.path.join(self.root, "models")

    @property
    def regimes(self) -> str:
        return os.path.join(self.root, "regimes")

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)


def ingest_bars(spark: SparkSession, raw_bars: DataFrame, downloads: DataFrame, layout: StoreLayout) -> DataFrame:
    """Validate landed lines, quarantine bad ones, and store one bar per ``(ticker, date)``.

    Both tables are partitioned by ticker; a rerun replaces the bars and the quarantine of the
    tickers it read, and no others.  Returns the stored bars read back.
    """
    lines = checked_lines(raw_bars, downloads)
    store_quarantine(lines, layout)
    write_by_ticker(latest_good_bars(lines), layout.bars, covered=lines)
    return read_by_ticker(spark, layout.bars, BARS_SCHEMA)


def store_quarantine(lines: DataFrame, layout: StoreLayout) -> None:
    """Write the bad lines of every ticker in ``lines``, in place of its earlier ones."""
    write_by_ticker(quarantine(lines), layout.quarantine, covered=lines, spread_by="file_name")


def read_quarantine(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    return read_by_ticker(spark, layout.quarantine, QUARANTINE_SCHEMA)


def feature_schema(spark: SparkSession, **settings) -> T.StructType:
    empty = spark.createDataFrame([], BARS_SCHEMA)
    return feature_table(empty, **settings).schema


def build_features(spark: SparkSession, bars: DataFrame, layout: StoreLayout, **settings) -> DataFrame:
    """Compute the feature table from stored bars and store it partitioned by ticker."""
    write_by_ticker(feature_table(bars, **settings), layout.features, covered=bars)
    schema = feature_schema(spark, **settings)
    return read_by_ticker(spark, layout.features, schema)
