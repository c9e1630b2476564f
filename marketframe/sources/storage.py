"""Table storage: ticker-partitioned Parquet or CSV, JSON Lines exports and append-only logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPREAD = 16


def write_by_ticker(df: DataFrame, path: str, fmt: str = "parquet", partition_col: str = "ticker",
                    covered: DataFrame | None = None, spread_by: str | None = None) -> None:
    """Write partitioned by ticker, replacing only the tickers present in ``df`` or ``covered``.

    Dynamic partition overwrite leaves every other ticker's files untouched, and would also leave
    the old files of a ticker that has no rows any more.  ``covered`` therefore names the tickers
    that this write speaks for: each gets one row without values, which :func:`read_by_ticker`
    skips, so its old rows are replaced even when no new ones exist.

    Rows are first clustered by ticker so that one task writes each ticker's folder.  Where a
    ticker's rows have no bound, ``spread_by`` deals them over up to 16 tasks by that column.
    """
    if covered is not None:
        df = df.unionByName(covered.select(partition_col).distinct(), allowMissingColumns=True)
    keys = [F.col(partition_col)]
    if spread_by:
        keys.append(F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)))
    writer = (df.repartition(*keys).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col))
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def read_by_ticker(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                   partition_col: str = "ticker") -> DataFrame:
    """Read a ticker-partitioned table back with its declared schema and column order.

    The schema is supplied, so partition values are never type-inferred (a ticker such as
    ``1234`` stays a string).  Rows without any value only mark a ticker as covered.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.format(fmt).load(path)
    names = [f.name for f in schema.fields]
    has_value = reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNotNull() for c in names if c != partition_col])
    return df.filter(has_value).select(*names)


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows; earlier rows are never rewritten."""
    df.write.mode("append").format(fmt).save(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON Lines file set; NULL fields are written as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path).select(*[f.name for f in schema.fields])
