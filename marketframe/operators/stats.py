"""Distributed order statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: list[str], value: str, out: str = "before") -> DataFrame:
    """Sum of the whole numbers in ``value`` over all rows that come earlier by the ``order`` columns.

    ``order`` must tell all rows apart.  The rows are range-partitioned, so no task sees them all;
    only one sum for each partition is collected.
    """
    placed = df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    sums = {r["__pid"]: r["n"] for r in placed.groupBy("__pid").agg(F.sum(value).alias("n")).collect()}
    offsets = [0]
    for pid in range(max(sums, default=0)):
        offsets.append(offsets[-1] + sums.get(pid, 0))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("__pid") + 1)
    earlier = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn(out, offset + F.coalesce(F.sum(value).over(earlier), F.lit(0))).drop("__pid")


def exact_median(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values when even).

    Equal values are counted first, so neither a large group nor a frequent value is gathered in
    one task; the counts before a value give its ranks.  NULL and NaN values are skipped.
    """
    vals = df.select(F.col(group).alias("__g"), F.col(value).cast("double").alias("__v"))
    vals = vals.filter(F.col("__g").isNotNull() & F.col("__v").isNotNull() & ~F.isnan("__v"))
    counts = running_total(vals.groupBy("__g", "__v").agg(F.count(F.lit(1)).alias("__n")), ["__g", "__v"], "__n", "__from")
    bounds = counts.groupBy("__g").agg(F.min("__from").alias("__start"), F.sum("__n").alias("__rows"))
    bounds = bounds.select("__g", (F.col("__start") + F.floor((F.col("__rows") - 1) / 2)).alias("__lo"),
                           (F.col("__start") + F.ceil((F.col("__rows") - 1) / 2)).alias("__hi"))
    middle = counts.join(bounds, "__g").filter(
        (F.col("__from") <= F.col("__hi")) & (F.col("__from") + F.col("__n") > F.col("__lo")))
    return middle.groupBy("__g").agg(F.avg("__v").alias(out)).withColumnRenamed("__g", group)
