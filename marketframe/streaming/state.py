"""The winning bar of every arrived day, kept between micro-batches by ticker.

Tickers are dealt to ``BUCKETS`` folders, and a batch reads and rewrites only those of its own
tickers, so its cost follows the batch and not the age of the stream.  Each bucket has two places.
A batch reads the newest version from before it and writes to the other place, which replaces the
older version.  A batch replayed after a failure therefore finds what it found the first time, and
no bucket ever holds more than two versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.schema import BAR_COLUMNS
from marketframe.sources.quotes import accepted_bars

BUCKETS = 64
ARRIVAL_COLUMNS = BAR_COLUMNS + ["resp_id", "received_at"]
STATE_SCHEMA = ("ticker string, date date, open double, high double, low double, close double, volume double, "
                "resp_id long, received_at timestamp, batch_id long, bucket int, place int")


def bucket_of(ticker: str = "ticker") -> Column:
    return F.pmod(F.xxhash64(ticker), F.lit(BUCKETS)).cast("int")


def merge_arrivals(arrived: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Add a batch's accepted bars to the state under ``path``; returns all winners of the batch's tickers.

    Of several bars for a ticker and day, the response received last wins, whichever batch brought
    it.  Batches must come in the order of their ids, and each may be repeated until the next one.
    """
    spark = arrived.sparkSession
    buckets = [r["bucket"] for r in arrived.select(bucket_of().alias("bucket")).distinct().collect()]
    bars = arrived.select(*ARRIVAL_COLUMNS)
    slot, current = F.col("bucket") * 2 + F.col("place"), []
    if batch_id > 0 and buckets:
        earlier = (spark.read.schema(STATE_SCHEMA).parquet(path)
                   .filter(F.col("bucket").isin(buckets) & (F.col("batch_id") < batch_id)))
        newest = earlier.groupBy("bucket").agg(F.max_by("place", "batch_id").alias("place"))  # at most BUCKETS rows
        current = [2 * r["bucket"] + r["place"] for r in newest.collect()]
        bars = bars.unionByName(earlier.filter(slot.isin(current)).select(*ARRIVAL_COLUMNS))
    taken = (F.col("bucket") * 2).isin(current)
    # The checkpoint keeps the write from reading the table that it changes.
    winners = (accepted_bars(bars.withColumn("reason", F.lit(None).cast("string")))
               .withColumns({"batch_id": F.lit(batch_id).cast("long"), "bucket": bucket_of()})
               .withColumn("place", F.when(taken, F.lit(1)).otherwise(F.lit(0))).checkpoint())
    (winners.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "place").parquet(path))
    return winners.select(*ARRIVAL_COLUMNS).join(arrived.select("ticker").distinct(), "ticker", "left_semi")
