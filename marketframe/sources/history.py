"""Every version of each bar with the time span in which it was the known one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import cumulative
from marketframe.sources.bars import PRICE_COLUMNS


def bar_history(lines: DataFrame) -> DataFrame:
    """One row per ticker, date and unbroken span in which the known bar keeps the same values.

    ``lines`` are those of :func:`marketframe.sources.bars.checked_lines`.  At any time the known bar
    is the good line of the newest download so far, so only the best line of each download time can
    begin a span.  A repeat of the values begins none.  Files without a download record count as the
    oldest.  Rows without ``valid_to`` are the bars that ``latest_good_bars`` gives.

    One exchange on ``(ticker, date)`` serves the grouping and the windows, so a ticker with a large
    share of the lines spreads over many tasks.
    """
    values = F.struct(*PRICE_COLUMNS, "volume")
    newest_file = F.struct("file_name", (-F.col("line_no")).alias("neg_line"))
    landed = (lines.filter(F.col("reason").isNull()).repartition("ticker", "date")
              .groupBy("ticker", "date", "downloaded_at").agg(F.max_by(values, newest_file).alias("bar")))
    w = Window.partitionBy("ticker", "date").orderBy(F.col("downloaded_at").asc_nulls_first())
    begins = landed.withColumn("before", F.lag("bar").over(w)).filter(~F.col("bar").eqNullSafe(F.col("before")))
    return begins.select("ticker", "date", F.count(F.lit(1)).over(cumulative(w)).cast("int").alias("version"),
                         F.col("downloaded_at").alias("valid_from"), F.lead("downloaded_at").over(w).alias("valid_to"), "bar.*")


def bars_known_at(history: DataFrame, moment) -> DataFrame:
    """The bars table as it stood at ``moment``, for rebuilding past features and backtests."""
    at = F.lit(moment).cast("timestamp")
    known = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(known).select("ticker", "date", *PRICE_COLUMNS, "volume")
