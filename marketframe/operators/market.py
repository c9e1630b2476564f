"""Series repair and market-wide results: splits, gaps in the history, one portfolio, outcomes.

Windows over a whole table run only on one row per trading date, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import cumulative, rounded, series_window
from marketframe.operators.strategy import CAPITAL, COST_PCT, POSITION_SIZE, THRESHOLD, high_confidence

SPLIT_TOLERANCE = 0.05


def split_adjusted_bars(bars: DataFrame) -> DataFrame:
    """Bars restated in today's shares, with the ``split_ratio`` found on each day.

    A day whose open is close to a whole fraction or a whole multiple (2 or more) of the previous
    close is taken as a split.  Prices before it are divided by the ratio and volumes multiplied,
    so a ticker's newest bar and every ``close * volume`` stay as they are.
    """
    r = F.lag("close").over(series_window()) / F.col("open")
    m = F.greatest(r, F.lit(1.0) / r)
    k = F.floor(m + 0.5).cast("double")
    is_split = (k >= 2) & (rounded(F.abs(m / k - 1.0)) <= SPLIT_TOLERANCE)
    ratio = F.when(is_split & (r > 1), k).when(is_split, F.lit(1.0) / k).otherwise(F.lit(1.0))
    later = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    out = bars.withColumn("split_ratio", ratio)
    out = out.withColumn("factor", F.coalesce(F.product("split_ratio").over(later), F.lit(1.0)))
    return out.select("ticker", "date", *[(F.col(c) / F.col("factor")).alias(c) for c in ("open", "high", "low", "close")],
                      (F.col("volume") * F.col("factor")).alias("volume"), "split_ratio")


def backfill_ranges(bars: DataFrame) -> DataFrame:
    """Runs of trading days on which a ticker has no bar, between its first and its last bar.

    A trading day is a date on which any ticker has a bar.  Each bar learns its day's place in the
    calendar, so a jump between neighbouring bars is a missing run and no day is spelled out.
    """
    order = Window.orderBy("date")
    days = bars.select("date").distinct().select(
        "date", F.row_number().over(order).alias("place"), F.lag("date").over(order).alias("day_before"),
        F.lead("date").over(order).alias("day_after"))
    w = series_window()
    placed = bars.select("ticker", "date").join(days, "date").select(
        "ticker", F.lag("day_after").over(w).alias("missing_from"), F.col("day_before").alias("missing_to"),
        (F.col("place") - F.lag("place").over(w) - 1).cast("long").alias("missing_days"))
    return placed.filter(F.col("missing_days") > 0)


def market_portfolio(scored: DataFrame, threshold: float = THRESHOLD, position_size: float = POSITION_SIZE,
                     cost: float = COST_PCT) -> DataFrame:
    """One portfolio over all tickers that holds each signal's position over the following night.

    ``scored`` has ``open`` and ``close`` on one price basis and ``probability_up``.  A confident
    bar is traded from its close to its ticker's next open, in equal parts over the day's trades.
    """
    following = F.lead("open").over(series_window())
    side = F.when(F.col("probability_up") > 0.5, F.lit(1.0)).otherwise(F.lit(-1.0))
    gain = (following / F.col("close") - 1.0) * 100.0 * side * position_size - 2.0 * cost
    trades = scored.select("date", F.when(high_confidence("probability_up", threshold), gain).alias("gain"))
    daily = trades.groupBy("date").agg(F.count("gain").alias("trades"),
                                       F.coalesce(F.avg("gain"), F.lit(0.0)).alias("market_return"))
    run = cumulative(Window.orderBy("date"))
    daily = daily.withColumn("portfolio_value", F.lit(CAPITAL) * F.product(1.0 + F.col("market_return") / 100.0).over(run))
    peak = F.max("portfolio_value").over(run)
    return daily.withColumn("drawdown", (F.col("portfolio_value") - peak) / peak)


def prediction_outcomes(predictions: DataFrame, series: DataFrame) -> DataFrame:
    """Each logged prediction beside the overnight gap that followed it in ``series``.

    A prediction without a later bar is still open and has NULL outcomes.
    """
    w = series_window()
    following = series.select("ticker", "date", F.lead("date").over(w).alias("next_date"),
                              (F.lead("open").over(w) - F.col("close")).alias("next_gap"))
    outcome = F.when(F.col("next_date").isNotNull(), F.coalesce(F.col("next_gap") > 0, F.lit(False)).cast("int"))
    return (predictions.select("ticker", "date", "prediction", "probability_up")
            .join(following, ["ticker", "date"], "left").withColumn("outcome", outcome)
            .withColumn("correct", F.col("outcome") == F.col("prediction")))
