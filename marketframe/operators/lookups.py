"""Searches inside each ticker's series: when a gap was filled, and which past days looked alike.

A ticker's series is bounded by the trading calendar, so one task can hold it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import rounded, series_window, whole_series
from marketframe.operators.regimes import complete
from marketframe.schema import REGIME_INPUTS

SAME_PRICE = 1e-9


def first_at_or_below(values: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """For each row, the first place from its own on where ``values`` is at most the row's level.

    The answer is ``len(values)`` where there is none.  Minima over runs of 1, 2, 4, ... rows let all
    rows skip ahead together, longest runs first.
    """
    n = len(values)
    minima = [np.append(values, np.inf)]
    while 2 ** len(minima) <= n:
        last, step = minima[-1], 2 ** (len(minima) - 1)
        minima.append(np.minimum(last, np.append(last[step:], np.full(step, np.inf))))
    place = np.arange(n)
    for k in range(len(minima) - 1, -1, -1):
        skip = (place < n) & (minima[k][place] > levels)
        place = np.minimum(place + skip * 2 ** k, n)
    return place


def gap_fills(bars: DataFrame) -> DataFrame:
    """Every overnight gap with the first bar, its own included, that trades back to the close before.

    ``bars`` are on one price basis.  Prices within a relative 1e-9 are equal.  ``filled_on`` and
    ``bars_to_fill`` are NULL while the gap is open.
    """
    def fill(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        before, opened = days["close"].shift().to_numpy(), days["open"].to_numpy()
        up = opened > before
        back = np.where(up, first_at_or_below(days["low"].to_numpy(), before * (1 + SAME_PRICE)),
                        first_at_or_below(-days["high"].to_numpy(), -before * (1 - SAME_PRICE)))
        filled = pd.Series(back).where(back < len(days)).astype("Int32")
        out = pd.DataFrame({"ticker": days["ticker"], "date": days["date"], "gap_pct": (opened / before - 1) * 100,
                            "filled_on": days["date"].reindex(back).to_numpy(), "bars_to_fill": filled - np.arange(len(days))})
        return out[np.abs(opened - before) > SAME_PRICE * np.maximum(opened, before)]

    return bars.select("ticker", "date", "open", "high", "low", "close").groupBy("ticker").applyInPandas(
        fill, "ticker string, date date, gap_pct double, filled_on date, bars_to_fill int")


def _scaled(name: str) -> Column:
    spread = F.stddev_pop(name).over(whole_series())
    return F.when(spread > 0, (F.col(name) - F.avg(name).over(whole_series())) / spread).otherwise(0.0)


def similar_days(features: DataFrame, inputs=tuple(REGIME_INPUTS), count: int = 10) -> DataFrame:
    """The ``count`` earlier days most like each ticker's newest complete day, and the gap after each.

    Inputs are scaled over the ticker's own complete rows.  Of equal distances (to 9 decimals) the
    later day comes first.  A ticker with fewer complete rows has a row for each.
    """
    following = F.lead("overnight_delta_pct").over(series_window()).alias("next_gap_pct")
    days = features.select("ticker", "date", *inputs, following).filter(complete(inputs))
    scaled = days.select("ticker", "date", "next_gap_pct", F.array(*[_scaled(c) for c in inputs]).alias("place"))
    newest = F.max(F.struct("date", "place")).over(whole_series())
    pairs = scaled.withColumn("newest", newest).filter(F.col("date") < F.col("newest.date"))
    squares = F.zip_with("place", "newest.place", lambda a, b: (a - b) * (a - b))
    pairs = pairs.withColumn("distance", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)))
    nearest = Window.partitionBy("ticker").orderBy(rounded("distance"), F.col("date").desc())
    return (pairs.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= count)
            .select("ticker", "rank", F.col("newest.date").alias("date"), F.col("date").alias("similar_date"),
                    "distance", "next_gap_pct"))
