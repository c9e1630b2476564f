"""Per-bar gap, technical and calendar features.

Every operator takes a bars DataFrame keyed by ``(ticker, date)`` and returns it with columns
appended.  Series windows are ``partitionBy("ticker").orderBy("date")`` and frames count rows,
not calendar days.  A rolling value is NULL until its frame holds the full number of present
values.  Frames of up to 20 rows are plain sliding frames; the 252-row frames are put together from
running values of blocks, so that every row costs O(1) rather than 252 steps.

What an operator needs of other rows is stated apart, as helper columns (``__...``).  An operator adds
those that its input lacks and drops them again.  The full feature table adds them for all operators
at once, so that these share their windows and sorts.

A ticker's series is bounded by the trading calendar (about 252 rows a year) however many
lines were landed for it, so one series per task is a bounded unit of work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.calendar import MONTH_FLAGS, WEEKDAY_FLAGS, weekday_monday0
from marketframe.functions.columns import (YEAR_ROWS, above, below, cumulative, rolling_mean, safe_div, series_window,
                                           with_missing, with_trailing_frames, without_helpers)

INF = float("inf")


def with_previous(df: DataFrame) -> DataFrame:
    """Add ``__prev``, the previous close, and ``__row``, the number of earlier rows."""
    w = series_window()
    return with_missing(df, {"__prev": F.lag("close").over(w), "__row": F.row_number().over(w) - 1})


def _gap_pct() -> Column:
    return safe_div(F.col("open") - F.col("__prev"), "__prev") * 100.0


def gap_spread(gap: Column) -> dict[str, Column]:
    p = series_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return {"__gap_mean": F.avg(gap).over(p), "__gap_sd": F.stddev_samp(gap).over(p)}


def volume_means(window: int = 20) -> dict[str, Column]:
    return {f"__volume_{window}": rolling_mean("volume", series_window(), window)}


def change_means(window: int = 14) -> dict[str, Column]:
    """Mean gain and loss from close to close; the first row's change counts as 0."""
    diff = F.when(F.col("__row") == 0, F.lit(0.0)).otherwise(F.col("close") - F.col("__prev"))
    return {f"__{name}_{window}": rolling_mean(F.when(diff.isNotNull(), F.greatest(change, F.lit(0.0))), series_window(), window)
            for name, change in (("gain", diff), ("loss", -diff))}


def true_range_means(window: int = 14) -> dict[str, Column]:
    prev = F.col("__prev")
    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev), F.abs(F.col("low") - prev))
    return {f"__true_range_{window}": rolling_mean(tr, series_window(), window)}


def last_missing() -> dict[str, Column]:
    """The newest row so far that lacks its high or low, as a row number from 0."""
    run = cumulative(series_window())
    return {f"__no_{c}": F.max(F.when(F.col(c).isNull(), F.col("__row"))).over(run) for c in ("high", "low")}


def range_extremes(window: int = YEAR_ROWS) -> list[tuple[str, bool, int, str]]:
    return [("high", True, window, f"__high_{window}"), ("low", False, window, f"__low_{window}")]


def with_short_frames(df: DataFrame) -> DataFrame:
    """All that the features need of other rows, but for the year's extremes and returns."""
    return with_missing(with_previous(df), gap_spread(_gap_pct()) | volume_means() | change_means() | true_range_means() | last_missing())


def overnight_gap(df: DataFrame) -> DataFrame:
    """``overnight_delta = open - previous close`` and the same in percent of the previous close."""
    out = with_previous(df).withColumns({"overnight_delta": F.col("open") - F.col("__prev"), "overnight_delta_pct": _gap_pct()})
    return without_helpers(out, df)


def abnormal_gap(df: DataFrame, threshold: float = 2.0) -> DataFrame:
    """z-score of the gap percent against the ticker's whole series (later rows included).

    NULL when the gap is NULL or the series' sample deviation is 0 or undefined; ``abnormal`` is
    ``abs(z_score) > threshold`` and false when the z-score is NULL.  Needs ``overnight_delta_pct``.
    """
    out = with_missing(df, gap_spread(F.col("overnight_delta_pct")))
    z = F.when(F.col("__gap_sd") > 0, (F.col("overnight_delta_pct") - F.col("__gap_mean")) / F.col("__gap_sd"))
    return without_helpers(out.withColumn("z_score", z).withColumn("abnormal", above(F.abs(F.col("z_score")), threshold)), df)


def volume_spike(df: DataFrame, window: int = 20, threshold: float = 2.0) -> DataFrame:
    """Trailing mean volume (this row included), the volume ratio and a spike flag.

    The mean keeps the name ``avg_volume_20`` at any window length.
    """
    out = (with_missing(df, volume_means(window)).withColumn("avg_volume_20", F.col(f"__volume_{window}"))
           .withColumn("volume_ratio", safe_div("volume", "avg_volume_20"))
           .withColumn("volume_spike", above("volume_ratio", threshold)))
    return without_helpers(out, df)


def rsi(df: DataFrame, window: int = 14, oversold: float = 30.0, overbought: float = 70.0) -> DataFrame:
    """Relative strength index from simple means of close-to-close gains and losses.

    The first row's change counts as 0, so row ``window`` has the first value.  No losses with
    some gain gives 100; a window with neither gives NULL.
    """
    out = with_missing(with_previous(df), change_means(window))
    gain, loss = F.col(f"__gain_{window}"), F.col(f"__loss_{window}")
    value = (F.when((loss == 0) & (gain > 0), F.lit(100.0))
             .when(loss > 0, 100.0 - 100.0 / (1.0 + gain / loss)))
    out = (out.withColumn("rsi", value)
           .withColumns({"rsi_oversold": below("rsi", oversold), "rsi_overbought": above("rsi", overbought)}))
    return without_helpers(out, df)


def atr(df: DataFrame, window: int = 14) -> DataFrame:
    """Average true range over ``window`` rows and its size in percent of the close.

    The true range is the largest present value of ``high - low``, ``abs(high - prev)`` and
    ``abs(low - prev)``; the first row therefore uses ``high - low``.
    """
    out = with_missing(with_previous(df), true_range_means(window)).withColumn("atr", F.col(f"__true_range_{window}"))
    return without_helpers(out.withColumn("atr_pct", safe_div("atr", "close") * 100.0), df)


def annual_range(df: DataFrame, window: int = YEAR_ROWS, threshold: float = 5.0) -> DataFrame:
    """Trailing ``window``-row high and low and the close's distance from each, in percent."""
    out = with_missing(with_previous(df), last_missing())
    if f"__high_{window}" not in out.columns:
        out = with_trailing_frames(out, window, extremes=range_extremes(window))
    first = F.col("__row") - (window - 1)
    full = (first >= 0) & (F.greatest("__no_high", "__no_low", F.lit(-1)) < first)
    out = out.withColumns({"52_week_high": F.when(full, F.col(f"__high_{window}")), "52_week_low": F.when(full, F.col(f"__low_{window}"))})
    out = out.withColumns({
        "52_week_high_proximity": safe_div(F.col("52_week_high") - F.col("close"), F.col("52_week_high")) * 100.0,
        "52_week_low_proximity": safe_div(F.col("close") - F.col("52_week_low"), F.col("52_week_low")) * 100.0,
    })
    out = out.withColumns({
        "52_week_high_threshold": below("52_week_high_proximity", threshold),
        "52_week_low_threshold": below("52_week_low_proximity", threshold),
    })
    return without_helpers(out, df)


def intraday_momentum(df: DataFrame, threshold: float = 2.0, symmetric: bool = False) -> DataFrame:
    """Open-to-close return in percent with strong-move flags.

    By default the strong-negative flag tests ``< +threshold``, so flat and mildly positive
    days are flagged too; ``symmetric=True`` tests ``< -threshold`` instead.
    """
    ret = safe_div(F.col("close") - F.col("open"), F.col("open")) * 100.0
    neg = -threshold if symmetric else threshold
    out = df.withColumn("intraday_return", ret)
    return out.withColumns({
        "intraday_return_strong_positive": above("intraday_return", threshold),
        "intraday_return_strong_negative": below("intraday_return", neg),
    })


def close_position(df: DataFrame, basis: str = "move") -> DataFrame:
    """Where the close sits relative to the day's move.

    ``basis="move"`` divides ``close - low`` by ``close - open`` (``intraday_delta``): 0/0 and
    missing inputs give 0.5, any other zero divisor gives a signed infinity.
    ``basis="range"`` divides by ``high - low`` instead, with 0.5 for a flat bar.
    """
    num = F.col("close") - F.col("low")
    delta = F.col("close") - F.col("open")
    den = delta if basis == "move" else F.col("high") - F.col("low")
    pos = (F.when(num.isNull() | den.isNull(), F.lit(0.5))
           .when((num == 0) & (den == 0), F.lit(0.5))
           .when(den == 0, F.when(num > 0, F.lit(INF)).otherwise(F.lit(-INF)))
           .otherwise(num / den))
    return df.withColumns({"intraday_delta": delta, "close_position": pos})


def day_of_week(df: DataFrame) -> DataFrame:
    """``day_of_week`` with Monday = 0 and one flag per weekday."""
    out = df.withColumn("day_of_week", weekday_monday0("date"))
    return out.withColumns({name: F.col("day_of_week") == i for i, name in enumerate(WEEKDAY_FLAGS)})


def month_of_year(df: DataFrame) -> DataFrame:
    """``month_of_year`` from 1 to 12 and one flag per month."""
    out = df.withColumn("month_of_year", F.month("date"))
    return out.withColumns({name: F.col("month_of_year") == i + 1 for i, name in enumerate(MONTH_FLAGS)})


def month_edges(df: DataFrame, first_days: int = 5, last_from: int = 25) -> DataFrame:
    """Day of month and whether it is among the first or last calendar days of the month."""
    out = df.withColumn("day_of_month", F.dayofmonth("date"))
    return out.withColumns({
        "first_5d_month": F.col("day_of_month") <= first_days,
        "final_5d_month": F.col("day_of_month") >= last_from,
    })


def short_features(df: DataFrame) -> DataFrame:
    """Gap, volume, RSI and true range: what follows from the last few rows or the whole series."""
    return atr(rsi(volume_spike(abnormal_gap(overnight_gap(df)))))


def day_features(df: DataFrame) -> DataFrame:
    """Moves within the day and calendar columns, which need no other row."""
    return month_edges(month_of_year(day_of_week(close_position(intraday_momentum(df)))))
