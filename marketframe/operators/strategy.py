"""The one-night strategy implied by confident direction predictions.

Each position opens and closes around one overnight gap, so the backtest needs no event loop:
the daily ledger is projections and cumulative windows per ticker, and the metrics are one
grouped aggregate.  Input is a scored table with ``ticker``, ``date``, ``close``, the return
column (``overnight_delta`` by default), ``prediction`` (0 or 1) and ``probability_up``.

With the default return column the gap is in price units but is read as a percent, and the
label describes the gap before the row's own open; neither describes a tradable strategy.
``return_col="overnight_delta_pct"`` gives true percents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import cumulative, series_window, whole_series

CAPITAL = 10000.0
POSITION_SIZE = 0.95
COST_PCT = 0.05
THRESHOLD = 0.7


def high_confidence(p: str | Column, threshold: float = THRESHOLD) -> Column:
    """``p >= t or p <= 1 - t``, with ``1 - t`` taken in doubles."""
    p = F.col(p) if isinstance(p, str) else p
    return F.coalesce((p >= F.lit(threshold)) | (p <= F.lit(1.0 - threshold)), F.lit(False))


def strategy_returns(scored: DataFrame, position_size: float = POSITION_SIZE, cost: float = COST_PCT,
                     threshold: float = THRESHOLD, return_col: str = "overnight_delta") -> DataFrame:
    """Per row: the strategy return, a trade flag and the trade's profit.

    On confident rows the return is ``gap * side * position_size - 2 * cost`` (cost charged on
    each side and not scaled by size), side +1 for a predicted up gap and -1 otherwise; other
    rows return 0.  A confident row without a gap has a NULL return.
    """
    hc = high_confidence("probability_up", threshold)
    side = F.when(F.col("prediction") == 1, F.lit(1)).otherwise(F.lit(-1))
    ret = F.when(hc, F.col(return_col) * side * F.lit(position_size) - F.lit(2 * cost)).otherwise(F.lit(0.0))
    return scored.withColumns({
        "predicted_direction": F.col("prediction").cast("int"),
        "predicted_probability": F.col("probability_up").cast("double"),
        "high_confidence": hc,
        "strategy_return": ret,
        "trade_executed": hc.cast("int"),
    }).withColumn("trade_pnl", F.col("strategy_return"))


def equity_curve(ledger: DataFrame, capital: float = CAPITAL) -> DataFrame:
    """Running product of ``1 + strategy_return / 100`` and the portfolio value.

    NULL returns are skipped by the product and blank only their own row.
    """
    w = cumulative(series_window())
    growth = F.product(F.lit(1.0) + F.col("strategy_return") / F.lit(100.0)).over(w)
    cum = F.when(F.col("strategy_return").isNotNull(), growth)
    return ledger.withColumn("cumulative_return", cum).withColumn(
        "portfolio_value", F.lit(capital) * F.col("cumulative_return"))


def buy_and_hold(ledger: DataFrame, capital: float = CAPITAL) -> DataFrame:
    """Value of ``capital`` held in the ticker since its first bar."""
    first = F.first("close").over(cumulative(series_window()))
    return ledger.withColumn("buy_hold_value", F.lit(capital) * F.col("close") / first)


def drawdown(ledger: DataFrame) -> DataFrame:
    """Drawdown from the running peak of the portfolio value, and each ticker's maximum.

    The peak starts at the first portfolio value, not at the starting capital.
    """
    peak = F.max("portfolio_value").over(cumulative(series_window()))
    out = ledger.withColumn("drawdown", (F.col("portfolio_value") - peak) / peak)
    return out.withColumn("max_draw_down", F.abs(F.min("drawdown").over(whole_series())))


def daily_ledger(scored: DataFrame, capital: float = CAPITAL, **settings) -> DataFrame:
    """Returns, equity, buy-and-hold and drawdown per row, in one sort per ticker."""
    return drawdown(buy_and_hold(equity_curve(strategy_returns(scored, **settings), capital), capital))


LEDGER_COLUMNS = ["ticker", "date", "close", "overnight_delta", "predicted_direction", "predicted_probability",
                  "high_confidence", "strategy_return", "trade_executed", "trade_pnl", "cumulative_return",
                  "portfolio_value", "buy_hold_value"]


def _trade_counts():
    total = F.count_if(F.col("high_confidence"))
    wins = F.count_if(F.col("strategy_return") > 0)
    losses = F.count_if(F.col("strategy_return") < 0)
    return total, wins, losses


def trade_statistics(ledger: DataFrame) -> DataFrame:
    """Per ticker: trades, wins, losses, win rate (0 without trades) and ``1 - win rate``."""
    total, wins, losses = _trade_counts()
    out = ledger.groupBy("ticker").agg(total.alias("total_trades"), wins.alias("winning_trades"),
                                       losses.alias("losing_trades"))
    return _with_rates(out)


def _with_rates(df: DataFrame) -> DataFrame:
    win_rate = F.when(F.col("total_trades") > 0, F.col("winning_trades") / F.col("total_trades")).otherwise(0.0)
    return df.withColumn("win_rate", win_rate).withColumn("loss_rate", F.lit(1.0) - F.col("win_rate"))


def performance_metrics(ledger: DataFrame, capital: float = CAPITAL) -> DataFrame:
    """Per ticker: trade counts, final values and returns, alpha, volatility, Sharpe, drawdown.

    Final values are those of the last row.  Volatility and Sharpe use all non-NULL daily
    returns with the sample deviation: volatility is 0 with one row, Sharpe 0 unless the
    deviation is positive.  Needs the columns of :func:`daily_ledger`.
    """
    total, wins, losses = _trade_counts()
    sd = F.stddev_samp("strategy_return")
    out = ledger.groupBy("ticker").agg(
        total.alias("total_trades"), wins.alias("winning_trades"), losses.alias("losing_trades"),
        F.max_by("portfolio_value", "date").alias("strategy_value"),
        F.max_by("buy_hold_value", "date").alias("buy_hold_value"),
        F.avg("strategy_return").alias("__mean"), sd.alias("__sd"),
        F.max("max_draw_down").alias("max_draw_down"),
    )
    out = _with_rates(out)
    root = math.sqrt(252.0)
    out = out.withColumns({
        "strategy_return": F.col("strategy_value") / F.lit(capital) - 1.0,
        "buy_hold_return": F.col("buy_hold_value") / F.lit(capital) - 1.0,
        "annual_volatility": F.coalesce(F.col("__sd") / 100.0 * F.lit(root), F.lit(0.0)),
        "sharpe_ratio": F.when(F.col("__sd") > 0, F.lit(root) * F.col("__mean") / F.col("__sd")).otherwise(0.0),
    }).withColumn("alpha", F.col("strategy_return") - F.col("buy_hold_return"))
    return out.select("ticker", "total_trades", "winning_trades", "losing_trades", "win_rate", "loss_rate",
                      "strategy_value", "buy_hold_value", "strategy_return", "buy_hold_return", "alpha",
                      "annual_volatility", "sharpe_ratio", "max_draw_down")
