"""The full feature table: bars plus gap, technical, calendar and risk columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketframe.functions.columns import YEAR_ROWS, with_trailing_frames
from marketframe.operators.features import annual_range, day_features, range_extremes, short_features, with_short_frames
from marketframe.operators.risk import log_returns, return_moments, risk_features
from marketframe.schema import BAR_COLUMNS, FEATURE_COLUMNS, RISK_COLUMNS


def feature_table(bars: DataFrame, with_risk: bool = True, risk_window: int = YEAR_ROWS,
                  dt: float = 1 / 252, iterations: int = 1000, seed: int = 42) -> DataFrame:
    """Bars with every feature column, in the canonical column order.

    The whole chain is one plan with one exchange on ``ticker``.  What features need of other rows takes
    five windows and three sorts, which all operators share.  Columns that no later window needs are
    added last, so that rows stay narrow and no step's generated code grows too long for the JVM to
    compile.  A ticker's rows depend only on that ticker's bars.

    The exchange uses the session's shuffle partition count explicitly.  The windows cost far more
    than the bytes suggest, so letting adaptive execution merge the partitions by size would leave a
    few tasks doing all of it.
    """
    partitions = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bars = bars.select(*BAR_COLUMNS).repartition(partitions, "ticker")
    out = log_returns(short_features(with_short_frames(bars)))
    # The year's range and the returns before a row start at the same bar, so they share blocks.
    shared = with_risk and risk_window == YEAR_ROWS
    out = annual_range(with_trailing_frames(out, YEAR_ROWS - 1, range_extremes(), [return_moments()] if shared else []))
    if with_risk:
        out = risk_features(out, window=risk_window, dt=dt, iterations=iterations, seed=seed)
        return day_features(out).select(*FEATURE_COLUMNS)
    return day_features(out).select(*[c for c in FEATURE_COLUMNS if c not in RISK_COLUMNS])
