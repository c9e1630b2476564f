"""Schemas and the fixed column lists shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

from marketframe.functions.calendar import MONTH_FLAGS, WEEKDAY_FLAGS

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]

BARS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

RAW_BAR_COLUMNS = ["file_name", "line_no", "date", "open", "high", "low", "close", "volume"]
DOWNLOAD_COLUMNS = ["file_name", "downloaded_at"]
QUOTE_COLUMNS = ["resp_id", "ticker", "bar_date", "received_at", "payload"]

# Risk percentiles, in percent, and the column each one fills.
RISK_PERCENTILES = [1, 5, 10, 50, 95]
RISK_QUANTILE_COLUMNS = [f"mc_1d_q{p}" for p in RISK_PERCENTILES]
RISK_COLUMNS = RISK_QUANTILE_COLUMNS + ["mc_1d_return_pct", "mc_1d_prob_breakeven",
                                        "mc_1d_expected_value"]

# Feature columns appended to the bars, in output order.
GAP_COLUMNS = ["overnight_delta", "overnight_delta_pct", "z_score", "abnormal"]
TECHNICAL_COLUMNS = [
    "avg_volume_20", "volume_ratio", "volume_spike",
    "rsi", "rsi_oversold", "rsi_overbought",
    "atr", "atr_pct",
    "52_week_high", "52_week_low", "52_week_high_proximity", "52_week_low_proximity",
    "52_week_high_threshold", "52_week_low_threshold",
    "intraday_return", "intraday_return_strong_positive", "intraday_return_strong_negative",
    "intraday_delta", "close_position",
]
CALENDAR_COLUMNS = (["day_of_week"] + WEEKDAY_FLAGS + ["month_of_year"] + MONTH_FLAGS
                    + ["day_of_month", "first_5d_month", "final_5d_month"])
FEATURE_COLUMNS = BAR_COLUMNS + GAP_COLUMNS + TECHNICAL_COLUMNS + CALENDAR_COLUMNS + RISK_COLUMNS

# The eight inputs of regime clustering.
REGIME_INPUTS = ["overnight_delta_pct", "intraday_return", "volume_ratio", "rsi", "atr_pct",
                 "close_position", "52_week_high_proximity", "52_week_low_proximity"]

# The direction model's inputs, in the fixed order of the feature vector.
TECHNICAL_MODEL_INPUTS = ["52_week_high_proximity", "52_week_low_proximity", "atr_pct",
                          "close_position", "rsi", "volume_ratio"]
CALENDAR_MODEL_INPUTS = (["day_of_week", "day_of_month", "month_of_year", "first_5d_month",
                          "final_5d_month"] + WEEKDAY_FLAGS + MONTH_FLAGS)
RISK_MODEL_INPUTS = RISK_QUANTILE_COLUMNS + ["mc_1d_return_pct", "mc_1d_prob_breakeven"]
MODEL_INPUTS = TECHNICAL_MODEL_INPUTS + CALENDAR_MODEL_INPUTS + RISK_MODEL_INPUTS
BASE_MODEL_INPUTS = TECHNICAL_MODEL_INPUTS + CALENDAR_MODEL_INPUTS

# Node table of a fitted direction tree: a row goes left when its value is <= threshold;
# leaves have NULL split and child columns.
NODE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_id", T.LongType()),
    T.StructField("right_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("weight_down", T.DoubleType()),
    T.StructField("weight_up", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
])


def require_columns(df, required, what: str = "input") -> None:
    """Fail with the names of any required columns the DataFrame lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
