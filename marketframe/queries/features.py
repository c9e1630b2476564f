"""Queries over landed bar files: ingestion, per-bar features and risk summaries.

Each query takes a Spark session and a data folder holding the landed tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over the landed
tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators.risk import log_returns as add_log_returns
from marketframe.operators.risk import risk_summary as summarise_risk
from marketframe.operators.risk import risk_validation as validate_risk
from marketframe.operators.risk import rolling_drift_volatility as add_drift_volatility
from marketframe.plans.ingest import StoreLayout, build_features, ingest_bars
from marketframe.queries import tables
from marketframe.queries.sql_blocks import (BARS_CTES, BARS_SQL, FEATURE_CTES, FEATURE_TABLE_SQL, FEATURES_SQL,
                                            RISK_CTES, with_ctes)
from marketframe.schema import FEATURE_COLUMNS, RISK_COLUMNS
from marketframe.session import work_dir

KEY = ["ticker", "date"]


def bars_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bar files into the stored bars table and return it as read back."""
    layout = StoreLayout(work_dir(spark, "bars_ingest"))
    return ingest_bars(spark, tables.load(spark, data_dir, "raw_bars"),
                       tables.load(spark, data_dir, "bar_downloads"), layout)


BARS_INGEST_SQL = BARS_SQL + "\nSELECT * FROM bars"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bars, build every feature column, store the table per ticker and read it back."""
    layout = StoreLayout(work_dir(spark, "feature_table"))
    stored = ingest_bars(spark, tables.load(spark, data_dir, "raw_bars"),
                         tables.load(spark, data_dir, "bar_downloads"), layout)
    return build_features(spark, stored, layout).select(*FEATURE_COLUMNS)


FEATURE_TABLE_QUERY_SQL = FEATURE_TABLE_SQL + "\nSELECT * FROM feature_table"


def _feature_columns(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return tables.features(spark, data_dir).select(*KEY, *cols)


def _features_sql(cols: list[str]) -> str:
    return FEATURES_SQL + "\nSELECT ticker, date, " + ", ".join(f'"{c}"' for c in cols) + " FROM features"


OVERNIGHT_GAP_COLUMNS = ["overnight_delta", "overnight_delta_pct"]
ABNORMAL_GAP_COLUMNS = ["z_score", "abnormal"]
VOLUME_SPIKE_COLUMNS = ["avg_volume_20", "volume_ratio", "volume_spike"]
RSI_COLUMNS = ["rsi", "rsi_oversold", "rsi_overbought"]
ATR_COLUMNS = ["atr", "atr_pct"]
ANNUAL_RANGE_COLUMNS = ["52_week_high", "52_week_low", "52_week_high_proximity", "52_week_low_proximity",
                        "52_week_high_threshold", "52_week_low_threshold"]
INTRADAY_MOMENTUM_COLUMNS = ["intraday_return", "intraday_return_strong_positive", "intraday_return_strong_negative"]
CLOSE_POSITION_COLUMNS = ["intraday_delta", "close_position"]
DAY_OF_WEEK_COLUMNS = ["day_of_week", "is_monday", "is_tuesday", "is_wednesday", "is_thursday", "is_friday"]
MONTH_OF_YEAR_COLUMNS = ["month_of_year", "is_jan", "is_feb", "is_mar", "is_apr", "is_may", "is_jun",
                         "is_jul", "is_aug", "is_sep", "is_oct", "is_nov", "is_dec"]
MONTH_EDGES_COLUMNS = ["day_of_month", "first_5d_month", "final_5d_month"]
RISK_QUANTILE_OUTPUT = ["mc_1d_q1", "mc_1d_q5", "mc_1d_q10", "mc_1d_q50", "mc_1d_q95"]
RISK_EXPECTATION_OUTPUT = ["mc_1d_return_pct", "mc_1d_prob_breakeven", "mc_1d_expected_value"]


def overnight_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap from the previous close to this open, in price and percent."""
    return _feature_columns(spark, data_dir, OVERNIGHT_GAP_COLUMNS)


def abnormal_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score of the gap percent against the ticker's whole series, and the abnormal flag."""
    return _feature_columns(spark, data_dir, ABNORMAL_GAP_COLUMNS)


def volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row mean volume, volume ratio and spike flag."""
    return _feature_columns(spark, data_dir, VOLUME_SPIKE_COLUMNS)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row relative strength index with oversold and overbought flags."""
    return _feature_columns(spark, data_dir, RSI_COLUMNS)


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row average true range and its size relative to the close."""
    return _feature_columns(spark, data_dir, ATR_COLUMNS)


def annual_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """252-row high and low and the close's proximity to each."""
    return _feature_columns(spark, data_dir, ANNUAL_RANGE_COLUMNS)


def intraday_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-to-close return in percent with strong-move flags."""
    return _feature_columns(spark, data_dir, INTRADAY_MOMENTUM_COLUMNS)


def close_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-minus-open move and where the close sits relative to it."""
    return _feature_columns(spark, data_dir, CLOSE_POSITION_COLUMNS)


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number with Monday as 0 and one flag per weekday."""
    return _feature_columns(spark, data_dir, DAY_OF_WEEK_COLUMNS)


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month number and one flag per month."""
    return _feature_columns(spark, data_dir, MONTH_OF_YEAR_COLUMNS)


def month_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of month and whether it is among the first or last calendar days."""
    return _feature_columns(spark, data_dir, MONTH_EDGES_COLUMNS)


OVERNIGHT_GAP_SQL = _features_sql(OVERNIGHT_GAP_COLUMNS)
ABNORMAL_GAP_SQL = _features_sql(ABNORMAL_GAP_COLUMNS)
VOLUME_SPIKE_SQL = _features_sql(VOLUME_SPIKE_COLUMNS)
RSI_SQL = _features_sql(RSI_COLUMNS)
ATR_SQL = _features_sql(ATR_COLUMNS)
ANNUAL_RANGE_SQL = _features_sql(ANNUAL_RANGE_COLUMNS)
INTRADAY_MOMENTUM_SQL = _features_sql(INTRADAY_MOMENTUM_COLUMNS)
CLOSE_POSITION_SQL = _features_sql(CLOSE_POSITION_COLUMNS)
DAY_OF_WEEK_SQL = _features_sql(DAY_OF_WEEK_COLUMNS)
MONTH_OF_YEAR_SQL = _features_sql(MONTH_OF_YEAR_COLUMNS)
MONTH_EDGES_SQL = _features_sql(MONTH_EDGES_COLUMNS)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log return from the previous close."""
    return add_log_returns(tables.bars(spark, data_dir)).select(*KEY, "log_return")


LOG_RETURNS_SQL = _features_sql(["log_return"])


def rolling_drift_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift and volatility of the log returns over the previous 252 closes."""
    out = add_drift_volatility(add_log_returns(tables.bars(spark, data_dir)))
    return out.select(*KEY, "drift", "volatility")


ROLLING_DRIFT_VOLATILITY_SQL = _features_sql(["drift", "volatility"])


def risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the one-day lognormal outcome."""
    return _feature_columns(spark, data_dir, RISK_QUANTILE_OUTPUT)


def risk_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected one-day outcome, its percent change and the break-even share."""
    return _feature_columns(spark, data_dir, RISK_EXPECTATION_OUTPUT)


RISK_QUANTILES_SQL = (with_ctes(BARS_CTES, FEATURE_CTES, RISK_CTES)
                      + "\nSELECT ticker, date, " + ", ".join(RISK_QUANTILE_OUTPUT) + " FROM feature_table")
RISK_EXPECTATION_SQL = (with_ctes(BARS_CTES, FEATURE_CTES, RISK_CTES)
                        + "\nSELECT ticker, date, " + ", ".join(RISK_EXPECTATION_OUTPUT) + " FROM feature_table")


def risk_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: complete risk rows, ordering and range faults and infinite cells."""
    return validate_risk(tables.features(spark, data_dir))


RISK_VALIDATION_SQL = FEATURE_TABLE_SQL + """
, checks AS (
  SELECT ticker,
    (mc_1d_q1 IS NOT NULL AND mc_1d_q5 IS NOT NULL AND mc_1d_q10 IS NOT NULL AND mc_1d_q50 IS NOT NULL
     AND mc_1d_q95 IS NOT NULL AND mc_1d_return_pct IS NOT NULL AND mc_1d_prob_breakeven IS NOT NULL
     AND mc_1d_expected_value IS NOT NULL) AS valid,
    coalesce(mc_1d_q1 < mc_1d_q5 AND mc_1d_q5 < mc_1d_q10 AND mc_1d_q10 < mc_1d_q50 AND mc_1d_q50 < mc_1d_q95, false) AS ordered,
    mc_1d_prob_breakeven AS prob,
    (coalesce(CAST(isinf(mc_1d_q1) AS INT), 0) + coalesce(CAST(isinf(mc_1d_q5) AS INT), 0)
     + coalesce(CAST(isinf(mc_1d_q10) AS INT), 0) + coalesce(CAST(isinf(mc_1d_q50) AS INT), 0)
     + coalesce(CAST(isinf(mc_1d_q95) AS INT), 0) + coalesce(CAST(isinf(mc_1d_return_pct) AS INT), 0)
     + coalesce(CAST(isinf(mc_1d_prob_breakeven) AS INT), 0)
     + coalesce(CAST(isinf(mc_1d_expected_value) AS INT), 0)) AS inf_cells
  FROM feature_table
)
SELECT ticker,
  CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid_rows,
  CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalid_rows,
  CAST(count(*) FILTER (WHERE valid AND NOT ordered) AS BIGINT) AS quantile_order_violations,
  CAST(count(*) FILTER (WHERE valid AND (prob < 0 OR prob > 1)) AS BIGINT) AS prob_out_of_range,
  CAST(sum(inf_cells) AS BIGINT) AS infinite_cells
FROM checks GROUP BY ticker"""


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and risk column: minimum, maximum and mean."""
    return summarise_risk(tables.features(spark, data_dir))


RISK_SUMMARY_SQL = FEATURE_TABLE_SQL + """
, long AS (
  SELECT ticker, feature, value
  FROM (SELECT ticker, """ + ", ".join(RISK_COLUMNS) + """ FROM feature_table)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (""" + ", ".join(RISK_COLUMNS) + """))
)
SELECT ticker, feature, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM long GROUP BY ticker, feature"""



def abnormal_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with an abnormal overnight gap, with the RSI and relative volume on those days."""
    out = tables.features(spark, data_dir, with_risk=False)
    return out.filter("abnormal").select(*KEY, "overnight_delta_pct", "z_score", "rsi", "volume_ratio")


ABNORMAL_GAP_DAYS_SQL = FEATURES_SQL + """
SELECT ticker, date, overnight_delta_pct, z_score, rsi, volume_ratio FROM features WHERE abnormal"""
