"""Feature queries agree with their reference SQL on the landed tables."""

import pytest

from marketframe.queries import features as q
from tests.oracle import assert_matches

KEY = ["ticker", "date"]

CASES = [
    ("bars_ingest", q.bars_ingest, q.BARS_INGEST_SQL),
    ("overnight_gap", q.overnight_gap, q.OVERNIGHT_GAP_SQL),
    ("abnormal_gap", q.abnormal_gap, q.ABNORMAL_GAP_SQL),
    ("volume_spike", q.volume_spike, q.VOLUME_SPIKE_SQL),
    ("rsi", q.rsi, q.RSI_SQL),
    ("atr", q.atr, q.ATR_SQL),
    ("annual_range", q.annual_range, q.ANNUAL_RANGE_SQL),
    ("intraday_momentum", q.intraday_momentum, q.INTRADAY_MOMENTUM_SQL),
    ("close_position", q.close_position, q.CLOSE_POSITION_SQL),
    ("day_of_week", q.day_of_week, q.DAY_OF_WEEK_SQL),
    ("month_of_year", q.month_of_year, q.MONTH_OF_YEAR_SQL),
    ("month_edges", q.month_edges, q.MONTH_EDGES_SQL),
    ("log_returns", q.log_returns, q.LOG_RETURNS_SQL),
    ("rolling_drift_volatility", q.rolling_drift_volatility, q.ROLLING_DRIFT_VOLATILITY_SQL),
    ("risk_quantiles", q.risk_quantiles, q.RISK_QUANTILES_SQL),
    ("risk_expectation", q.risk_expectation, q.RISK_EXPECTATION_SQL),
    ("feature_table", q.feature_table, q.FEATURE_TABLE_QUERY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_per_bar_query_matches_sql(spark, sf001, name, query, sql):
    assert_matches(query(spark, sf001), sql, sf001, key=KEY)


@pytest.mark.parametrize("name,query,sql", CASES[:2] + CASES[-1:], ids=["bars_ingest", "overnight_gap", "feature_table"])
def test_odd_tables(spark, odd_dir, name, query, sql):
    assert_matches(query(spark, odd_dir), sql, odd_dir, key=KEY)


def test_risk_validation(spark, sf001):
    assert_matches(q.risk_validation(spark, sf001), q.RISK_VALIDATION_SQL, sf001, key=["ticker"])


def test_risk_summary(spark, sf001):
    assert_matches(q.risk_summary(spark, sf001), q.RISK_SUMMARY_SQL, sf001, key=["ticker", "feature"])
