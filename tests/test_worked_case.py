"""A six-bar series worked by hand, with every window length set to 3."""

import datetime as dt
import io
import contextlib
import re

import pytest
from pyspark.sql import functions as F

from marketframe.operators import features, strategy
from marketframe.operators.labels import model_matrix
from marketframe.operators.table import feature_table
from marketframe.schema import BARS_SCHEMA

# Made-up bars and probabilities for the worked case.
BARS = [
    ("2024-01-24", 100, 102, 99, 101, 1000, 0.5),
    ("2024-01-25", 103, 105, 102, 104, 1000, 0.8),
    ("2024-01-26", 104, 106, 103, 105, 7000, 0.7),
    ("2024-01-29", 100, 101, 98, 100, 1000, 0.3),
    ("2024-01-30", 100, 100, 100, 100, 1000, 0.6),
    ("2024-02-01", 102, 103, 97, 98, 1000, 0.0),
]
EXPECTED = {  # overnight_delta, volume_ratio, rsi, atr, 52_week_high_proximity, close_position, return, value
    "2024-01-24": (None, None, None, None, None, 2.0, 0.0, 10000.0),
    "2024-01-25": (2.0, None, None, None, None, 2.0, 1.8, 10180.0),
    "2024-01-26": (0.0, 2.333333, 100.0, 3.333333, 0.943396, 2.0, -0.1, 10169.82),
    "2024-01-29": (-5.0, 0.333333, 44.444444, 4.666667, 5.660377, float("inf"), 4.65, 10642.71663),
    "2024-01-30": (0.0, 0.333333, 16.666667, 3.333333, 5.660377, 0.5, 0.0, 10642.71663),
    "2024-02-01": (2.0, 1.0, 0.0, 4.333333, 4.854369, -0.25, -2.0, 10429.862297),
}


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [("T", dt.date.fromisoformat(d), float(o), float(h), float(lo), float(c), float(v), p)
            for d, o, h, lo, c, v, p in BARS]
    df = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double,"
                                     " volume double, probability_up double")
    out = features.overnight_gap(df)
    out = features.volume_spike(out, window=3)
    out = features.rsi(out, window=3)
    out = features.atr(out, window=3)
    out = features.annual_range(out, window=3)
    out = features.close_position(out)
    out = out.withColumns({"prediction": F.when(F.col("probability_up") > 0.5, 1).otherwise(0),
                           "target": F.when(F.col("overnight_delta") > 0, 1).otherwise(0)})
    return strategy.daily_ledger(out)


def _close(a, b):
    if b is None:
        return a is None
    if b == float("inf"):
        return a == b
    return a is not None and abs(a - b) < 1e-5 * max(1.0, abs(b))


def test_worked_rows(ledger):
    cols = ["overnight_delta", "volume_ratio", "rsi", "atr", "52_week_high_proximity", "close_position",
            "strategy_return", "portfolio_value"]
    got = {r["date"].isoformat(): tuple(r[c] for c in cols) for r in ledger.collect()}
    for day, want in EXPECTED.items():
        for c, a, b in zip(cols, got[day], want):
            assert _close(a, b), (day, c, a, b)


def test_feature_plan_has_one_ticker_exchange_and_no_python(spark):
    bars = spark.createDataFrame([("T", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0)],
                                 "ticker string, date date, open double, high double, low double, close double,"
                                 " volume double")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        feature_table(bars).explain()
    plan = buf.getvalue()
    assert plan.count("Exchange hashpartitioning(ticker") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def _plan(spark, df, mode):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    buf = io.StringIO()
    try:
        with contextlib.redirect_stdout(buf):
            df.explain(mode=mode)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return buf.getvalue()


def _longest_method(spark, df):
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", _plan(spark, df, "codegen")))


def test_features_share_sorts_and_their_code_compiles(spark):
    df = feature_table(spark.createDataFrame([], BARS_SCHEMA).repartition(2))
    assert _plan(spark, df, "simple").count("Sort [") == 3
    assert _longest_method(spark, df) <= 8000  # the JVM interprets longer methods


def test_model_matrix_code_compiles(spark):
    assert _longest_method(spark, model_matrix(feature_table(spark.createDataFrame([], BARS_SCHEMA).repartition(2)))) <= 8000


def test_ticker_results_do_not_depend_on_other_tickers(spark):
    rows = [(t, dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0 + i % 7 + k, 12.0 + i % 7 + k, 9.0 + i % 7 + k,
             11.0 + (i * 3) % 5 + k, 100.0 + i) for k, t in enumerate(["A", "B"]) for i in range(300)]
    df = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double,"
                                     " volume double")
    both = feature_table(df.repartition(3).orderBy(F.rand(1))).filter("ticker = 'A'")
    alone = feature_table(df.filter("ticker = 'A'"))
    assert sorted(both.collect()) == sorted(alone.collect())
