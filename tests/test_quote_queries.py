"""Vendor-response queries agree with their reference SQL."""

from marketframe.queries import quotes as q
from marketframe.sources.quotes import parsed_responses, rejects
from tests.oracle import assert_matches


def test_bars_from_json(spark, sf001):
    assert_matches(q.bars_from_json(spark, sf001), q.BARS_FROM_JSON_SQL, sf001, key=["ticker", "date"])


def test_quote_rejects(spark, odd_dir):
    parsed = parsed_responses(spark.read.parquet(f"{odd_dir}/quote_payloads.parquet"))
    assert_matches(rejects(parsed), q.QUOTE_REJECTS_SQL, odd_dir, key=["resp_id"])


def test_previous_trading_day(spark, sf001):
    assert_matches(q.previous_trading_day(spark, sf001), q.PREVIOUS_TRADING_DAY_SQL, sf001, key=["resp_id"])


def test_made_up_bodies(spark):
    # Vendor bodies made up for the test: valid, cut off, wrong status, stale, string price, no volume.
    rows = [
        (1, " ab ", "2024-01-05", '{"status":"OK","from":"2024-01-05","open":1,"high":2,"low":0.5,"close":1.5,"volume":10}'),
        (2, "AB", "2024-01-05", '{"status":"OK","from":"2024-01-05","open":1,"hi'),
        (3, "AB", "2024-01-05", '{"status":"ERROR","message":"rate limited"}'),
        (4, "AB", "2024-01-05", '{"status":"OK","from":"2024-01-04","open":1,"high":2,"low":0.5,"close":1.5}'),
        (5, "AB", "2024-01-05", '{"status":"OK","from":"2024-01-05","open":"1","high":2,"low":0.5,"close":1.5}'),
        (6, "CD", "2024-01-05", '{"status":"OK","from":"2024-01-05","open":1,"high":2,"low":0.5,"close":1.5}'),
    ]
    df = spark.createDataFrame(rows, "resp_id long, ticker string, d string, payload string").selectExpr(
        "resp_id", "ticker", "to_date(d) AS bar_date", "timestamp'2024-01-06 10:00:00' AS received_at", "payload")
    got = {r.resp_id: r.reason for r in parsed_responses(df).collect()}
    assert got == {1: None, 2: "malformed", 3: "status", 4: "stale", 5: "missing_field", 6: None}
    tickers = {r.resp_id: (r.ticker, r.volume) for r in parsed_responses(df).filter("reason IS NULL").collect()}
    assert tickers == {1: ("AB", 10.0), 6: ("CD", None)}


def test_strict_response_bodies(spark):
    # Made-up responses: only the first body is valid JSON with numbers for prices.
    body = '{"status":"OK","from":"2024-01-02","symbol":"AB","open":1.5,"high":2,"low":1,"close":%s,"volume":5}'
    payloads = [body % "1.5", body % "NaN", body % '"NaN"', body % "1.5" + " and more", body % "1e999"]
    rows = [(i, "\tab \n", "2024-01-02", "2024-01-03 00:00:00", 200, p) for i, p in enumerate(payloads)]
    quotes = spark.createDataFrame(rows, "resp_id long, ticker string, d string, r string, http_status int, payload string")
    quotes = quotes.selectExpr("resp_id", "ticker", "date(d) bar_date", "timestamp(r) requested_at", "timestamp(r) received_at",
                               "http_status", "payload")
    got = {r["resp_id"]: (r["ticker"], r["reason"] is None) for r in parsed_responses(quotes).collect()}
    assert got == {0: ("AB", True), 1: ("AB", False), 2: ("AB", False), 3: ("AB", False), 4: ("AB", False)}
