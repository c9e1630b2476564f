"""Queries over landed vendor responses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketframe.queries import tables
from marketframe.session import work_dir
from marketframe.sources.quotes import accepted_bars, parsed_responses, rejects
from marketframe.sources.quotes import previous_trading_day as previous_trading_day_of

QUOTE_CTES = r"""
qp AS (
  SELECT resp_id, upper(trim(ticker)) AS ticker, bar_date AS date, received_at, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok_json
  FROM quote_payloads
),
qt AS (
  SELECT *,
    CASE WHEN ok_json THEN json_extract_string(payload, '$.status') END AS status,
    CASE WHEN ok_json AND json_type(payload, '$.from') = 'VARCHAR' THEN json_extract_string(payload, '$.from') END AS from_s,
    CASE WHEN ok_json AND json_type(payload, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.open') AS DOUBLE) END AS open,
    CASE WHEN ok_json AND json_type(payload, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.high') AS DOUBLE) END AS high,
    CASE WHEN ok_json AND json_type(payload, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.low') AS DOUBLE) END AS low,
    CASE WHEN ok_json AND json_type(payload, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.close') AS DOUBLE) END AS close,
    CASE WHEN ok_json AND json_type(payload, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.volume') AS DOUBLE) END AS volume
  FROM qp
),
qj AS (
  SELECT *,
    CASE WHEN NOT ok_json THEN 'malformed'
         WHEN coalesce(status, '') <> 'OK' THEN 'status'
         WHEN from_s IS NOT NULL AND from_s <> strftime(date, '%Y-%m-%d') THEN 'stale'
         WHEN from_s IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_field'
    END AS reason
  FROM qt
),
arrivals AS (
  SELECT ticker, date, open, high, low, close, volume, resp_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, resp_id DESC) AS rn
    FROM qj WHERE reason IS NULL)
  WHERE rn = 1
)"""


def bars_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars from landed vendor responses; every rejected response is written with its reason."""
    parsed = parsed_responses(tables.load(spark, data_dir, "quote_payloads"))
    out = work_dir(spark, "bars_from_json")
    rejects(parsed).write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    return accepted_bars(parsed).drop("received_at")


BARS_FROM_JSON_SQL = "WITH " + QUOTE_CTES + """
SELECT ticker, date, open, high, low, close, volume, resp_id FROM arrivals"""

QUOTE_REJECTS_SQL = "WITH " + QUOTE_CTES + """
SELECT resp_id, ticker, date, reason FROM qj WHERE reason IS NOT NULL"""


def previous_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vendor request, the last weekday before its UTC date and whether it was requested."""
    return previous_trading_day_of(tables.load(spark, data_dir, "quote_payloads"))


PREVIOUS_TRADING_DAY_SQL = """
WITH d AS (
  SELECT resp_id, bar_date, CAST(timezone('UTC', requested_at) AS DATE) AS request_day FROM quote_payloads
), p AS (
  SELECT *, request_day - CASE isodow(request_day) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS previous_trading_day
  FROM d
)
SELECT resp_id, request_day, CAST(previous_trading_day AS DATE) AS previous_trading_day,
       CAST(previous_trading_day AS DATE) = bar_date AS matches
FROM p"""
