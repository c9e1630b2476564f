"""Streaming queries over landed vendor responses, and the daily prediction job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.reports import latest_signal, prediction_log_rows
from marketframe.operators.table import feature_table
from marketframe.plans.ingest import StoreLayout, ingest_bars
from marketframe.queries import tables
from marketframe.queries.quotes import QUOTE_CTES
from marketframe.queries.sql_blocks import BARS_CTES, FEATURE_CTES, RISK_CTES
from marketframe.schema import BAR_COLUMNS, MODEL_INPUTS
from marketframe.session import work_dir
from marketframe.sources.quotes import accepted_bars, parsed_responses, rejects
from marketframe.sources.storage import append
from marketframe.streaming import arrivals


def _stored_bars(spark, data_dir, layout):
    return ingest_bars(spark, tables.load(spark, data_dir, "raw_bars"), tables.load(spark, data_dir, "bar_downloads"),
                       layout)


def run_stream(spark: SparkSession, data_dir: str, name: str, score=None) -> str:
    """Ingest the stored bars, then stream the vendor responses of ``data_dir``; returns the run root."""
    layout = StoreLayout(work_dir(spark, name))
    stored = _stored_bars(spark, data_dir, layout)
    # A glob, so that the stream's base path is the folder and the landed file is its only match.
    quotes = os.path.join(data_dir, "[q]uote_payloads.parquet")
    schema = tables.load(spark, data_dir, "quote_payloads").schema
    arrivals.run_arrival_stream(spark, quotes, schema, stored, layout.path("stream"), score=score)
    return layout.path("stream")


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every newly arrived daily bar, computed as the batch feature table would."""
    return arrivals.stream_features(spark, run_stream(spark, data_dir, "stream_features"))


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vendor response that the stream rejects, with its reason."""
    return arrivals.stream_rejects(spark, run_stream(spark, data_dir, "stream_rejects"))


STREAM_REJECTS_SQL = "WITH " + QUOTE_CTES + """
SELECT resp_id, reason FROM qj WHERE reason IS NOT NULL"""


COMBINED_CTES = (BARS_CTES.replace("\nbars AS (", "\nstored_bars AS (") + "," + QUOTE_CTES + """,
new_days AS (
  SELECT a.* FROM arrivals a
  WHERE NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.ticker = a.ticker AND s.date = a.date)
),
bars AS (
  SELECT * FROM stored_bars
  UNION ALL SELECT ticker, date, open, high, low, close, volume FROM new_days
)""")

STREAM_FEATURES_SQL = "WITH " + COMBINED_CTES + "," + FEATURE_CTES + "," + RISK_CTES + """
SELECT f.ticker, f.date, """ + ", ".join(f'f."{c}"' for c in MODEL_INPUTS) + """
FROM feature_table f JOIN new_days n ON f.ticker = n.ticker AND f.date = n.date"""


def daily_prediction(spark: SparkSession, raw_bars: DataFrame, downloads: DataFrame, quotes: DataFrame,
                     watchlist: DataFrame, score, root: str, run_ts) -> DataFrame:
    """The daily job: land bars and vendor responses, rebuild features, signal each active ticker.

    Bad responses are written as rejects; accepted new days join the stored bars; features are
    rebuilt for the active watchlist tickers only; each one's newest row is scored by ``score``
    and its signal appended to the prediction log.  Returns the signals.
    """
    layout = StoreLayout(root)
    stored = ingest_bars(spark, raw_bars, downloads, layout)
    parsed = parsed_responses(quotes)
    rejects(parsed).write.mode("overwrite").parquet(layout.path("quote_rejects"))
    new_days = accepted_bars(parsed).join(stored.select("ticker", "date"), ["ticker", "date"], "left_anti")
    active = watchlist.filter(F.col("active")).select("ticker").distinct()
    bars = stored.unionByName(new_days.select(*BAR_COLUMNS)).join(active, "ticker", "left_semi")
    feats = feature_table(bars)
    last = feats.groupBy("ticker").agg(F.max("date").alias("date"))
    newest = feats.join(last, ["ticker", "date"])
    signals = latest_signal(score(newest))
    append(prediction_log_rows(signals, run_ts), layout.prediction_log)
    return signals


DAILY_PREDICTION_SQL_BODY = "WITH " + COMBINED_CTES + "," + FEATURE_CTES + """
, active AS (SELECT DISTINCT ticker FROM watchlist WHERE active)
, last AS (
  SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY f.ticker ORDER BY f.date DESC) AS rn
                 FROM features f JOIN active a ON f.ticker = a.ticker) WHERE rn = 1
)"""
