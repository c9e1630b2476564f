"""Queries over the whole market's bars, each with reference SQL over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import lookups, market
from marketframe.plans.ingest import StoreLayout, read_quarantine, store_quarantine
from marketframe.queries import tables
from marketframe.queries.sql_blocks import BARS_CTES, BARS_SQL
from marketframe.session import work_dir
from marketframe.sources import history
from marketframe.sources.bars import checked_lines


def bars_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines that the bars ingest sets aside, each with the first check it failed."""
    layout = StoreLayout(work_dir(spark, "bars_quarantine"))
    lines = checked_lines(tables.load(spark, data_dir, "raw_bars"), tables.load(spark, data_dir, "bar_downloads"))
    store_quarantine(lines, layout)
    return read_quarantine(spark, layout).select("file_name", "line_no", "reason")


BARS_QUARANTINE_SQL = "WITH " + BARS_CTES + """
SELECT DISTINCT file_name, line_no,
  CASE WHEN date IS NULL THEN 'date'
       WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
         OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'missing'
       WHEN least(open, high, low, close) <= 0 THEN 'not_positive' ELSE 'range' END AS reason
FROM lines l WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.file_name = l.file_name AND g.line_no = l.line_no)"""


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bars in today's shares, so that a split no longer looks like an overnight gap."""
    return market.split_adjusted_bars(tables.bars(spark, data_dir))


SPLIT_CTES = """,
r AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) / open AS r FROM bars),
m AS (SELECT *, greatest(r, 1 / r) AS m, floor(greatest(r, 1 / r) + 0.5) AS k FROM r),
ratios AS (
  SELECT *, CASE WHEN k >= 2 AND round(abs(m / k - 1), 9) <= 0.05 THEN CASE WHEN r > 1 THEN k ELSE 1 / k END
                 ELSE 1.0 END::DOUBLE AS split_ratio FROM m),
factors AS (
  SELECT *, coalesce(product(split_ratio) OVER (PARTITION BY ticker ORDER BY date
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS f FROM ratios),
adjusted AS (
  SELECT ticker, date, open / f AS open, high / f AS high, low / f AS low, close / f AS close, volume * f AS volume,
         split_ratio FROM factors)"""

SPLIT_ADJUSTED_BARS_SQL = BARS_SQL + SPLIT_CTES + "\nSELECT * FROM adjusted"


def backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges to download again: trading days missing inside each ticker's history."""
    return market.backfill_ranges(tables.bars(spark, data_dir))


BACKFILL_RANGES_SQL = BARS_SQL + """,
spans AS (SELECT ticker, min(date) AS a, max(date) AS b FROM bars GROUP BY ticker),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS place FROM (SELECT DISTINCT date FROM bars)),
missing AS (
  SELECT s.ticker, d.date, d.place - row_number() OVER (PARTITION BY s.ticker ORDER BY d.date) AS run
  FROM spans s JOIN days d ON d.date BETWEEN s.a AND s.b
  WHERE NOT EXISTS (SELECT 1 FROM bars x WHERE x.ticker = s.ticker AND x.date = d.date))
SELECT ticker, min(date) AS missing_from, max(date) AS missing_to, count(*) AS missing_days
FROM missing GROUP BY ticker, run"""


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each bar with the time span in which it was the known one."""
    return history.bar_history(checked_lines(tables.load(spark, data_dir, "raw_bars"),
                                             tables.load(spark, data_dir, "bar_downloads")))


# The bar known at each download time is looked up among all lines landed by then.
BAR_HISTORY_SQL = BARS_SQL + """,
moments AS (SELECT DISTINCT ticker, date, downloaded_at AS t FROM good),
known AS (
  SELECT m.ticker, m.date, m.t, g.open, g.high, g.low, g.close, g.volume
  FROM moments m JOIN good g ON g.ticker = m.ticker AND g.date = m.date AND (g.downloaded_at IS NULL OR g.downloaded_at <= m.t)
  QUALIFY row_number() OVER (PARTITION BY m.ticker, m.date, m.t
                             ORDER BY g.downloaded_at DESC NULLS LAST, g.file_name DESC, g.line_no) = 1),
changes AS (
  SELECT * FROM known
  QUALIFY row(open, high, low, close, volume) IS DISTINCT FROM
    lag(row(open, high, low, close, volume)) OVER (PARTITION BY ticker, date ORDER BY t NULLS FIRST))
SELECT ticker, date, CAST(row_number() OVER w AS INTEGER) AS version, t AS valid_from, lead(t) OVER w AS valid_to,
       open, high, low, close, volume
FROM changes WINDOW w AS (PARTITION BY ticker, date ORDER BY t NULLS FIRST)"""


def gap_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every overnight gap with the day on which the price traded back to the close before it."""
    return lookups.gap_fills(market.split_adjusted_bars(tables.bars(spark, data_dir)))


GAP_FILLS_SQL = BARS_SQL + SPLIT_CTES + """,
placed AS (
  SELECT *, row_number() OVER w AS place, lag(close) OVER w AS before
  FROM adjusted WINDOW w AS (PARTITION BY ticker ORDER BY date)),
gaps AS (SELECT * FROM placed WHERE abs(open - before) > 1e-9 * greatest(open, before)),
fills AS (
  SELECT g.ticker, g.date, min(b.place) AS place
  FROM gaps g JOIN placed b ON b.ticker = g.ticker AND b.place >= g.place
    AND CASE WHEN g.open > g.before THEN b.low <= g.before * (1 + 1e-9) ELSE b.high >= g.before * (1 - 1e-9) END
  GROUP BY g.ticker, g.date)
SELECT g.ticker, g.date, (g.open / g.before - 1) * 100 AS gap_pct, b.date AS filled_on,
       CAST(f.place - g.place AS INTEGER) AS bars_to_fill
FROM gaps g LEFT JOIN fills f ON f.ticker = g.ticker AND f.date = g.date
LEFT JOIN placed b ON b.ticker = f.ticker AND b.place = f.place"""
