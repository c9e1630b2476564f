"""Reference SQL (DuckDB dialect) for the bars and feature tables.

These statements restate the operators' definitions in plain SQL over the landed tables
(``raw_bars``, ``bar_downloads``, ``quote_payloads``, ``watchlist``), so that tests can compare
the Spark operators with an independent engine.  The risk block evaluates the outcome
distribution by brute force over the literal draws instead of the closed forms used by the
operators.  Each block is a list of CTEs; a query appends its final SELECT.
"""

from __future__ import annotations

from marketframe.functions.draws import sorted_draws

# The 1000 sorted standard-normal draws (seed 42), as a DuckDB list literal.
DRAWS_LIST = "[" + ", ".join(repr(v) for v in sorted_draws(1000, 42)) + "]::DOUBLE[]"

BARS_CTES = r"""
lines AS (
  SELECT r.file_name, r.line_no,
         regexp_extract(regexp_replace(regexp_extract(r.file_name, '[^/]*$'), '\.csv$', ''),
                        '^(.+)_[^_]*_[^_]*$', 1) AS ticker,
         CASE WHEN regexp_matches(substr(r.date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(substr(r.date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         r.open, r.high, r.low, r.close,
         CASE WHEN isnan(r.volume) THEN NULL ELSE r.volume END AS volume,
         d.downloaded_at
  FROM raw_bars r LEFT JOIN bar_downloads d ON r.file_name = d.file_name
),
good AS (
  SELECT * FROM lines
  WHERE ticker <> '' AND date IS NOT NULL
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND high >= low AND open >= low AND open <= high AND close >= low AND close <= high
),
bars AS (
  SELECT ticker, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY downloaded_at DESC NULLS LAST, file_name DESC, line_no ASC) AS rn
    FROM good)
  WHERE rn = 1
)"""

FEATURE_CTES = r"""
fb AS (
  SELECT *, lag(close) OVER w AS prev, row_number() OVER w AS rn
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
fc AS (
  SELECT *,
         open - prev AS overnight_delta,
         (open - prev) / NULLIF(prev, 0) * 100 AS overnight_delta_pct,
         CASE WHEN rn = 1 THEN 0.0 ELSE close - prev END AS diff,
         CASE WHEN prev IS NULL THEN high - low
              ELSE greatest(high - low, abs(high - prev), abs(low - prev)) END AS tr,
         CASE WHEN close / prev > 0 THEN ln(close / prev) END AS log_return
  FROM fb
),
fw AS (
  SELECT *,
    avg(overnight_delta_pct) OVER (PARTITION BY ticker) AS gap_mean,
    stddev_samp(overnight_delta_pct) OVER (PARTITION BY ticker) AS gap_sd,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS avg_volume_20,
    CASE WHEN count(diff) OVER w14 = 14 THEN avg(CASE WHEN diff > 0 THEN diff ELSE 0.0 END) OVER w14 END AS g14,
    CASE WHEN count(diff) OVER w14 = 14 THEN avg(CASE WHEN diff < 0 THEN -diff ELSE 0.0 END) OVER w14 END AS l14,
    CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr,
    CASE WHEN count(high) OVER w252 = 252 THEN max(high) OVER w252 END AS "52_week_high",
    CASE WHEN count(low) OVER w252 = 252 THEN min(low) OVER w252 END AS "52_week_low",
    count(log_return) OVER wr AS r_n,
    avg(log_return) OVER wr AS r_mean,
    var_samp(log_return) OVER wr AS r_var
  FROM fc
  WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w252 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW),
         wr AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING)
),
fv AS (
  SELECT *,
    CASE WHEN gap_sd > 0 THEN (overnight_delta_pct - gap_mean) / gap_sd END AS z_score,
    volume / NULLIF(avg_volume_20, 0) AS volume_ratio,
    CASE WHEN l14 = 0 AND g14 > 0 THEN 100.0
         WHEN l14 > 0 THEN 100.0 - 100.0 / (1.0 + g14 / l14) END AS rsi,
    atr / close * 100 AS atr_pct,
    ("52_week_high" - close) / NULLIF("52_week_high", 0) * 100 AS "52_week_high_proximity",
    (close - "52_week_low") / NULLIF("52_week_low", 0) * 100 AS "52_week_low_proximity",
    (close - open) / open * 100 AS intraday_return,
    close - open AS intraday_delta,
    CASE WHEN close - low = 0 AND close - open = 0 THEN 0.5
         WHEN close - open = 0 THEN CASE WHEN close - low > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END
         ELSE (close - low) / (close - open) END AS close_position,
    CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
    CAST(month(date) AS INTEGER) AS month_of_year,
    CAST(day(date) AS INTEGER) AS day_of_month,
    CASE WHEN rn > 252 AND r_n >= 2 AND r_var > 0 THEN r_mean - r_var / 2 END AS drift,
    CASE WHEN rn > 252 AND r_n >= 2 AND r_var > 0 THEN sqrt(r_var) END AS volatility
  FROM fw
),
features AS (
  SELECT ticker, date, open, high, low, close, volume,
    overnight_delta, overnight_delta_pct, z_score,
    coalesce(abs(round(z_score, 9)) > 2, false) AS abnormal,
    avg_volume_20, volume_ratio, coalesce(round(volume_ratio, 9) > 2, false) AS volume_spike,
    rsi, coalesce(round(rsi, 9) < 30, false) AS rsi_oversold, coalesce(round(rsi, 9) > 70, false) AS rsi_overbought,
    atr, atr_pct,
    "52_week_high", "52_week_low", "52_week_high_proximity", "52_week_low_proximity",
    coalesce(round("52_week_high_proximity", 9) < 5, false) AS "52_week_high_threshold",
    coalesce(round("52_week_low_proximity", 9) < 5, false) AS "52_week_low_threshold",
    intraday_return,
    coalesce(round(intraday_return, 9) > 2, false) AS intraday_return_strong_positive,
    coalesce(round(intraday_return, 9) < 2, false) AS intraday_return_strong_negative,
    intraday_delta, close_position,
    day_of_week, day_of_week = 0 AS is_monday, day_of_week = 1 AS is_tuesday, day_of_week = 2 AS is_wednesday,
    day_of_week = 3 AS is_thursday, day_of_week = 4 AS is_friday,
    month_of_year, month_of_year = 1 AS is_jan, month_of_year = 2 AS is_feb, month_of_year = 3 AS is_mar,
    month_of_year = 4 AS is_apr, month_of_year = 5 AS is_may, month_of_year = 6 AS is_jun,
    month_of_year = 7 AS is_jul, month_of_year = 8 AS is_aug, month_of_year = 9 AS is_sep,
    month_of_year = 10 AS is_oct, month_of_year = 11 AS is_nov, month_of_year = 12 AS is_dec,
    day_of_month, day_of_month <= 5 AS first_5d_month, day_of_month >= 25 AS final_5d_month,
    log_return, drift, volatility, prev
  FROM fv
)"""

RISK_CTES = r"""
sim AS (
  SELECT ticker, date, prev,
         CASE WHEN volatility > 0 THEN
           list_transform(DRAWS, lambda z: prev * exp(drift * (1.0 / 252) + volatility * sqrt(1.0 / 252) * z))
         END AS outcomes
  FROM features
),
risk AS (
  SELECT ticker, date,
    list_aggregate(outcomes, 'quantile_cont', 0.01) AS mc_1d_q1,
    list_aggregate(outcomes, 'quantile_cont', 0.05) AS mc_1d_q5,
    list_aggregate(outcomes, 'quantile_cont', 0.10) AS mc_1d_q10,
    list_aggregate(outcomes, 'quantile_cont', 0.50) AS mc_1d_q50,
    list_aggregate(outcomes, 'quantile_cont', 0.95) AS mc_1d_q95,
    (list_avg(outcomes) - prev) / prev * 100 AS mc_1d_return_pct,
    CAST(len(list_filter(outcomes, lambda x: x > prev)) AS DOUBLE) / 1000 AS mc_1d_prob_breakeven,
    list_avg(outcomes) AS mc_1d_expected_value
  FROM sim
),
feature_table AS (
  SELECT f.* EXCLUDE (log_return, drift, volatility, prev),
         r.mc_1d_q1, r.mc_1d_q5, r.mc_1d_q10, r.mc_1d_q50, r.mc_1d_q95,
         r.mc_1d_return_pct, r.mc_1d_prob_breakeven, r.mc_1d_expected_value
  FROM features f JOIN risk r ON f.ticker = r.ticker AND f.date = r.date
)""".replace("DRAWS", DRAWS_LIST)


def with_ctes(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


BARS_SQL = with_ctes(BARS_CTES)
FEATURES_SQL = with_ctes(BARS_CTES, FEATURE_CTES)
FEATURE_TABLE_SQL = with_ctes(BARS_CTES, FEATURE_CTES, RISK_CTES)
