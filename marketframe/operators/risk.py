"""Rolling one-day risk features from trailing drift and volatility.

The outcome distribution for a row is ``S * exp(a + b * z_j)`` over fixed standard-normal draws
``z``, with ``S`` the previous close, ``a = drift * dt`` and ``b = volatility * sqrt(dt)``.
Because the draws are shared by every row, percentiles, the mean and the break-even share are
closed-form column expressions (see :mod:`marketframe.functions.draws`); nothing is simulated
per row.

``dt`` defaults to 1/252 although drift and volatility are already daily, which narrows the bands
by about sqrt(252); ``dt=1`` gives a true one-day step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import draws
from marketframe.functions.columns import YEAR_ROWS, is_finite, with_trailing_frames, without_helpers
from marketframe.operators.features import with_previous
from marketframe.schema import RISK_COLUMNS, RISK_PERCENTILES


def log_returns(df: DataFrame) -> DataFrame:
    """``log_return = ln(close / previous close)``; NULL on row 1 or a ratio that is not positive."""
    ratio = F.try_divide(F.col("close"), F.col("__prev"))
    return without_helpers(with_previous(df).withColumn("log_return", F.when(ratio > 0, F.log(ratio))), df)


def return_moments(window: int = YEAR_ROWS) -> tuple[str, int, str]:
    """The frame of the returns inside the ``window`` closes before a row."""
    return "log_return", 1, f"__return_{window}"


def rolling_drift_volatility(df: DataFrame, window: int = YEAR_ROWS, min_rows: int = YEAR_ROWS) -> DataFrame:
    """Drift and volatility of the log returns inside the previous ``window`` closes.

    The current row is excluded: the frame holds the ``window - 1`` returns of rows
    ``t - window + 1 .. t - 1``, skipping NULL returns.  ``drift = mean - sample variance / 2``
    and ``volatility`` is the sample deviation.  Both are NULL with fewer than
    ``max(window, min_rows)`` earlier rows, fewer than 2 returns, or zero volatility.
    Needs ``log_return``.
    """
    out = with_previous(df)
    name = return_moments(window)[-1]
    if f"{name}_n" not in out.columns:
        out = with_trailing_frames(out, window - 1, moments=[return_moments(window)])
    mean, var = F.col(f"{name}_mean"), F.col(f"{name}_var")
    ok = (F.col("__row") >= max(window, min_rows)) & (F.col(f"{name}_n") >= 2) & (var > 0)
    out = out.withColumns({"drift": F.when(ok, mean - var / 2.0), "volatility": F.when(ok, F.sqrt(var))})
    return without_helpers(out, df)


def _with_outcome_terms(df: DataFrame, dt: float) -> DataFrame:
    return with_previous(df).withColumns({
        "__s": F.col("__prev"),
        "__a": F.col("drift") * F.lit(dt),
        "__b": F.col("volatility") * F.lit(math.sqrt(dt)),
    })


def risk_quantiles(df: DataFrame, percentiles=tuple(RISK_PERCENTILES), dt: float = 1 / 252,
                   iterations: int = 1000, seed: int = 42) -> DataFrame:
    """``mc_1d_q{p}``: linearly interpolated percentiles of the one-day outcomes.

    Needs ``drift`` and ``volatility``; NULL where either is NULL.
    """
    out = _with_outcome_terms(df, dt)
    s, a, b = F.col("__s"), F.col("__a"), F.col("__b")
    cols = {}
    for p in percentiles:
        q = draws.outcome_percentile(s, a, b, p / 100.0, iterations, seed)
        cols[f"mc_1d_q{p}"] = F.when(b > 0, q)
    return without_helpers(out.withColumns(cols), df)


def risk_expectation(df: DataFrame, dt: float = 1 / 252, iterations: int = 1000, seed: int = 42) -> DataFrame:
    """Mean outcome, its percent change from the previous close, and the share above that close.

    Needs ``drift`` and ``volatility``; NULL where either is NULL.
    """
    out = _with_outcome_terms(df, dt)
    s, a, b = F.col("__s"), F.col("__a"), F.col("__b")
    mean = s * F.exp(a) * draws.mean_exp(b, iterations, seed)
    out = out.withColumns({
        "mc_1d_expected_value": F.when(b > 0, mean),
        "__t": F.when(b > 0, -a / b),
    })
    out = out.withColumns({
        "mc_1d_return_pct": F.try_divide(F.col("mc_1d_expected_value") - s, s) * 100.0,
        "mc_1d_prob_breakeven": F.when(F.col("__t").isNotNull(), draws.count_above(F.col("__t"), iterations, seed) / F.lit(float(iterations))),
    })
    return without_helpers(out, df)


def risk_features(df: DataFrame, window: int = YEAR_ROWS, dt: float = 1 / 252, iterations: int = 1000,
                  seed: int = 42, keep_inputs: bool = False) -> DataFrame:
    """All eight ``mc_1d_*`` columns; the helper columns are dropped unless ``keep_inputs``."""
    out = rolling_drift_volatility(log_returns(df), window=window)
    out = risk_expectation(risk_quantiles(out, dt=dt, iterations=iterations, seed=seed),
                           dt=dt, iterations=iterations, seed=seed)
    if not keep_inputs:
        out = out.drop("log_return", "drift", "volatility")
    return out


def risk_validation(features: DataFrame) -> DataFrame:
    """Per ticker: total, valid and invalid rows, ordering and range faults, infinite cells.

    A row is valid when all eight risk columns are present.  Among valid rows, a quantile
    order fault is a row where ``q1 < q5 < q10 < q50 < q95`` fails and a range fault a
    break-even share outside [0, 1].  Infinite cells are counted over all rows.
    """
    valid = F.lit(True)
    for c in RISK_COLUMNS:
        valid = valid & F.col(c).isNotNull()
    q = [F.col(f"mc_1d_q{p}") for p in RISK_PERCENTILES]
    ordered = F.lit(True)
    for lo, hi in zip(q, q[1:]):
        ordered = ordered & (lo < hi)
    prob = F.col("mc_1d_prob_breakeven")
    inf_cells = sum(F.coalesce((F.abs(F.col(c)) == F.lit(float("inf"))).cast("long"), F.lit(0))
                    for c in RISK_COLUMNS)
    return features.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(~valid).alias("invalid_rows"),
        F.count_if(valid & ~F.coalesce(ordered, F.lit(False))).alias("quantile_order_violations"),
        F.count_if(valid & ((prob < 0) | (prob > 1))).alias("prob_out_of_range"),
        F.sum(inf_cells).cast("long").alias("infinite_cells"),
    )


def risk_summary(features: DataFrame) -> DataFrame:
    """Per ticker and risk column: minimum, maximum and mean, skipping NULLs."""
    long = features.select("ticker", *RISK_COLUMNS).unpivot(
        ["ticker"], RISK_COLUMNS, "feature", "value")
    return long.groupBy("ticker", "feature").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))


def finite_risk(features: DataFrame) -> DataFrame:
    """Risk columns with non-finite values turned into NULL."""
    return features.withColumns({c: F.when(is_finite(c), F.col(c)) for c in RISK_COLUMNS})

