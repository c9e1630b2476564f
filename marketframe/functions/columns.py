"""Column-level building blocks shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so that the work stays
inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Threshold tests compare values rounded to this many decimals, so that two engines that add
# floats in a different order still agree on a flag when a ratio lands exactly on a threshold.
FLAG_DECIMALS = 9
# Trading days in a year: the longest frame of the features.
YEAR_ROWS = 252


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window(ticker: str = "ticker", date: str = "date") -> Window:
    """Rows of one ticker in date order."""
    return Window.partitionBy(ticker).orderBy(date)


def whole_series(ticker: str = "ticker") -> Window:
    """All rows of one ticker, without an order."""
    return Window.partitionBy(ticker)


def cumulative(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(w: Window, n: int) -> Window:
    """This row and the ``n - 1`` rows before it."""
    return w.rowsBetween(1 - n, Window.currentRow)


def rolling_mean(x: str | Column, w: Window, n: int) -> Column:
    """Mean of the last ``n`` rows, NULL unless all ``n`` values are present.

    Present values are counted as doubles, which need no overflow check at every step of a frame.
    """
    frame = trailing(w, n)
    x = col(x)
    present = F.sum(F.when(x.isNull(), 0.0).otherwise(1.0)).over(frame)
    return F.when(present == n, F.sum(x).over(frame) / F.lit(float(n)))


def with_missing(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add those of the columns that ``df`` lacks."""
    return df.withColumns({name: c for name, c in columns.items() if name not in df.columns})


def without_helpers(out: DataFrame, df: DataFrame) -> DataFrame:
    """``out`` without the helper columns (named ``__...``) that ``df`` did not have."""
    return out.drop(*[c for c in out.columns if c.startswith("__") and c not in df.columns])


def flag(cond: Column) -> Column:
    """A boolean that is never NULL: an unknown comparison is false."""
    return F.coalesce(cond, F.lit(False))


def rounded(x: str | Column) -> Column:
    return F.round(col(x), FLAG_DECIMALS)


def _clear_of(x: str | Column, threshold: float) -> Column:
    """Whether rounding cannot change on which side of the threshold a value lies."""
    return F.abs(col(x) - F.lit(float(threshold))) > 10.0 ** (1 - FLAG_DECIMALS)


def above(x: str | Column, threshold: float) -> Column:
    limit = F.lit(float(threshold))
    return flag(F.when(_clear_of(x, threshold), col(x) > limit).otherwise(rounded(x) > limit))


def below(x: str | Column, threshold: float) -> Column:
    limit = F.lit(float(threshold))
    return flag(F.when(_clear_of(x, threshold), col(x) < limit).otherwise(rounded(x) < limit))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL on a NULL or zero divisor."""
    return F.try_divide(col(num), col(den))


def finite_or_null(x: str | Column) -> Column:
    """NULL for NaN and for both infinities."""
    x = col(x)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def is_finite(x: str | Column) -> Column:
    x = col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def nan_to_null(x: str | Column) -> Column:
    x = col(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def zero_if_missing(x: str | Column) -> Column:
    """Cast to double and turn NULL, NaN and infinite values into 0."""
    x = col(x).cast("double")
    return F.when(is_finite(x), x).otherwise(F.lit(0.0))


def with_trailing_frames(df: DataFrame, block: int, extremes=(), moments=(), ticker: str = "ticker", date: str = "date") -> DataFrame:
    """Add extremes and moments over long trailing frames; each row costs O(1).

    Each ``(x, largest, n, out)`` of ``extremes`` adds the maximum or minimum of the last ``n`` rows, where
    ``n`` is ``block`` or one more.  Each ``(x, lag_end, prefix)`` of ``moments`` adds ``{prefix}_n``,
    ``{prefix}_mean`` and ``{prefix}_var`` (sample) of the ``block`` rows ending ``lag_end`` rows before the
    current one.  NULL values are skipped.

    Rows are cut into aligned blocks.  A frame is the end of one block and the start of the next, and
    running values from both sides of the blocks give these two parts.  Moments of the parts are merged;
    nothing is subtracted from a longer total, so one large value costs later frames no digits.  All
    frames share two sorts.
    """
    out = df.withColumn("__at", F.row_number().over(series_window(ticker, date)) - 1)
    out = out.withColumn("__blk", F.floor(F.col("__at") / F.lit(block)))

    def parts(part: str, order: Column) -> dict[str, Column]:
        run = cumulative(Window.partitionBy(ticker, "__blk").orderBy(order))
        found = {f"__{part}_x{i}": (F.max if largest else F.min)(x).over(run) for i, (x, largest, _, _) in enumerate(extremes)}
        for i, (x, _, _) in enumerate(moments):
            count = F.count(x).over(run)
            found[f"__{part}_m{i}"] = F.struct(count.alias("n"), F.coalesce(F.avg(x).over(run), F.lit(0.0)).alias("mean"),
                                               F.coalesce(F.var_pop(x).over(run) * count, F.lit(0.0)).alias("squares"))
        return found

    out = out.withColumns(parts("suf", F.col(date).desc())).withColumns(parts("pre", F.col(date).asc()))
    # The same order as by date, stated as the rows are sorted by now.
    w = Window.partitionBy(ticker).orderBy("__blk", date)
    ends = {f"__from_x{i}": F.lag(f"__suf_x{i}", n - 1).over(w) for i, (_, _, n, _) in enumerate(extremes)}
    for i, (_, lag_end, _) in enumerate(moments):
        ends |= {f"__from_m{i}": F.lag(f"__suf_m{i}", lag_end + block - 1).over(w),
                 f"__to_m{i}": F.lag(f"__pre_m{i}", lag_end).over(w) if lag_end else F.col(f"__pre_m{i}")}
    out = out.withColumns(ends)
    results = {}
    for i, (_, largest, _, name) in enumerate(extremes):
        results[name] = (F.greatest if largest else F.least)(f"__from_x{i}", f"__pre_x{i}")
    for i, (_, lag_end, prefix) in enumerate(moments):
        a, b = ({k: F.col(f"__{part}_m{i}.{k}") for k in ("n", "mean", "squares")} for part in ("from", "to"))
        # A frame that is exactly one block has no earlier part, and neither has one that starts before row 1.
        two = F.col(f"__from_m{i}").isNotNull() & ((F.col("__at") - lag_end) % block != block - 1)
        cnt = b["n"] + F.when(two, a["n"]).otherwise(F.lit(0))
        share = F.when(two & (cnt > 0), a["n"] / cnt).otherwise(F.lit(0.0))
        apart = F.when(two, a["mean"] - b["mean"]).otherwise(F.lit(0.0))
        squares = b["squares"] + F.when(two, a["squares"]).otherwise(F.lit(0.0)) + apart * apart * share * b["n"]
        results |= {f"{prefix}_n": cnt, f"{prefix}_mean": F.when(cnt > 0, b["mean"] + apart * share),
                    f"{prefix}_var": F.when(cnt >= 2, squares / (cnt - 1))}
    return out.withColumns(results).drop("__at", "__blk", *ends, *[c for c in out.columns if c.startswith(("__pre_", "__suf_"))])


def with_trailing_moments(df: DataFrame, x: str, n: int, prefix: str, lag_end: int = 0,
                          ticker: str = "ticker", date: str = "date") -> DataFrame:
    """Add ``{prefix}_n``, ``{prefix}_mean`` and ``{prefix}_var`` (sample) of ``x`` over a trailing frame.

    The frame is the ``n`` rows ending ``lag_end`` rows before the current one, NULL values skipped.
    """
    return with_trailing_frames(df, n, moments=[(x, lag_end, prefix)], ticker=ticker, date=date)
