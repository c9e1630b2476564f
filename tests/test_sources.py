"""Bar files as other tools write them, rolling moments, and sessions without settings."""

import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from marketframe.functions.columns import with_trailing_moments
from marketframe.sources.bars import checked_lines, read_bars_csv


def test_quoted_cells_are_read_whole(spark, tmp_path):
    # Made-up files: quoted cells, doubled quotes, a thousands mark, spaces and a further column.
    (tmp_path / "AA_2024-01-01_2024-01-31.csv").write_text(
        '\ufeff"date","open","high","low","close","volume","note"\n'
        '"2024-01-02","10.5","11","10","10.75","1000","a ""good"" day, all told"\n'
        '2024-01-03, 10.5 ,11,10,10.75,,\n'
        '2024-01-04,"1,010",1020,1000,1015,5,\n', encoding="utf-8")
    (tmp_path / "BB_2024-01-01_2024-01-31.csv").write_text('note,volume,close,low,high,open,date\n"x, y",7,3,2,4,2.5,2024-01-02\n')
    rows = checked_lines(read_bars_csv(spark, str(tmp_path))).orderBy("ticker", "line_no").collect()
    assert [(r["ticker"], r["open"], r["high"], r["low"], r["close"], r["volume"], r["reason"]) for r in rows] == [
        ("AA", 10.5, 11.0, 10.0, 10.75, 1000.0, None), ("AA", 10.5, 11.0, 10.0, 10.75, None, None),
        ("AA", None, 1020.0, 1000.0, 1015.0, 5.0, "missing"), ("BB", 2.5, 4.0, 2.0, 3.0, 7.0, None)]


def test_rolling_moments_keep_their_digits(spark):
    draw = np.random.default_rng(1)
    x = [None if i % 17 == 0 else float(v) for i, v in enumerate(draw.normal(1e-4, 1e-5, 90))]
    x[30] = -4.0  # a fifty-fold fall in price
    df = spark.createDataFrame([("AA", i, v) for i, v in enumerate(x)] + [("BB", 0, 1.0)], "ticker string, date int, x double")
    for n, lag in ((10, 0), (10, 1), (7, 3)):
        for row in with_trailing_moments(df, "x", n, "m", lag).filter(F.col("ticker") == "AA").collect():
            end = row["date"] - lag + 1
            want = np.array([v for v in x[max(0, end - n):max(0, end)] if v is not None])
            assert (row["m_n"] or 0) == len(want)
            if len(want) > 1:
                assert abs(row["m_mean"] / want.mean() - 1) < 1e-9
                assert abs(row["m_var"] / np.sum((want - want.mean()) ** 2) * (len(want) - 1) - 1) < 1e-9


def test_a_fresh_session_can_checkpoint():
    code = ("from marketframe.session import build_session; spark = build_session(master='local[1]'); "
            "print(spark.range(3).checkpoint().count())")
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.strip().endswith("3")
