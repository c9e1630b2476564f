"""Market-wide files: quoted free text, numbers with commas, faulty lines and missing columns."""

import datetime as dt

import pytest

from marketframe.sources.market_files import market_bars, read_market_files


def test_free_text_changes_no_other_column(spark, tmp_path):
    # Made-up files in two layouts; the remark holds commas, quotes, line breaks and a column name.
    remark = ' ticker, "x"\n\ndate,1 é\\'
    quoted = remark.replace('"', '""')
    (tmp_path / "a.csv").write_text(
        '"ticker","remark","volume","open","close","high","low","date"\n'
        f'"AA","{quoted}","1,234,567","10","11","12","9","2024-01-02"\n'
        '"BB","","","10","11","12","9.5","2024-01-02"\n'
        '"CC","","12,34","10","11","12","9","2024-01-02"\n'
        '"DD","","5","ten","11","12","9","2024-01-02"\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("date,low,high,close,open,volume,ticker\n2024-01-03,9,12,11,10,7.5,AA\n"
                                    "2024-01-03,9,12,11,10,7.5,AA\n")
    lines = read_market_files(spark, str(tmp_path))
    assert {r["ticker"]: r["reason"] for r in lines.filter("reason IS NOT NULL").collect()} == {"CC": "volume", "DD": "open"}
    got = sorted(map(tuple, market_bars(lines).collect()))
    assert got == [("AA", dt.date(2024, 1, 2), 10.0, 12.0, 9.0, 11.0, 1234567.0, remark),
                   ("AA", dt.date(2024, 1, 3), 10.0, 12.0, 9.0, 11.0, 7.5, None),
                   ("BB", dt.date(2024, 1, 2), 10.0, 12.0, 9.5, 11.0, None, "")]


def test_missing_columns_are_all_named(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ticker,date,open,high\nAA,2024-01-02,1,1\n")
    with pytest.raises(ValueError, match="a.csv lacks the columns low, close, volume"):
        read_market_files(spark, str(tmp_path))
