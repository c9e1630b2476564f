"""Market-wide queries against reference SQL, reruns of the ingest, and CSV files of mixed layout."""

import pytest

from marketframe.plans.ingest import StoreLayout, ingest_bars, read_quarantine
from marketframe.queries import market as q
from marketframe.queries import streams
from marketframe.session import work_dir
from marketframe.sources.bars import bars_from_landed, read_bars_csv
from tests.oracle import assert_matches

CASES = [
    ("bars_quarantine", q.bars_quarantine, q.BARS_QUARANTINE_SQL, ["file_name", "line_no"]),
    ("split_adjusted_bars", q.split_adjusted_bars, q.SPLIT_ADJUSTED_BARS_SQL, ["ticker", "date"]),
    ("backfill_ranges", q.backfill_ranges, q.BACKFILL_RANGES_SQL, ["ticker", "missing_from"]),
    ("stream_rejects", streams.stream_rejects, streams.STREAM_REJECTS_SQL, ["resp_id"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, query, sql, key):
    assert_matches(query(spark, sf001), sql, sf001, key=key)


@pytest.mark.parametrize("name,query,sql,key", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_odd_tables(spark, odd_dir, name, query, sql, key):
    assert_matches(query(spark, odd_dir), sql, odd_dir, key=key)


def _landed(spark, closes):
    # Made-up landed lines: one file and day per ticker.
    rows = [(f"landing/{t}_2024-01-02_2024-01-02.csv", 1, "2024-01-02", 10.0, 12.0, 9.0, c, 5.0) for t, c in closes.items()]
    return spark.createDataFrame(rows, "file_name string, line_no int, date string, open double, high double, "
                                       "low double, close double, volume double")


def test_a_rerun_leaves_nothing_stale(spark):
    layout = StoreLayout(work_dir(spark, "rerun"))
    ingest_bars(spark, _landed(spark, {"AA": 11.0, "BB": -1.0, "CC": 10.0, "DD": -1.0}), None, layout)
    bars = ingest_bars(spark, _landed(spark, {"AA": -1.0, "BB": 11.5}), None, layout)
    assert {(r["ticker"], r["close"]) for r in bars.collect()} == {("BB", 11.5), ("CC", 10.0)}
    assert {r["ticker"] for r in read_quarantine(spark, layout).collect()} == {"AA", "DD"}


def test_csv_files_bind_columns_by_their_own_header(spark, tmp_path):
    # Made-up bars in two layouts; the second also holds a bad line.
    (tmp_path / "AA_2024-01-02_2024-01-03.csv").write_text("date,open,high,low,close,volume\n2024-01-02,10,12,9,11,\n")
    (tmp_path / "B_X_2024-01-02_2024-01-03.csv").write_text("v,c,l,h,o,day\n7,21,19,22,20,2024-01-02\n7,21,19,1,20,2024-01-03\n")
    names = {"day": "date", "o": "open", "h": "high", "l": "low", "c": "close", "v": "volume"}
    got = bars_from_landed(read_bars_csv(spark, str(tmp_path), names)).drop("date").collect()
    assert sorted(map(tuple, got)) == [("AA", 10.0, 12.0, 9.0, 11.0, None), ("B_X", 20.0, 22.0, 19.0, 21.0, 7.0)]
    (tmp_path / "CC_2024-01-02_2024-01-03.csv").write_text("date,open,high,low\n2024-01-02,10,12,9\n")
    with pytest.raises(ValueError, match="CC_.*close, volume"):
        read_bars_csv(spark, str(tmp_path), names)
