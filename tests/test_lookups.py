"""Bar versions, gap fills, similar days and drift, against reference SQL and made-up series."""

import datetime as dt

import numpy as np
import pytest

from marketframe.operators import lookups
from marketframe.operators.drift import largest_difference
from marketframe.queries import market, model, regimes, tables
from marketframe.sources.history import bars_known_at
from tests.oracle import assert_matches

CASES = [
    ("bar_history", market.bar_history, market.BAR_HISTORY_SQL, ["ticker", "date", "version"]),
    ("gap_fills", market.gap_fills, market.GAP_FILLS_SQL, ["ticker", "date"]),
    ("feature_drift", model.feature_drift, model.FEATURE_DRIFT_SQL, ["ticker", "feature"]),
    ("similar_days", regimes.similar_days, regimes.SIMILAR_DAYS_SQL, ["ticker", "rank"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_query_matches_sql(request, spark, folder, name, query, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_matches(query(spark, data_dir), sql, data_dir, key=key)


def test_newest_versions_are_the_bars(spark, odd_dir):
    history, bars = market.bar_history(spark, odd_dir).cache(), tables.bars(spark, odd_dir).cache()
    newest = history.filter("valid_to IS NULL").select(*bars.columns)
    assert newest.exceptAll(bars).count() == bars.exceptAll(newest).count() == 0
    now = bars_known_at(history, "2100-01-01")
    assert now.exceptAll(bars).count() == bars.exceptAll(now).count() == 0


def test_first_at_or_below_equals_a_plain_search():
    random = np.random.default_rng(5)
    for n in (1, 2, 3, 7, 8, 100):
        values, levels = random.integers(0, 30, n), random.integers(-2, 30, n)
        wanted = [next((j for j in range(i, n) if values[j] <= levels[i]), n) for i in range(n)]
        assert lookups.first_at_or_below(values.astype(float), levels.astype(float)).tolist() == wanted


def test_gaps_fill_on_their_own_day_later_or_never(spark):
    # Made-up bars: a gap up filled at once, a gap down filled two bars on, a gap up still open.
    prices = [(10, 11, 9, 10), (11, 12, 10, 12), (8, 9, 7, 8), (8, 9, 8, 9), (9, 13, 9, 12), (20, 21, 19, 20)]
    rows = [("AA", dt.date(2024, 1, i + 1), *map(float, p)) for i, p in enumerate(prices)]
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double")
    got = {r["date"].day: (r["filled_on"] and r["filled_on"].day, r["bars_to_fill"]) for r in lookups.gap_fills(bars).collect()}
    assert got == {2: (2, 0), 3: (5, 2), 6: (None, None)}
    assert lookups.gap_fills(bars.limit(0)).count() == 0


def test_drift_is_one_for_ranges_apart_and_zero_for_equal_values():
    assert largest_difference(np.arange(5.0), np.arange(7.0, 9.0)) == 1
    assert largest_difference(np.ones(4), np.ones(3)) == 0
