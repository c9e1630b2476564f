"""Exact DBSCAN against a brute-force neighbour search on small data."""

import numpy as np
import pandas as pd
import pytest

from marketframe.operators import density
from marketframe.queries import regimes as regime_queries


def brute_force(x: np.ndarray, eps: float, min_pts: int):
    """Core flags and the core partition (as a set of frozensets of row indices)."""
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    near = d2 <= eps * eps
    core = near.sum(axis=1) >= min_pts
    seen, groups = set(), []
    for start in np.nonzero(core)[0]:
        if start in seen:
            continue
        stack, group = [start], set()
        seen.add(start)
        while stack:
            i = stack.pop()
            group.add(i)
            for j in np.nonzero(near[i] & core)[0]:
                if j not in seen:
                    seen.add(j)
                    stack.append(j)
        groups.append(frozenset(group))
    return near, core, set(groups)


def check(x: np.ndarray, got: pd.DataFrame, eps: float, min_pts: int):
    near, core, groups = brute_force(x, eps, min_pts)
    got = got.sort_values("i").reset_index(drop=True)
    assert got["i"].tolist() == list(range(len(x)))
    assert got["is_core"].tolist() == core.tolist()
    cluster = got["cluster"].to_numpy()
    found = {}
    for i in np.nonzero(core)[0]:
        found.setdefault(cluster[i], set()).add(i)
    assert {frozenset(g) for g in found.values()} == groups
    assert (cluster[core] >= 0).all()
    for i in np.nonzero(~core)[0]:
        neighbours = np.nonzero(near[i] & core)[0]
        if len(neighbours):
            assert cluster[i] in set(cluster[neighbours])
        else:
            assert cluster[i] == density.NOISE


def run(spark, x: np.ndarray, eps: float, min_pts: int, chunk: int) -> pd.DataFrame:
    cols = [f"x{j}" for j in range(x.shape[1])]
    pdf = pd.DataFrame(x, columns=cols)
    pdf.insert(0, "i", np.arange(len(x)))
    df = spark.createDataFrame(pdf)
    return density.dbscan(spark, df, cols, ["i"], eps=eps, min_pts=min_pts, chunk=chunk).toPandas()


def made_up_points(rng) -> np.ndarray:
    # Made-up points: two blobs, a chain of points 0.45 apart, scattered noise, one value
    # repeated six times (core by its copies alone) and one repeated three times.
    blob_a = rng.normal(0.0, 0.3, size=(60, 3))
    blob_b = rng.normal(3.0, 0.2, size=(40, 3))
    chain = np.array([[6.0 + 0.45 * k, -2.0, 1.0] for k in range(12)])
    noise = rng.uniform(-8, 8, size=(25, 3))
    heavy = np.repeat([[-5.0, 5.0, -5.0]], 6, axis=0)
    light = np.repeat([[5.0, 5.0, 5.0]], 3, axis=0)
    edge = np.array([[0.5, 0.0, 0.0], [-0.5, 0.0, 0.0], [1.0, 1.0, 1.0]])
    return np.vstack([blob_a, blob_b, chain, noise, heavy, light, edge])


@pytest.mark.parametrize("chunk", [1024, 5])
def test_matches_brute_force_in_three_dimensions(spark, chunk):
    x = made_up_points(np.random.default_rng(7))
    check(x, run(spark, x, 0.5, 5, chunk), 0.5, 5)


def test_matches_brute_force_in_eight_dimensions(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(0, 0.25, size=(150, 8)), rng.normal(0, 2.0, size=(80, 8)),
                   np.repeat(rng.normal(0, 1, size=(1, 8)), 4, axis=0)])
    check(x, run(spark, x, 0.5, 5, 16), 0.5, 5)


def test_chain_needs_many_component_rounds(spark):
    # Made-up points on a line, each linked only to its neighbours, in shuffled id order.
    rng = np.random.default_rng(3)
    x = np.c_[np.arange(300) * 0.2, np.zeros(300)][rng.permutation(300)]
    got = run(spark, x, 0.5, 3, 64)
    check(x, got, 0.5, 3)
    assert got["cluster"].nunique() == 1


def test_local_forest_roots_are_component_minimums():
    a = np.array([5, 4, 3, 1, 7])
    b = np.array([4, 3, 2, 0, 8])
    root = density.local_forest(9, a, b)
    assert root.tolist() == [0, 0, 2, 2, 2, 2, 6, 7, 7]


def test_dbscan_regimes_on_landed_tables(spark, sf0001):
    z = regime_queries.standardize_features(spark, sf0001).toPandas()
    got = regime_queries.dbscan_regimes(spark, sf0001).toPandas()
    assert got.dtypes["cluster"] == "int32"
    feats = regime_queries.regime_rows(spark, sf0001).count()
    assert len(got) == feats
    assert got[["ticker", "date"]].drop_duplicates().shape[0] == feats
    merged = z.merge(got, on=["ticker", "date"], how="left")
    x = merged[regime_queries.Z_COLUMNS].to_numpy()
    merged["i"] = np.arange(len(merged))
    check(x, merged[["i", "cluster", "is_core"]], 0.5, 5)
    rest = got.merge(z[["ticker", "date"]], on=["ticker", "date"], how="left", indicator=True)
    rest = rest[rest["_merge"] == "left_only"]
    assert (rest["cluster"] == -1).all() and (~rest["is_core"]).all()
    ids = sorted(got.loc[got["cluster"] >= 0, "cluster"].unique())
    assert ids == list(range(len(ids)))


def test_components_refuse_to_stop_early(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    with pytest.raises(RuntimeError):
        density.connected_components(edges, max_rounds=0)


def test_a_border_row_joins_the_cluster_of_the_first_core(spark):
    # Made-up line: two clusters of five, one row between them in reach of both.
    xs = [10.0, 10.1, 10.2, 10.3, 10.4, 9.55, 8.7, 8.8, 8.9, 9.0, 9.1, 50.0]
    rows = [("T", i, x) for i, x in enumerate(xs)]
    points = spark.createDataFrame(rows, "ticker string, date int, x double")
    found = density.dbscan(spark, points, ["x"], ["ticker", "date"], eps=0.46, min_pts=5)
    assert found.filter("date = 5 AND NOT is_core").count() == 1
    sizes = density.cluster_sizes(found).orderBy("first_date").collect()
    assert [tuple(r)[1:] for r in sizes] == expected_sizes(xs, 0.46, 5)


def expected_sizes(xs, eps, min_pts):
    near = [[j for j, y in enumerate(xs) if abs(x - y) <= eps] for x in xs]
    core = [len(n) >= min_pts for n in near]
    label = {}
    for i in (i for i, c in enumerate(core) if c):
        open_rows = [i] if i not in label else []
        while open_rows:
            k = open_rows.pop()
            if k not in label:
                label[k] = i
                open_rows += [j for j in near[k] if core[j]]
    border = [min(label[j] for j in near[i] if core[j]) for i in range(len(xs)) if not core[i] and any(core[j] for j in near[i])]
    return [(c, list(label.values()).count(c), border.count(c)) for c in sorted(set(label.values()))]
