"""The grouped tree builder against a direct Python construction on small made-up data."""

import json
import random

from pyspark.sql import functions as F

from marketframe.operators import trees
from marketframe.plans import training
from marketframe.schema import NODE_SCHEMA
from marketframe.session import work_dir

INPUTS = ["a", "b", "c"]


def _gini(up, down):
    t = up + down
    return 0.0 if t == 0 else 1 - (up / t) ** 2 - (down / t) ** 2


def brute_tree(rows, depth=0, node=1, max_depth=5, min_leaf=10, min_split=20, out=None):
    """Exhaustive best split per node with the same rules: midpoint thresholds, ties by feature then threshold."""
    out = {} if out is None else out
    up = sum(w for x, y, w in rows if y == 1)
    down = sum(w for x, y, w in rows if y == 0)
    best = None
    if depth < max_depth and len(rows) >= min_split and up > 0 and down > 0:
        for f in range(len(INPUTS)):
            values = sorted({x[f] for x, _, _ in rows})
            for v, nxt in zip(values, values[1:]):
                thr = (v + nxt) / 2
                if thr >= nxt:
                    thr = v
                left = [r for r in rows if r[0][f] <= thr]
                right = [r for r in rows if r[0][f] > thr]
                if len(left) < min_leaf or len(right) < min_leaf:
                    continue
                lu = sum(w for _, y, w in left if y == 1)
                ld = sum(w for _, y, w in left if y == 0)
                gain = (up + down) * _gini(up, down) - (lu + ld) * _gini(lu, ld) - (up + down - lu - ld) * _gini(up - lu, down - ld)
                key = (gain, -f, -thr)
                if best is None or key > best[0]:
                    best = (key, f, thr, left, right)
    if best is None:
        out[node] = ("leaf", len(rows), up, down)
        return out
    _, f, thr, left, right = best
    out[node] = (INPUTS[f], thr)
    brute_tree(left, depth + 1, 2 * node, max_depth, min_leaf, min_split, out)
    brute_tree(right, depth + 1, 2 * node + 1, max_depth, min_leaf, min_split, out)
    return out


def _data(seed, n, rule):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.randint(0, 20) / 2, rng.random(), float(rng.randint(0, 3))]
        y = int(rule(x) if rng.random() > 0.1 else not rule(x))
        rows.append((x, y, 1.0 if y else 1.5))
    return rows


def test_grouped_trees_equal_brute_force(spark):
    # Made-up rows: ticker AA follows a > 5, ticker BB follows b <= 0.3, with 10% flipped labels.
    data = {"AA": _data(1, 300, lambda x: x[0] > 5), "BB": _data(2, 250, lambda x: x[1] <= 0.3)}
    records = [(t, i, x, y, w) for t, rows in data.items() for i, (x, y, w) in enumerate(rows)]
    df = spark.createDataFrame(records, "ticker string, date int, features array<double>, target int, weight double")
    nodes, fitted = trees.fit_trees(df, INPUTS)
    got = {}
    for r in nodes.collect():
        if r["feature"] is None:
            got[(r["ticker"], r["node_id"])] = ("leaf", r["n_rows"], r["weight_up"], r["weight_down"])
        else:
            got[(r["ticker"], r["node_id"])] = (r["feature"], r["threshold"])
    for t, rows in data.items():
        want = brute_tree(rows)
        mine = {k[1]: v for k, v in got.items() if k[0] == t}
        assert set(mine) == set(want)
        for node, v in want.items():
            if v[0] == "leaf":
                assert mine[node][0] == "leaf" and mine[node][1] == v[1]
                assert abs(mine[node][2] - v[2]) < 1e-9 and abs(mine[node][3] - v[3]) < 1e-9
            else:
                assert mine[node][0] == v[0] and abs(mine[node][1] - v[1]) < 1e-12
    roots = {r["ticker"]: r["feature"] for r in nodes.filter("node_id = 1").collect()}
    assert roots == {"AA": "a", "BB": "b"}
    assert fitted.count() == 550


def test_route_and_rules_on_literal_tree(spark):
    nodes = spark.createDataFrame([
        ("T", 1, 0, "a", 5.0, 2, 3, 0, None, None, 1.0),
        ("T", 2, 1, None, None, None, None, 3, 0.8, 0.2, None),
        ("T", 3, 1, None, None, None, None, 1, 0.1, 0.9, None),
    ], "ticker string, node_id long, depth int, feature string, threshold double, left_id long, right_id long,"
       " n_rows long, weight_down double, weight_up double, gain double")
    rows = spark.createDataFrame([("T", 1, [4.0, 0.0, 0.0]), ("T", 2, [5.0, 0.0, 0.0]), ("T", 3, [6.0, 0.0, 0.0])],
                                 "ticker string, date int, features array<double>")
    scored = {r["date"]: (r["leaf"], r["probability_up"], r["prediction"])
              for r in trees.score(rows, nodes, INPUTS).collect()}
    assert scored == {1: (2, 0.2, 0), 2: (2, 0.2, 0), 3: (3, 0.9, 1)}
    rules = {r["leaf"]: (r["conditions"], r["direction"], r["support"], r["rank"])
             for r in trees.decision_rules(nodes).collect()}
    assert rules == {0: (["a <= 5.000"], "DOWN", 3, 1), 1: (["a > 5.000"], "UP", 1, 2)}
    imp = {r["feature"]: r["importance"] for r in trees.tree_importance(
        trees.node_statistics(nodes, rows.withColumn("target", F.when(F.col("date") == 3, 1).otherwise(0)), INPUTS),
        INPUTS).collect()}
    assert imp == {"a": 1.0, "b": 0.0, "c": 0.0}


def test_saving_some_tickers_keeps_the_models_of_others(spark):
    # Made-up reports and one-leaf trees.
    path = work_dir(spark, "models")
    for tickers, rows in ((["AA", "BB"], 10), (["AA"], 20)):
        nodes = spark.createDataFrame([(t, 1, 0, None, None, None, None, rows, 4.0, 6.0, None) for t in tickers], NODE_SCHEMA)
        report = spark.createDataFrame([(t, "trained", 0, 1, 0.6, 0.5) for t in tickers], training.REPORT_SCHEMA)
        meta = training.model_metadata(spark, report, ["rsi"], "2024-01-02 00:00:00", max_depth=rows)
        training.save_models(nodes, meta, path)
    nodes, meta = training.load_models(spark, path)
    assert {(r["ticker"], r["n_rows"]) for r in nodes.collect()} == {("AA", 20), ("BB", 10)}
    assert {(r["ticker"], json.loads(r["params"])["max_depth"]) for r in meta.collect()} == {("AA", 20), ("BB", 10)}
    # BB can no longer be trained, so its earlier model goes.
    report = spark.createDataFrame([("AA", "trained", 0, 1, 0.6, 0.5), ("BB", "skipped", None, None, None, None)], training.REPORT_SCHEMA)
    meta = training.model_metadata(spark, report, ["rsi"], "2024-01-03 00:00:00")
    training.save_models(nodes.filter("ticker = 'AA'").checkpoint(), meta, path, covered=report)
    nodes, meta = training.load_models(spark, path)
    assert [r["ticker"] for r in nodes.collect()] == [r["ticker"] for r in meta.collect()] == ["AA"]
