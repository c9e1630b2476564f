"""Direction trees fitted for many models in one job, and the node table they share.

A *model key* (``ticker``) names one independent tree.  Its rows are bounded by a trading calendar,
so Spark brings them together once, by key, and every tree grows where its rows are:

1. the rows are put in the order of each input once,
2. for each node, running sums of class weights in that order give the left side of every
   candidate split, whose threshold is the midpoint to the next distinct value,
3. splits that leave fewer than ``min_leaf`` rows on a side are discarded, and the best weighted
   Gini gain wins (ties: lower feature index, then lower threshold).

Only node tables leave the tasks.  Nodes are numbered as a heap: the root is 1 and node ``n`` has
children ``2n`` (value <= threshold) and ``2n + 1``.

The node table (see :data:`marketframe.schema.NODE_SCHEMA`) holds every node with its split,
row count, class weights and gain; leaves have NULL split and child columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MAX_DEPTH = 5
MIN_LEAF = 10
MIN_SPLIT = 20


def _gini(up: Column, down: Column) -> Column:
    total = up + down
    return F.when(total > 0, F.lit(1.0) - (up / total) * (up / total) - (down / total) * (down / total)).otherwise(0.0)


NODE_FIELDS = ("node_id long, depth int, feature string, threshold double, left_id long, right_id long, n_rows long, "
               "weight_down double, weight_up double, gain double")
LEAF_FIELDS = "rows_right long, tested long, tested_right long"


def _impurity(up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Gini impurity times total weight."""
    total = up + down
    some = np.maximum(total, np.finfo(float).tiny)
    up, down = up / some, down / some
    return total * (1.0 - up * up - down * down)


def _best_split(x: np.ndarray, up: np.ndarray, down: np.ndarray, order: np.ndarray, min_leaf: int) -> tuple[int, float, float] | None:
    """Input, threshold and gain of the best split of the rows in ``order``, which sorts them by each input."""
    value = np.take_along_axis(x, order, axis=1)
    here, after = value[:, min_leaf - 1:-min_leaf], value[:, min_leaf:value.shape[1] - min_leaf + 1]
    lu, ld = (np.cumsum(w[order], axis=1) for w in (up, down))
    all_up, all_down = lu[0, -1], ld[0, -1]
    lu, ld = (w[:, min_leaf - 1:-min_leaf] for w in (lu, ld))
    gain = _impurity(all_up, all_down) - _impurity(lu, ld) - _impurity(all_up - lu, all_down - ld)
    gain = np.where((here != after) & ~np.isnan(here), gain, -np.inf)
    f, at = np.unravel_index(gain.argmax(), gain.shape)
    if gain[f, at] == -np.inf:
        return None
    middle = (here[f, at] + after[f, at]) / 2.0
    return int(f), float(middle if middle < after[f, at] else here[f, at]), float(gain[f, at])


def grow(features: np.ndarray, label: np.ndarray, weight: np.ndarray, names, max_depth: int = MAX_DEPTH,
         min_leaf: int = MIN_LEAF, min_split: int = MIN_SPLIT) -> list[tuple]:
    """The nodes of one tree over rows of ``features``, in the order of :data:`NODE_FIELDS`."""
    x = np.ascontiguousarray(features.T)
    up, down = np.where(label == 1, weight, 0.0), np.where(label == 0, weight, 0.0)
    nodes, waiting = [], [(1, 0, np.argsort(x, axis=1, kind="stable"))]
    while waiting:
        node, depth, order = waiting.pop()
        rows = order[0]
        w_up, w_down = float(np.cumsum(up[rows])[-1]), float(np.cumsum(down[rows])[-1])
        split = None
        if depth < max_depth and len(rows) >= max(min_split, 2 * min_leaf) and w_up > 0 and w_down > 0:
            split = _best_split(x, up, down, order, min_leaf)
        if split is None:
            nodes.append((node, depth, None, None, None, None, len(rows), w_down, w_up, None))
            continue
        f, threshold, gain = split
        nodes.append((node, depth, names[f], threshold, 2 * node, 2 * node + 1, len(rows), w_down, w_up, gain))
        left = (x[f] <= threshold)[order]
        waiting += [(2 * node + 1, depth + 1, order[~left].reshape(len(x), -1)), (2 * node, depth + 1, order[left].reshape(len(x), -1))]
    return nodes


def leaves(nodes: list[tuple], names, features: np.ndarray) -> Iterator[tuple[tuple, int, np.ndarray]]:
    """Each leaf with the class that it predicts (a tie predicts 0) and the rows of ``features`` that reach it."""
    by_id, place = {n[0]: n for n in nodes}, {name: i for i, name in enumerate(names)}
    waiting = [(1, np.arange(len(features)))]
    while waiting:
        node, rows = waiting.pop()
        _, _, feature, threshold, left_id, right_id, _, down, up, _ = by_id[node]
        if feature is None:
            yield by_id[node], int(up / (up + down) > 0.5), rows
        else:
            left = features[rows, place[feature]] <= threshold
            waiting += [(left_id, rows[left]), (right_id, rows[~left])]


def by_model(rows: DataFrame, keys, schema: str, columns, work: Callable[..., Iterator[dict]]) -> DataFrame:
    """Apply ``work`` to the columns of each key's rows, the first as a matrix; it yields dictionaries of ``schema``'s fields."""
    keys, columns = list(keys), list(columns)
    fields = [rows.schema[k] for k in keys] + T.StructType.fromDDL(schema).fields

    def run(key: tuple, table: pa.Table) -> pa.Table:
        first = table.column(columns[0]).combine_chunks()
        matrix = first.flatten().to_numpy(zero_copy_only=False).reshape(len(first), -1)
        found = list(work(matrix, *[table.column(c).to_numpy() for c in columns[1:]]))
        given = {k: v.as_py() for k, v in zip(keys, key)}
        return pa.Table.from_pylist([given | f for f in found], schema=arrow)

    arrow = to_arrow_schema(T.StructType(fields))
    return rows.select(*keys, *columns).groupBy(*keys).applyInArrow(run, T.StructType(fields))


def fit_nodes(rows: DataFrame, inputs, keys=("ticker",), label: str = "target", weight: str = "weight",
              features: str = "features", test: Column | None = None, **settings) -> DataFrame:
    """The node table of one weighted Gini tree per model key, with the success of each leaf.

    Rows where ``test`` holds take no part in the fit.  ``rows_right`` tells how many of a leaf's
    training rows have the class that it predicts, ``tested`` and ``tested_right`` count test rows.
    """
    names = list(inputs)
    schema = f"{NODE_FIELDS}, {LEAF_FIELDS}"
    fields = [f.name for f in T.StructType.fromDDL(schema).fields]

    def fit(x: np.ndarray, y: np.ndarray, w: np.ndarray, held: np.ndarray) -> Iterator[dict]:
        nodes = grow(x[~held], y[~held], w[~held], names, **settings)
        reached = {leaf[0]: (int(np.count_nonzero(y[rows[~held[rows]]] == guess)), int(np.count_nonzero(held[rows])),
                             int(np.count_nonzero(y[rows[held[rows]]] == guess))) for leaf, guess, rows in leaves(nodes, names, x)}
        for node in nodes:
            yield dict(zip(fields, (*node, *reached.get(node[0], (None,) * 3))))

    typed = rows.select(*keys, features, F.col(label).cast("int").alias(label), F.col(weight).cast("double").alias(weight),
                        (F.lit(False) if test is None else test).alias("__test"))
    return by_model(typed, keys, schema, [features, label, weight, "__test"], fit)


def fit_trees(rows: DataFrame, inputs, keys=("ticker",), label: str = "target", weight: str = "weight",
              features: str = "features", max_depth: int = MAX_DEPTH, min_leaf: int = MIN_LEAF,
              min_split: int = MIN_SPLIT, carry=("date",)) -> tuple[DataFrame, DataFrame]:
    """Fit one weighted Gini tree per model key.

    ``rows`` holds the keys, a ``features`` array in the order of ``inputs``, the 0/1 ``label``
    and a ``weight``.  Returns the node table and the training rows (keys, ``carry`` columns,
    label) with their ``leaf`` node.
    """
    keys = list(keys)
    nodes = fit_nodes(rows, inputs, keys, label, weight, features, max_depth=max_depth, min_leaf=min_leaf,
                      min_split=min_split).checkpoint()
    fitted = route(rows, tree_maps(nodes, inputs, keys), keys, features, max_depth)
    carry = [c for c in carry if c in rows.columns]
    return nodes, fitted.select(*keys, *carry, F.col(label).cast("int").alias(label), "leaf")


def tree_maps(nodes: DataFrame, inputs, keys=("ticker",)) -> DataFrame:
    """One row per model key with a map from node id to its split or leaf value."""
    keys = list(keys)
    names = F.array(*[F.lit(n) for n in inputs])
    total = F.col("weight_up") + F.col("weight_down")
    info = F.struct(
        (F.array_position(names, F.col("feature")).cast("int")).alias("f"),
        F.col("threshold").alias("threshold"),
        F.when(total > 0, F.col("weight_up") / total).alias("p_up"),
        F.col("feature").isNull().alias("is_leaf"),
    )
    return nodes.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("node_id", info))).alias("tree"))


def route(rows: DataFrame, maps: DataFrame, keys=("ticker",), features: str = "features",
          max_depth: int = MAX_DEPTH) -> DataFrame:
    """Add ``leaf`` and the leaf's ``probability_up`` by walking each row down its key's tree.

    One join brings each row its tree (a small map per key); the walk is ``max_depth`` column
    expressions, one projection each.  Rows whose key has no tree are dropped.
    """
    keys = list(keys)
    out = rows.join(maps, keys).withColumn("leaf", F.lit(1).cast("long"))
    for _ in range(max_depth):
        node = F.element_at(F.col("tree"), F.col("leaf"))
        go_left = F.element_at(F.col(features), node["f"]) <= node["threshold"]
        out = out.withColumn("leaf", F.when(node["is_leaf"], F.col("leaf"))
                             .when(go_left, F.col("leaf") * 2).otherwise(F.col("leaf") * 2 + 1))
    out = out.withColumn("probability_up", F.element_at(F.col("tree"), F.col("leaf"))["p_up"])
    return out.drop("tree")


def predict_class(p: str | Column = "probability_up") -> Column:
    """Class 1 when the leaf's weighted up share exceeds 0.5; a tie predicts 0."""
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p > 0.5, F.lit(1)).otherwise(F.lit(0))


def score(rows: DataFrame, nodes: DataFrame, inputs, keys=("ticker",), features: str = "features") -> DataFrame:
    """Class and up-probability for every row from its key's stored tree."""
    depth = nodes.agg(F.max("depth")).first()[0] or 0
    out = route(rows, tree_maps(nodes, inputs, keys), keys, features, max_depth=depth)
    return out.withColumn("prediction", predict_class("probability_up"))


def node_statistics(structure: DataFrame, rows: DataFrame, inputs, keys=("ticker",), label: str = "target",
                    weight: str | None = None, features: str = "features") -> DataFrame:
    """Re-measure a tree's node table on ``rows``: row counts, class weights and split gains.

    ``structure`` is a node table whose splits are used as given.  Each row is routed to its
    leaf, then counted at the leaf and at every ancestor (the ancestors of heap node ``n`` are
    ``n >> k``).  The gain of a split is ``W * G(node) - Wl * G(left) - Wr * G(right)`` with
    Gini impurity ``G`` of the label, weighted by ``weight`` or by row counts.
    """
    keys = list(keys)
    depth = structure.agg(F.max("depth")).first()[0] or 0
    routed = route(rows, tree_maps(structure, inputs, keys), keys, features, max_depth=depth)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    leaf_depth = (F.floor(F.log2(F.col("leaf").cast("double")))).cast("int")
    per_leaf = routed.groupBy(*keys, "leaf").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(label) == 1, w).otherwise(0.0)).alias("w_up"),
        F.sum(F.when(F.col(label) == 1, F.lit(0.0)).otherwise(w)).alias("w_down"))
    per_node = (per_leaf.select(*keys, "n", "w_up", "w_down", "leaf",
                                F.explode(F.sequence(F.lit(0), leaf_depth)).alias("k"))
                .withColumn("node_id", F.expr("shiftright(leaf, k)"))
                .groupBy(*keys, "node_id").agg(F.sum("n").alias("n"), F.sum("w_up").alias("w_up"),
                                               F.sum("w_down").alias("w_down")))
    base = structure.select(*keys, "node_id", "depth", "feature", "threshold", "left_id", "right_id")
    out = base.join(per_node, [*keys, "node_id"], "left").fillna(0, subset=["n", "w_up", "w_down"])
    imp = F.col("n_w") * _gini(F.col("w_up"), F.col("w_down"))
    out = out.withColumn("n_w", F.col("w_up") + F.col("w_down")).withColumn("imp", imp)
    child = out.select(*keys, F.col("node_id").alias("child_id"), F.col("imp").alias("child_imp"))
    left = child.withColumnRenamed("child_id", "left_id").withColumnRenamed("child_imp", "left_imp")
    right = child.withColumnRenamed("child_id", "right_id").withColumnRenamed("child_imp", "right_imp")
    out = out.join(left, [*keys, "left_id"], "left").join(right, [*keys, "right_id"], "left")
    gain = F.when(F.col("feature").isNotNull(),
                  F.col("imp") - F.coalesce(F.col("left_imp"), F.lit(0.0)) - F.coalesce(F.col("right_imp"), F.lit(0.0)))
    return out.select(*keys, "node_id", "depth", "feature", "threshold", "left_id", "right_id",
                      F.col("n").cast("long").alias("n_rows"), F.col("w_down").alias("weight_down"),
                      F.col("w_up").alias("weight_up"), gain.alias("gain"))


def tree_shape(nodes: DataFrame, keys=("ticker",)) -> DataFrame:
    """Depth (deepest leaf) and number of leaves of each tree."""
    leaves = nodes.filter(F.col("feature").isNull())
    return leaves.groupBy(*keys).agg(F.max("depth").cast("int").alias("depth"),
                                     F.count(F.lit(1)).cast("int").alias("n_leaves"))


def tree_importance(nodes: DataFrame, inputs, keys=("ticker",), top_n: int = 20, low: float = 0.01,
                    top_k: int = 5) -> DataFrame:
    """Every input's share of its tree's total split gain, ranked, with the top-k total.

    One row per key and input (inputs the tree never splits on get 0).  Rank follows
    importance descending, ties by input order; ``top_n`` marks rank <= ``top_n``,
    ``below_001`` an importance under ``low``, and ``top5_sum`` is the sum of the ``top_k``
    largest importances.
    """
    keys = list(keys)
    gains = (nodes.filter(F.col("feature").isNotNull())
             .groupBy(*keys, "feature").agg(F.sum("gain").alias("g"))
             .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("feature", "g"))).alias("gains"),
                                 F.sum("g").alias("total")))
    names = F.array(*[F.lit(n) for n in inputs])
    long = gains.select(*keys, "gains", "total", F.posexplode(names).alias("pos", "feature"))
    imp = F.coalesce(F.try_divide(F.coalesce(F.try_element_at(F.col("gains"), F.col("feature")), F.lit(0.0)),
                                  F.col("total")), F.lit(0.0))
    long = long.withColumn("importance", imp)
    w = Window.partitionBy(*keys).orderBy(F.col("importance").desc(), F.col("pos"))
    long = long.withColumn("rank", F.row_number().over(w).cast("int"))
    top = F.sum(F.when(F.col("rank") <= top_k, F.col("importance")).otherwise(0.0)).over(Window.partitionBy(*keys))
    return long.select(*keys, "feature", "importance", "rank",
                       (F.col("rank") <= top_n).alias("top_n"), (F.col("importance") < low).alias("below_001"),
                       top.alias("top5_sum"))


def decision_rules(nodes: DataFrame, keys=("ticker",), decimals: int = 3) -> DataFrame:
    """One readable rule per leaf: path conditions, direction, confidence, support and rank.

    Conditions run root first as ``feature <= t`` or ``feature > t`` with ``t`` to ``decimals``
    places.  Direction is UP when the leaf's up share exceeds 0.5, confidence is the larger class
    share and support the leaf's row count.  ``leaf`` numbers leaves left to right from 0; rank
    1 is the largest support, ties by leaf order.
    """
    keys = list(keys)
    leaves = nodes.filter(F.col("feature").isNull())
    total = F.col("weight_up") + F.col("weight_down")
    q = F.when(total > 0, F.col("weight_up") / total)
    leaves = leaves.select(*keys, F.col("node_id").alias("leaf_id"), "depth", q.alias("q"), "n_rows")
    steps = leaves.select(*keys, "leaf_id", "depth",
                          F.explode(F.sequence(F.lit(0), F.col("depth") - 1)).alias("j"))
    steps = steps.filter(F.col("depth") > 0).withColumns({
        "node_id": F.expr("shiftright(leaf_id, depth - j)"),
        "child": F.expr("shiftright(leaf_id, depth - j - 1)"),
    })
    splits = nodes.filter(F.col("feature").isNotNull()).select(*keys, "node_id", "feature", "threshold")
    fmt = f"%.{decimals}f"
    cond = F.when(F.col("child") == F.col("node_id") * 2,
                  F.format_string(f"%s <= {fmt}", F.col("feature"), F.col("threshold"))) \
        .otherwise(F.format_string(f"%s > {fmt}", F.col("feature"), F.col("threshold")))
    paths = (steps.join(splits, [*keys, "node_id"])
             .groupBy(*keys, "leaf_id").agg(F.sort_array(F.collect_list(F.struct("j", cond.alias("c")))).alias("p"))
             .select(*keys, "leaf_id", F.transform("p", lambda s: s["c"]).alias("conditions")))
    out = leaves.join(paths, [*keys, "leaf_id"], "left").withColumn(
        "conditions", F.coalesce(F.col("conditions"), F.array().cast("array<string>")))
    # Shifted to the depth of the tree's deepest leaf, node ids rise from left to right.
    out = out.withColumn("deepest", F.max("depth").over(Window.partitionBy(*keys)))
    order_key = F.expr("shiftleft(cast(leaf_id as bigint), cast(deepest - depth as int))")
    by_order = Window.partitionBy(*keys).orderBy(order_key)
    out = out.withColumn("leaf", (F.row_number().over(by_order) - 1).cast("int"))
    by_support = Window.partitionBy(*keys).orderBy(F.col("n_rows").desc(), F.col("leaf"))
    return out.select(
        *keys, "leaf", "conditions",
        F.when(F.col("q") > 0.5, F.lit("UP")).otherwise(F.lit("DOWN")).alias("direction"),
        F.greatest(F.col("q"), F.lit(1.0) - F.col("q")).alias("confidence"),
        F.col("n_rows").alias("support"),
        F.row_number().over(by_support).cast("int").alias("rank"))
