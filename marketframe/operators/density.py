"""Density regimes: exact DBSCAN over standardised inputs, as Spark jobs.

A row is *core* when the rows within ``eps`` of it (itself included) number at least
``min_pts``; cores within ``eps`` of each other share a cluster, a non-core row within ``eps``
of a core joins one such cluster, and every other row is noise (-1).

The neighbour search never gathers the data in one place:

* Equal points are collapsed into one weighted point first, so a value repeated in a third of
  all rows is a single point of large weight rather than a quadratic group.
* Points sit in grid cells of side ``eps``.  A point is also sent, as a *halo* copy, to each
  lexicographically greater neighbouring cell whose box lies within ``eps`` of it, so every
  pair within ``eps`` meets in exactly one cell: both at home, or one at home and one as halo.
* A cell holding many rows is cut into chunks of about ``chunk`` rows by a hash, and every pair
  of chunks becomes its own group, hashed to its own task.  No group holds more than two
  chunks, whatever the density.  Groups are sorted and handed to Python many at a time, so
  the sparse cells of a high-dimensional grid cost no per-group call.
* Tasks return per-point neighbour weights (summed by point), then, once cores are known, a
  spanning forest of their core-to-core links and one core neighbour for each non-core point.
  Clusters are the connected components of the forest edges, found by alternating large-star
  and small-star rounds over DataFrames.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.stats import running_total
from marketframe.session import checkpoint_root

NOISE = -1


def _half_space_offsets(d: int) -> np.ndarray:
    """Neighbour cell offsets in {-1, 0, 1}^d whose first non-zero entry is +1."""
    offs = [o for o in itertools.product((-1, 0, 1), repeat=d) if any(o)]
    return np.array([o for o in offs if o[next(i for i, v in enumerate(o) if v)] == 1], dtype=np.int64)


def _cell_cols(d: int) -> list[str]:
    return [f"__c{i}" for i in range(d)]


FILTER_BITS = 1 << 26
BROADCAST_CELLS = 250_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x94D049BB133111EB, 0xBF58476D1CE4E5B9],
                dtype=np.uint64)


def _cell_slot(cell: np.ndarray) -> np.ndarray:
    """Bit position of each cell (rows of integer coordinates) in the occupied-cell filter."""
    with np.errstate(over="ignore"):
        h = np.zeros(len(cell), dtype=np.uint64)
        for i in range(cell.shape[1]):
            h = (h ^ cell[:, i].astype(np.int64).view(np.uint64)) * _MIX[i % len(_MIX)]
            h ^= h >> np.uint64(31)
    return (h % np.uint64(FILTER_BITS)).astype(np.int64)


def occupied_filter(spark: SparkSession, points: DataFrame, cols: list[str], eps: float):
    """A fixed-size bitmap (``FILTER_BITS`` bits, 8 MiB) with a bit set for every occupied cell.

    The bitmap is built by a grouped bitwise OR, so at most ``FILTER_BITS / 64`` words reach
    the driver, and it is broadcast whatever the data size.  An empty cell may share a bit with
    an occupied one; that only lets an unneeded halo copy through, so results stay exact.
    """
    def slots(batches):
        for pdf in batches:
            cell = np.floor(pdf[cols].to_numpy(dtype=np.float64) / eps).astype(np.int64)
            slot = _cell_slot(cell)
            bit = np.left_shift(np.uint64(1), (slot & 63).astype(np.uint64)).view(np.int64)
            yield pd.DataFrame({"word": slot >> 6, "bit": bit})

    words = (points.select(*cols).mapInPandas(slots, "word long, bit long")
             .groupBy("word").agg(F.bit_or("bit").alias("bits"))
             .toArrow())
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return spark.sparkContext.broadcast(bitmap.view(np.uint64))


def _halo_rows(points: DataFrame, cols: list[str], eps: float, extra: list[str], occupied=None) -> DataFrame:
    """Each point at home in its own cell, plus one halo copy per greater cell within ``eps``.

    ``home`` is 1 for the point's own cell and 0 for a halo copy.  With an ``occupied`` filter,
    copies go only to cells that may hold a point.
    """
    d = len(cols)
    cells = _cell_cols(d)
    offsets = _half_space_offsets(d)
    plus = (offsets == 1).astype(np.float64).T
    minus = (offsets == -1).astype(np.float64).T
    eps2 = eps * eps
    passthrough = ["rid", "w", *cols, *extra]
    fields = {f.name: f for f in points.schema.fields}
    schema = T.StructType(
        [T.StructField(c, T.LongType()) for c in cells]
        + [T.StructField("home", T.IntegerType())]
        + [fields[c] for c in passthrough]
    )

    def emit(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=np.float64)
            cell = np.floor(x / eps)
            # Squared distance from the point to the face of each neighbouring cell it crosses.
            up = ((cell + 1.0) * eps - x) ** 2
            down = (x - cell * eps) ** 2
            for start in range(0, len(pdf), 2048):
                gap = up[start:start + 2048] @ plus + down[start:start + 2048] @ minus
                rows, offs = np.nonzero(gap <= eps2)
                if occupied is not None and len(rows):
                    slot = _cell_slot(cell[start + rows].astype(np.int64) + offsets[offs])
                    bits = occupied.value[slot >> 6] >> (slot & 63).astype(np.uint64)
                    hit = (bits & np.uint64(1)).astype(bool)
                    rows, offs = rows[hit], offs[hit]
                rows = np.concatenate([np.arange(min(2048, len(pdf) - start)), rows])
                base = cell[start:start + 2048].astype(np.int64)
                dest = base[rows].copy()
                n_home = min(2048, len(pdf) - start)
                dest[n_home:] += offsets[offs]
                part = pdf.iloc[start + rows][passthrough].reset_index(drop=True)
                out = pd.DataFrame(dest, columns=cells)
                out["home"] = np.r_[np.ones(n_home, np.int32), np.zeros(len(rows) - n_home, np.int32)]
                yield pd.concat([out, part], axis=1)

    return points.select(*passthrough).mapInPandas(emit, schema)


def _blocks(halo: DataFrame, d: int, chunk: int) -> tuple[DataFrame, DataFrame]:
    """Tag rows with a chunk pair ``(lo, hi)``; each pair of chunks in a cell is one group.

    Only cells with more than ``chunk`` rows are cut, so the size table that is joined back
    holds the crowded cells alone; up to ``BROADCAST_CELLS`` of them (18 MB) it is broadcast,
    beyond that it is joined by a shuffle.  The repartition on the whole group key spreads the chunk
    pairs of one crowded cell over many tasks, and the sort makes every group contiguous.
    Returns the tagged rows and the cached crowded-cell table, to be released after use.
    """
    cells = _cell_cols(d)
    crowded = (halo.groupBy(*cells).agg(F.count(F.lit(1)).alias("__n"))
               .filter(F.col("__n") > F.lit(chunk))).persist()
    # Each crowded cell holds more than ``chunk`` rows, so there are fewer than rows / chunk of
    # them; counting them decides whether the table is small enough to send to every task.
    sizes = F.broadcast(crowded) if crowded.count() <= BROADCAST_CELLS else crowded
    tagged = halo.join(sizes, cells, "left").withColumn(
        "__k", F.coalesce(F.ceil(F.col("__n") / F.lit(chunk)), F.lit(1)).cast("int"))
    tagged = tagged.withColumn("__part", F.pmod(F.xxhash64("rid", "home"), F.col("__k")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("__k") - 1)).alias("__other")
    tagged = tagged.select("*", other)
    tagged = (tagged.withColumn("lo", F.least("__part", "__other"))
              .withColumn("hi", F.greatest("__part", "__other"))
              .drop("__n", "__k", "__other"))
    keys = [*cells, "lo", "hi"]
    ordered = tagged.repartition(*keys).sortWithinPartitions(*keys, F.col("home").desc())
    return ordered, crowded


def _whole_groups(batches, keys: list[str]):
    """Regroup sorted Arrow batches so that no group is split between two frames.

    The trailing group of each batch is held back and prefixed to the next one; a group is at
    most two chunks, so what is held back stays small.
    """
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        k = pdf[keys].to_numpy()
        tail = (k == k[-1]).all(axis=1)
        first_tail = len(pdf) - int(np.argmin(tail[::-1])) if not tail.all() else 0
        carry = pdf.iloc[first_tail:].reset_index(drop=True)
        if first_tail:
            yield pdf.iloc[:first_tail].reset_index(drop=True)
    if carry is not None and len(carry):
        yield carry


def _near_pairs(pdf: pd.DataFrame, keys: list[str], cols: list[str], eps: float):
    """Row index pairs ``(i, j)`` within ``eps`` that this frame owns, over all its groups.

    Pairs are only formed inside a group.  In a group of two different chunks, a pair takes
    one row from each; at least one row of a pair must be at home in the cell (two halo copies
    meet in their own home cells), and a point is never paired with itself.
    """
    k = pdf[keys].to_numpy()
    n = len(pdf)
    starts = np.r_[True, (k[1:] != k[:-1]).any(axis=1)]
    group = np.cumsum(starts) - 1
    ends = np.r_[np.nonzero(starts)[0][1:], n]
    home = pdf["home"].to_numpy() == 1
    # Home rows come first in each group, so only they need partners: every later row.
    after = np.where(home, ends[group] - np.arange(n) - 1, 0)
    i = np.repeat(np.arange(n), after)
    offset = np.arange(len(i)) - np.repeat(np.cumsum(after) - after, after)
    j = i + 1 + offset
    part = pdf["__part"].to_numpy()
    same_chunk_group = (pdf["lo"].to_numpy() == pdf["hi"].to_numpy())[i]
    rid = pdf["rid"].to_numpy()
    keep = (same_chunk_group | (part[i] != part[j])) & (rid[i] != rid[j])
    i, j = i[keep], j[keep]
    x = pdf[cols].to_numpy(dtype=np.float64)
    dist2 = np.zeros(len(i))
    # Squared distance one coordinate at a time, dropping pairs as soon as they exceed eps.
    for c in range(x.shape[1]):
        diff = x[i, c] - x[j, c]
        dist2 += diff * diff
        near = dist2 <= eps * eps
        i, j, dist2 = i[near], j[near], dist2[near]
    return i, j


def _neighbour_weights(blocks: DataFrame, cols: list[str], eps: float) -> DataFrame:
    """Per point, the summed weight of the other points within ``eps``."""
    keys = [*_cell_cols(len(cols)), "lo", "hi"]

    def count(batches):
        for pdf in _whole_groups(batches, keys):
            i, j = _near_pairs(pdf, keys, cols, eps)
            if not len(i):
                continue
            rid = pdf["rid"].to_numpy()
            w = pdf["w"].to_numpy(dtype=np.int64)
            got = pd.DataFrame({"rid": np.r_[rid[i], rid[j]], "nw": np.r_[w[j], w[i]]})
            yield got.groupby("rid", as_index=False)["nw"].sum()

    parts = blocks.mapInPandas(count, "rid long, nw long")
    return parts.groupBy("rid").agg(F.sum("nw").alias("nw"))


def local_forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component root (smallest index) of each of ``n`` nodes linked by edges ``a``-``b``."""
    root = np.arange(n)
    while True:
        lo = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], lo)
        np.minimum.at(new, root[b], lo)
        while True:
            jumped = new[new]
            if np.array_equal(jumped, new):
                break
            new = jumped
        if np.array_equal(new, root):
            return root
        root = new


def _links(blocks: DataFrame, cols: list[str], eps: float) -> DataFrame:
    """Forest edges between cores (``kind`` 0) and the cores near each non-core point (``kind`` 1).

    Each frame reduces its core-to-core pairs to a spanning forest (every core points at the
    smallest core of its local component), so the edges leaving a task never outnumber its
    rows; the union of these forests connects exactly what the pairs connect.
    """
    keys = [*_cell_cols(len(cols)), "lo", "hi"]

    def link(batches):
        for pdf in _whole_groups(batches, keys):
            i, j = _near_pairs(pdf, keys, cols, eps)
            if not len(i):
                continue
            rid = pdf["rid"].to_numpy()
            core = pdf["core"].to_numpy(dtype=bool)
            both = core[i] & core[j]
            ids, root = np.empty(0, rid.dtype), np.empty(0, np.int64)
            if both.any():
                ids, inv = np.unique(np.r_[rid[i[both]], rid[j[both]]], return_inverse=True)
                m = int(both.sum())
                root = local_forest(len(ids), inv[:m], inv[m:])
                spokes = root != np.arange(len(ids))
                yield pd.DataFrame({"src": ids[spokes], "dst": ids[root[spokes]],
                                    "kind": np.zeros(int(spokes.sum()), np.int32)})
            # Of the cores near a non-core point, one for each component found here is enough.
            src = np.r_[rid[i[core[j] & ~core[i]]], rid[j[core[i] & ~core[j]]]]
            dst = np.r_[rid[j[core[j] & ~core[i]]], rid[i[core[i] & ~core[j]]]]
            if len(src):
                if len(ids):
                    at = np.minimum(np.searchsorted(ids, dst), len(ids) - 1)
                    dst = np.where(ids[at] == dst, ids[root[at]], dst)
                border = pd.DataFrame({"src": src, "dst": dst}).drop_duplicates()
                border["kind"] = np.int32(1)
                yield border

    return blocks.mapInPandas(link, "src long, dst long, kind int")


def _edge_state(edges: DataFrame) -> tuple:
    # Hashes are cut to 40 bits so that their sums stay in range whatever the node ids are.
    row = edges.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64(*c) % F.lit(1 << 40)) for c in (["u"], ["v"], ["u", "v"])]).first()
    return tuple(row)


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest node id of the component of every node that appears in ``edges(src, dst)``.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn the graph into
    stars around each component's smallest node in O(log^2 n) rounds; each round is a grouped
    minimum and a distinct, and its result is checkpointed to cut the lineage.
    """
    und = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
    e = und.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint()
    state = _edge_state(e)
    for _ in range(max_rounds):
        # Large star: every node's larger neighbours attach to the node's smallest neighbourhood member.
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.filter(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = large.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
        # Small star: a node and its smaller neighbours attach to the smallest of them.
        down = large.select(F.col("v").alias("u"), F.col("u").alias("v"))
        m = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(m, "u").select(F.col("v").alias("a"), F.col("m"))
        small = small.union(m.select(F.col("u").alias("a"), F.col("m")))
        e = (small.filter(F.col("a") != F.col("m"))
             .select(F.least("a", "m").alias("u"), F.greatest("a", "m").alias("v")).distinct().checkpoint())
        new_state = _edge_state(e)
        if new_state == state:
            break
        state = new_state
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    nodes = e.select(F.col("v").alias("node"), F.col("u").alias("root"))
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("root"))
    return nodes.union(roots).groupBy("node").agg(F.min("root").alias("root"))


def dbscan(spark: SparkSession, points: DataFrame, cols: list[str], key: list[str],
           eps: float = 0.5, min_pts: int = 5, chunk: int = 1024) -> DataFrame:
    """Exact DBSCAN of ``points`` over ``cols``; returns ``key``, ``cluster`` (long) and ``is_core``.

    Points are numbered in the order of their first ``key``, and a cluster's id is the number of
    its first core; noise is -1.  A border row joins the first of the clusters within reach.
    Every row of ``points`` must have finite ``cols``.
    """
    checkpoint_root(spark)
    d = len(cols)
    reps = (points.groupBy(*cols).agg(F.count(F.lit(1)).alias("w"), F.min(F.struct(*key)).alias("first"))
            .sort("first").drop("first").withColumn("rid", F.monotonically_increasing_id()).checkpoint())

    occupied = occupied_filter(spark, reps, cols, eps)

    halo = _halo_rows(reps, cols, eps, [], occupied).persist()
    blocks, crowded = _blocks(halo, d, chunk)
    weights = _neighbour_weights(blocks, cols, eps)
    flagged = (reps.join(weights, "rid", "left")
               .withColumn("core", (F.col("w") + F.coalesce(F.col("nw"), F.lit(0))) >= F.lit(min_pts))
               .drop("nw").checkpoint())
    halo.unpersist()
    crowded.unpersist()

    halo = _halo_rows(flagged, cols, eps, ["core"], occupied).persist()
    blocks, crowded = _blocks(halo, d, chunk)
    links = _links(blocks, cols, eps).checkpoint()
    halo.unpersist()
    crowded.unpersist()
    occupied.unpersist()
    cores = flagged.filter("core").select(F.col("rid").alias("node"))
    comps = connected_components(links.filter(F.col("kind") == 0))
    core_label = (cores.join(comps, "node", "left")
                  .select("node", F.coalesce("root", "node").alias("label")))
    border = (links.filter(F.col("kind") == 1).select(F.col("src").alias("rid"), F.col("dst").alias("node"))
              .join(core_label, "node").groupBy("rid").agg(F.min("label").alias("label")))
    labels = core_label.select(F.col("node").alias("rid"), "label").union(border)
    result = (flagged.join(labels, "rid", "left")
              .select(*cols, F.coalesce("label", F.lit(NOISE)).alias("cluster"), F.col("core").alias("is_core")))
    return points.join(result, cols).select(*key, "cluster", "is_core")


def number_clusters(labelled: DataFrame, col: str = "cluster") -> DataFrame:
    """Renumber cluster ids to 0, 1, 2, ... in the order of the original ids; noise stays -1."""
    ids = labelled.filter(F.col(col) != NOISE).select(col, F.lit(1).alias("__one")).distinct()
    numbered = running_total(ids, [col], "__one", "__n").drop("__one")
    return (labelled.join(numbered, col, "left")
            .withColumn(col, F.coalesce(F.col("__n"), F.lit(NOISE)).cast("int")).drop("__n"))


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Core and border rows of each cluster, named by its first core by ticker, then date."""
    first = F.min(F.when(F.col("is_core"), F.struct("ticker", "date")))
    return (labelled.filter(F.col("cluster") != NOISE).groupBy("cluster")
            .agg(first.alias("first"), F.count_if("is_core").alias("core_rows"),
                 F.count_if(~F.col("is_core")).alias("border_rows"))
            .select(F.col("first.ticker").alias("first_ticker"), F.col("first.date").alias("first_date"),
                    "core_rows", "border_rows"))
