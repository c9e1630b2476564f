"""Near-duplicate vectors by cosine: tiles compared in the order of principal components.

Vectors are turned into the axes of their principal components, where the first coordinates
carry most of every product.  Two tiles are compared a few coordinates at a time: the rest of a
product is at most the product of what is left of both vectors' lengths, so a pair is dropped as
soon as its cosine cannot reach the threshold any more.  Pairs that remain are decided on the
vectors as given, in double precision.

Equal vectors are compared once and weighted.  The first coordinates of two linked vectors differ
by at most the distance that the threshold allows, so vectors are put in bands of that width and
only tiles of the same or the next band meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.tables import load
from marketframe.llm.vectors import finite, matrix
from marketframe.operators.density import connected_components, local_forest
from marketframe.session import checkpoint_root

THRESHOLD = 0.93
TILE_ROWS = 1024
PAIRS_AT_ONCE = 50_000
SLACK = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps squares of very large or small ones in range.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length in ``vectors(embedding)``, its axes as columns, the strongest first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("embedding")])
            for dim in np.unique(lengths):
                unit = _unit(matrix(batch.column("embedding").filter(pa.array(lengths == dim))))
                sums[int(dim)] = sums.get(int(dim), 0) + unit.T @ unit
        if sums:
            yield pa.record_batch({"dim": pa.array(sums, pa.int32()), "sums": [s.ravel() for s in sums.values()]})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dim": pdf["dim"][:1], "sums": [np.sum(np.stack(pdf["sums"]), axis=0)]})

    parts = vectors.select("embedding").mapInArrow(products, "dim int, sums array<double>")
    # Sums are added up in a few groups first, so that the driver's share does not grow with the data.
    added = parts.groupBy("dim", (F.rand(1) * 16).cast("int")).applyInPandas(add, "dim int, sums array<double>")
    totals: dict[int, np.ndarray] = {}
    for row in added.toLocalIterator():
        totals[row["dim"]] = totals.get(row["dim"], 0) + np.array(row["sums"]).reshape(row["dim"], -1)
    return {dim: np.linalg.eigh(total)[1][:, ::-1] for dim, total in totals.items()}


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``a`` and ``b`` whose cosine reaches the threshold."""
    ua, ub = _unit(a), _unit(b)
    ta, tb = ua @ axes, ub @ axes
    dim, done, width = ta.shape[1], 0, 8
    product = np.zeros((len(a), len(b)))
    alive = np.ones(product.shape, bool)
    while done < dim:
        part = slice(done, done + width)
        product += ta[:, part] @ tb[:, part].T
        done, width = done + width, width * 2
        rest = np.linalg.norm(ta[:, done:], axis=1)[:, None] * np.linalg.norm(tb[:, done:], axis=1)
        alive = product + rest >= threshold - SLACK
        if np.count_nonzero(alive) * 50 < alive.size:
            break  # few are left; deciding them is cheaper than going on with all
    i, j = np.nonzero(alive)
    near = np.empty(len(i), bool)
    for start in range(0, len(i), PAIRS_AT_ONCE):
        s = slice(start, start + PAIRS_AT_ONCE)
        near[s] = np.einsum("ij,ij->i", ua[i[s]], ub[j[s]]) >= threshold - 1e-15
    return i[near], j[near]


def _tiles(distinct: DataFrame, axes: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """Distinct vectors of one label, length and band, about ``TILE_ROWS`` to a row."""
    width = math.sqrt(max(2 - 2 * threshold, 1e-6)) + SLACK
    first = {dim: a[:, 0] for dim, a in axes.items()}

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [int(_unit(v[None, :])[0] @ first[len(v)] // width)
                  for v in map(np.asarray, (x.values.to_numpy().astype(np.float64) for x in batch.column("embedding")))]
            yield batch.append_column("band", pa.array(at, pa.int32()))

    banded = distinct.mapInArrow(bands, "label int, embedding array<float>, node long, copies long, band int")
    key = ["label", "dim", "band"]
    banded = banded.withColumn("dim", F.size("embedding")).checkpoint()
    sizes = banded.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("tiles"))
    return (banded.join(sizes, key).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
            .groupBy(*key, "tiles", "tile").agg(F.collect_list(F.struct("node", "copies", "embedding")).alias("rows")))


def _compare(tiles: DataFrame, axes: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """Per vector and pair of tiles: its links there and the smallest id it is linked with through them."""
    sizes = tiles.select("label", "dim", F.col("band").alias("to_band"), F.col("tiles").alias("to_tiles")).distinct()
    other = tiles.select("label", "dim", F.col("band").alias("to_band"), F.col("tile").alias("to_tile"),
                         F.col("rows").alias("to_rows"))
    near = (tiles.withColumn("to_band", F.explode(F.array("band", F.col("band") + 1)))
            .join(sizes, ["label", "dim", "to_band"])
            .withColumn("to_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("to_tiles") - 1)))
            .filter("band < to_band or tile <= to_tile")
            .join(other, ["label", "dim", "to_band", "to_tile"])
            .select("dim", (F.expr("band = to_band and tile = to_tile")).alias("same"), "rows", "to_rows"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b = batch.column("rows")[k].values, batch.column("to_rows")[k].values
                i, j = linked_pairs(matrix(a.field("embedding")), matrix(b.field("embedding")),
                                    axes[batch.column("dim")[k].as_py()], threshold)
                nodes, copies = a.field("node").to_numpy(), a.field("copies").to_numpy()
                if batch.column("same")[k].as_py():
                    i, j = i[i < j], j[i < j]
                else:
                    j = j + len(nodes)
                    nodes, copies = np.append(nodes, b.field("node")), np.append(copies, b.field("copies"))
                links = np.zeros(len(nodes), np.int64)
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                order = np.argsort(nodes)
                place = np.argsort(order)
                root = nodes[order][local_forest(len(nodes), place[i], place[j])][place]
                found = links > 0
                yield pa.record_batch({"node": nodes[found], "links": links[found], "root": root[found]})

    return near.mapInArrow(compare, "node long, links long, root long")


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between the vectors of each label whose cosine reaches the threshold.

    Returns for each row of ``vectors(vec_id, embedding, label)`` its ``vec_id``, ``n_links`` (other
    rows linked with it), ``component_id`` (the smallest id that links lead to, its own included)
    and ``kept`` (whether that is its own).  Rows without a label and vectors that are null, empty,
    zero or hold null or non-finite components link with nothing; nor do vectors of different
    lengths.  Repeated rows link with each other.  Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                          F.col("embedding").cast("array<float>").alias("embedding"))
    usable = rows.filter(finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull())
    distinct = (usable.groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint())
    axes = principal_axes(distinct)
    links = _compare(_tiles(distinct, axes, threshold), axes, threshold).checkpoint()
    roots = connected_components(links.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    described = (distinct.join(counts, "node", "left").join(roots, "node", "left")
                 .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("root", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(described, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def near_duplicate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of every vector in the ``embeddings`` table."""
    return near_duplicates(load(spark, data_dir, "embeddings"))
