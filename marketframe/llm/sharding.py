"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Documents with equal texts form a group that stays in one shard.  Groups are placed one after
the other, the largest first, on the shard where the dot product of the group's sizes with the
room left there is highest.  Only a group that exceeds a whole shard's part of the bytes, tokens or
rows is cut first, into the fewest even pieces that fit one.

The packing is a tree.  Every leaf packs a share of the groups into its own set of bins; the
next level packs the bins of up to ``FAN_IN`` leaves, again as vectors, into one set, and so on
until one set is left.  No task sees more than one leaf's groups or ``FAN_IN`` sets of bins.  The
last level gets at least about ``FAN_IN`` small bins a shard, which fill the room beside large groups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.llm.mixing import word_count
from marketframe.llm.tables import load
from marketframe.session import checkpoint_root

SHARDS = 40
ROW_BYTES = 16
LEAF_GROUPS = 5_000
FAN_IN = 64
CUTS_A_PIECE = 200
# Swaps end when every bin is this near to full, or after so many.
EVEN = 0.002
SWAPS = 400


def place(loads: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each row of ``loads`` (items x dimensions), the largest item first.

    Every bin has room for an equal part of each dimension, measured in such parts; an item goes
    where the dot product of its sizes with the room left is highest, the first bin among equals.
    Swaps then even out what large items have left uneven.
    """
    total = loads.sum(axis=0)
    sizes = loads / np.where(total > 0, total, 1) * bins
    room = np.ones((bins, loads.shape[1]))
    chosen = np.empty(len(loads), np.int32)
    for i in np.argsort(-sizes.sum(axis=1), kind="stable"):
        chosen[i] = b = int(np.argmax(room @ sizes[i]))
        room[b] -= sizes[i]
    return _even_out(sizes, chosen, room)


def _even_out(sizes: np.ndarray, chosen: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Move or swap items between the most uneven bins and others while that brings both nearer to full."""
    bins, settled = len(room), np.zeros(len(room), bool)
    for _ in range(SWAPS):
        off = np.where(settled, 0, np.abs(room).max(axis=1))
        if off[a := int(np.argmax(off))] < EVEN:
            break
        own, others = np.flatnonzero(chosen == a), np.flatnonzero(chosen != a)
        # An item of no size stands for giving without taking, or taking without giving.
        give = np.vstack([sizes[own], np.zeros(sizes.shape[1])])
        take, at = np.vstack([sizes[others], np.zeros((bins, sizes.shape[1]))]), np.append(chosen[others], np.arange(bins))
        gap = room[a] - room[at]
        change = (give ** 2).sum(axis=1)[:, None] + (take ** 2 - gap * take).sum(axis=1) + give @ (gap - 2 * take).T
        i, j = np.unravel_index(np.argmin(change), change.shape)
        if change[i, j] > -1e-9:
            settled[a] = True
            continue
        b, moved = at[j], give[i] - take[j]
        room[a] += moved
        room[b] -= moved
        settled[[a, b]] = False
        if i < len(own):
            chosen[own[i]] = b
        if j < len(others):
            chosen[others[j]] = a
    return chosen


def _pack(items: DataFrame, node: Column, bins: int) -> DataFrame:
    """``items(item, bytes, tokens, rows)`` with the ``node`` that packs each and its ``bin`` there."""

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("item", ignore_index=True)
        return pdf.assign(bin=place(pdf[["bytes", "tokens", "rows"]].to_numpy(np.float64), bins))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return items.withColumn("node", node).groupBy("node").applyInPandas(pack, f"{kinds}, node long, bin int")


def _width(nodes: int, shards: int) -> int:
    """Bins of each node in a level of so many: more where few nodes would leave the last level large bins only."""
    return shards if nodes == 1 else shards * max(1, FAN_IN // nodes)


def _cut(rows: DataFrame, room: list[float]) -> DataFrame:
    """``rows`` with the ``piece`` of its group each belongs to; ``room`` is a shard's bytes, tokens and rows."""
    groups = rows.groupBy("text_hash", "size").agg(F.count(F.lit(1)).alias("copies"), F.max("tokens").alias("tokens"))
    parts = F.greatest(*[F.ceil(F.col("copies") * amount / F.lit(max(limit, 1.0)))
                         for amount, limit in zip((F.col("size"), F.col("tokens"), F.lit(1)), room)])
    # At most three groups a shard exceed one, so these tables are small.
    large = (groups.withColumn("parts", F.least(parts, F.col("copies"))).filter("parts > 1")
             .select("text_hash", "size", "copies", "parts").checkpoint())
    # Rows fall into many small cuts by their ids, and runs of cuts make up even pieces.
    marked = rows.join(F.broadcast(large), ["text_hash", "size"], "left").withColumn(
        "cut", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts") * CUTS_A_PIECE))
    cuts = marked.filter("parts > 1").groupBy("text_hash", "size", "copies", "parts", "cut").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("text_hash", "size").orderBy("cut"))
    pieces = cuts.select("text_hash", "size", "cut", F.floor((upto - F.col("n") / 2) * F.col("parts") / F.col("copies")).alias("piece"))
    return (marked.join(F.broadcast(pieces), ["text_hash", "size", "cut"], "left")
            .withColumn("piece", F.coalesce("piece", F.lit(0))))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard and a place in it for every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``law``
    ('bytes': the shards' sizes are near equal), ``shard`` from 0, ``slot`` (from 0 without gaps
    in each shard) and ``grown_shard`` (null: the shard depends on all documents).  A null text
    has no bytes.  Equal texts share a shard unless all of them exceed one.  Repeated rows each get a
    slot of their own.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        word_count().alias("tokens")).checkpoint()
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    marked = _cut(rows, [(value or 0) / shards for value in total]).withColumn("item", F.xxhash64("text_hash", "size", "piece"))
    nodes = max(1, math.ceil((total[2] or 0) / LEAF_GROUPS))
    items = marked.groupBy("item").agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"),
                                       F.count(F.lit(1)).alias("rows"))
    width = _width(nodes, shards)
    packed = _pack(items, F.pmod(F.xxhash64("item", F.lit(2)), F.lit(nodes)), width).checkpoint()
    route = packed.select("item", (F.col("node") * width + F.col("bin")).alias("at"))
    while nodes > 1:
        bins = packed.groupBy((F.col("node") * width + F.col("bin")).alias("item")).agg(
            *[F.sum(c).alias(c) for c in ("bytes", "tokens", "rows")])
        above = F.floor(F.col("item") / (width * FAN_IN))
        nodes = math.ceil(nodes / FAN_IN)
        width = _width(nodes, shards)
        packed = _pack(bins, above, width).checkpoint()
        moved = packed.select(F.col("item").alias("at"), (F.col("node") * width + F.col("bin")).alias("up"))
        route = route.join(moved, "at").select("item", F.col("up").alias("at"))
    return _number(marked.join(route.withColumnRenamed("at", "shard"), "item"), total[2] or 0).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _number(placed: DataFrame, rows: int) -> DataFrame:
    """Slots from 0 in each shard: numbered within slices, each starting where the one before ends."""
    sliced = placed.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(max(1, rows // LEAF_GROUPS))))
    sliced = sliced.select("doc_id", "size", "text_crc32", "shard", "slice").checkpoint()
    ahead = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "slice", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32"))
    return (sliced.withColumn("within", within).join(starts, ["shard", "slice"])
            .withColumn("slot", F.col("start") + F.col("within") - 1))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the rows of ``docs`` as Parquet, one folder a shard, in the order of their slots."""
    slots = placed.groupBy("doc_id").agg(F.min("shard").alias("shard"), F.min("slot").alias("slot"))
    rows = docs.drop("shard", "slot").join(slots, "doc_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in the ``documents`` table."""
    return assign_shards(load(spark, data_dir, "documents"))
