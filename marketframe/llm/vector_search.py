"""Exact top-k search by inner product: tiled matrix products with running top lists.

Candidates are packed into small blocks and queries into large ones, so that few copies of the
candidates are shuffled.  A task keeps one query block at a time and its best ``k`` matches so far,
meets its share of the candidate blocks with it, and hands on a single list for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.tables import load
from marketframe.llm.vectors import finite, matrix
from marketframe.session import checkpoint_root

TOP = 5
QUERY_EVERY = 50
SCALE = 256
BLOCK_ROWS = 2048
QUERY_ROWS = 32_768
# Scores held at once, as a number of queries of one product with a block of candidates.
PRODUCT_QUERIES = 4096
TASKS_PER_CORE = 4
NONE = -(2 ** 63 - 1)


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``vectors(vec_id, embedding)`` packed into rows of about ``size`` vectors of one length."""
    counts = vectors.groupBy(F.size("embedding").alias("dim")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum(F.ceil(F.col("n") / size))).first()[0] or 0
    slot = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, total)))
    packed = (vectors.groupBy(F.size("embedding").alias("dim"), slot.alias("slot"))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows")))
    return packed.select("dim", "slot", F.col("rows.vec_id").alias("ids"), F.col("rows.embedding").alias("vectors")), total


def scaled(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """floor(scale * x) of each component, as doubles."""
    return np.floor(vectors * scale)


class TopLists:
    """The ``k`` best candidates so far of each query in a block, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k, self.seen = ids, queries, k, 0
        self.reach = np.abs(queries).max(initial=0)
        self.scores = np.full((len(ids), k), NONE)  # best first
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def meet(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        """Products are summed in the narrowest type that holds every integer that can occur."""
        reach = self.reach * np.abs(candidates).max(initial=0) * candidates.shape[1]
        kind = np.float32 if reach < 2.0 ** 24 else np.float64 if reach < 2.0 ** 53 else np.int64
        start = 0
        while start < len(ids):
            # The first slices are short: until the lists are filled, every candidate enters them.
            stop = start + max(16 * self.k, self.seen)
            part = candidates[start:stop].astype(kind).T
            for at in range(0, len(self.ids), PRODUCT_QUERIES):
                self._enter(at, self.queries[at:at + PRODUCT_QUERIES].astype(kind) @ part, ids[start:stop])
            self.seen += part.shape[1]
            start = stop

    def _enter(self, at: int, scores: np.ndarray, ids: np.ndarray) -> None:
        row, column = np.nonzero(scores >= self.scores[at:at + len(scores), -1].astype(scores.dtype)[:, None])
        score, found = scores[row, column].astype(np.int64), ids[column]
        row += at
        better = (score > self.scores[row, -1]) | ((score == self.scores[row, -1]) & (found < self.found[row, -1]))
        better &= found != self.ids[row]
        row, score, found = row[better], score[better], found[better]
        changed = np.unique(row)
        row = np.concatenate([np.repeat(changed, self.k), row])
        score = np.concatenate([self.scores[changed].ravel(), score])
        found = np.concatenate([self.found[changed].ravel(), found])
        order = np.lexsort((found, -score, row))
        first = np.searchsorted(row[order], changed)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[changed], self.found[changed] = score[best], found[best]

    def rows(self) -> pa.RecordBatch:
        used = self.scores != NONE
        return pa.record_batch({"query_id": np.repeat(self.ids, used.sum(axis=1)), "vec_id": self.found[used],
                                "score": self.scores[used]})


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Both inputs hold ``vec_id`` and ``embedding``; a candidate with the query's own id is left out.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id and a
    query with fewer candidates gets them all.  Vectors that are null or hold null or non-finite
    components take no part; vectors of different lengths do not meet.  Queries are taken once
    each, so repeated query rows give one list.
    """
    checkpoint_root(vectors.sparkSession)
    pick = ["vec_id", "embedding"]
    shards, n_shards = _blocks(vectors.select(*pick).filter(finite("embedding")), BLOCK_ROWS)
    asked, n_asked = _blocks(queries.select(*pick).filter(finite("embedding")).dropDuplicates(["vec_id"]), QUERY_ROWS)
    # Each shard goes to every query block; each query block is copied to as many places as keep all cores busy.
    spread = max(1, min(n_shards, TASKS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism // max(1, n_asked)))
    left = (shards.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(max(0, n_asked - 1)))))
            .withColumn("place", F.col("slot") % spread))
    right = (asked.select("dim", F.col("slot").alias("asked"), F.col("ids").alias("query_ids"),
                          F.col("vectors").alias("queries"))
             .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = lists = None
        for batch in batches:
            for i in range(batch.num_rows):
                place = [batch.column(name)[i].as_py() for name in ("dim", "asked", "place")]
                if place != at:  # the join leaves the rows of one place together
                    if lists is not None:
                        yield lists.rows()
                    at = place
                    lists = TopLists(batch.column("query_ids")[i].values.to_numpy(), scaled(matrix(batch.column("queries")[i].values)), k)
                lists.meet(batch.column("ids")[i].values.to_numpy(), scaled(matrix(batch.column("vectors")[i].values)))
        if lists is not None:
            yield lists.rows()

    # Copying the blocks makes both sides far larger than their sources, by whose size a broadcast would be chosen.
    found = (left.join(right.hint("merge"), ["dim", "asked", "place"])
             .select("dim", "asked", "place", "ids", "vectors", "query_ids", "queries")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best matches in the ``embeddings`` table for every row whose id is divisible by ``QUERY_EVERY``."""
    vectors = load(spark, data_dir, "embeddings")
    return top_matches(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
