"""What each document filter removes, in every order in which the filters can run.

Filters overlap, so how much one removes depends on those before it.  A document is described by
the set of filters it fails; documents with equal sets in one part of the corpus form a *cell*, and
the cells' counts are all that the audit needs, however large the corpus is.  What a set of filters
leaves is found for every set by a walk in Gray-code order, in which one filter at a time is
switched on or off.  A step of an order is then the difference of two of those states.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.tables import load

LEAST_WORDS = 200
DISTINCT_PERCENT = 50
CAPITAL_PERCENT = 3
SYMBOLS = "[#$%&*|]"
WHITE = r"[\x20\x09-\x0D]+"
STEP_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
               "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, by letter; a column is true where the text fails.

    A: fewer than 200 words.  B: fewer than half of the words are distinct.  C: more than 3% of the
    characters are A to Z.  D: one of the symbols ``#$%&*|`` occurs.
    """
    words = F.array_remove(F.split(text, WHITE), "")
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def document_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and the filters A to E that each row of ``docs(doc_id, text, lang)`` fails.

    E: a document with a smaller id has the same text, whether or not another filter removes that
    one.  ``part`` is the language, empty for null.  A null text counts as empty.  A null id is
    neither smaller nor larger than others, so such a row passes E.  Repeated rows stay apart.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5(text.cast("binary"))).alias("text_key"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    first = (keyed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).filter("doc_id IS NOT NULL")
             .withColumn("is_first", F.lit(True)))
    found = keyed.select("doc_id", "text_key", "part", *[c.alias(name) for name, c in text_failures(F.col("text")).items()])
    # Joined on the id as well, so that a text with very many copies does not meet in one task.
    return (found.join(first, ["doc_id", "text_key"], "left")
            .withColumn("E", F.col("doc_id").isNotNull() & F.col("is_first").isNull()).drop("text_key", "is_first"))


def states_left(cells: np.ndarray) -> np.ndarray:
    """What every set of filters leaves of ``cells``.

    Row ``m`` of ``cells`` counts the documents that fail exactly the filters whose bits are set in
    ``m``; row ``s`` of the result counts those that pass all filters of the set ``s``.
    """
    masks, active = np.arange(len(cells)), np.zeros(len(cells), np.int64)
    left = cells.sum(0)
    states = np.empty_like(cells)
    states[0] = left
    chosen = 0
    for step in range(1, len(cells)):
        switched = step & -step  # the bit in which neighbours of a Gray code differ
        chosen ^= switched
        fails = masks & switched > 0
        if chosen & switched:
            left = left - cells[fails & (active == 0)].sum(0)
            active[fails] += 1
        else:
            active[fails] -= 1
            left = left + cells[fails & (active == 0)].sum(0)
        states[chosen] = left
    return states


def order_steps(cells: np.ndarray, names: str) -> Iterator[dict[str, object]]:
    """One row for each order of the filters ``names`` and each step in it.

    The columns of ``cells`` count all documents, the good ones and the toxic ones.
    """
    states, masks = states_left(cells), np.arange(len(cells))
    fails = [int(cells[masks >> f & 1 == 1, 0].sum()) for f in range(len(names))]
    removed_in_all = [0] * len(names)
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = (int(n) for n in states[before] - states[after])
            removed_in_all[f] += removed
            rows.append((f, {"filter_order": "".join(names[i] for i in order), "step": step, "kept": int(states[after][0]),
                             "removed": removed, "redundant": fails[f] - removed, "unique_fails": int(cells[1 << f, 0]),
                             "good_lost": good, "toxic_lost": toxic}))
            before = after
    for f, row in rows:
        yield row | {"shapley": removed_in_all[f]}


def audit_filters(failures: DataFrame, names: str = "ABCDE") -> DataFrame:
    """Counts for each part, each order of the filters and each step, zeros included.

    ``failures`` has ``part``, a boolean column for each letter of ``names``, and booleans ``good``
    and ``toxic``; null counts as false.  Returns ``part``, ``filter_order``, ``step``, ``kept`` after
    the step, ``removed`` in it, ``redundant`` (failing this filter, removed earlier),
    ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost`` of those removed,
    and ``shapley``: what the filter removes, summed over all orders.  An empty table gives no rows.
    """
    mask = sum((F.when(F.col(name), F.lit(1 << f)).otherwise(F.lit(0)) for f, name in enumerate(names)), F.lit(0))
    cells = (failures.groupBy("part", mask.alias("mask"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                counts = np.zeros((1 << len(names), 3), np.int64)
                for cell in part["cells"]:
                    counts[cell["mask"]] = cell["n"], cell["good"], cell["toxic"]
                rows = [{"part": part["part"]} | row for row in order_steps(counts, names)]
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                       *((name, pa.int64()) for name in ("kept", "removed", "redundant", "unique_fails", "good_lost",
                                                         "toxic_lost", "shapley"))])
    return cells.mapInArrow(steps, STEP_SCHEMA)


def with_labels(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic`` from ``labels(doc_id, quality, toxic)``; one of several labels is enough."""
    marks = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    return failures.join(marks, "doc_id", "left")


def audit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter audit of the ``documents`` table, by language."""
    return audit_filters(with_labels(document_failures(load(spark, data_dir, "documents")), load(spark, data_dir, "labels")))
