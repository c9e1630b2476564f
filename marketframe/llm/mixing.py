"""Mixing sources to target word counts by pivotal rounding, in DataFrame operations only.

A source whose target is 1.4 times its size should take every document 1.4 times.  Whole
copies are needed, so each document keeps one copy and a *share* of 0.4 of a second one.
Pivotal rounding pairs two documents at a time and moves words of one's share to the other, in
a random direction whose odds keep every document's expected copies unchanged, until one share
is 0 or 1.  The words taken by a pair never change, so a source misses its target by at most
half of the one document that is left over at the end.

Documents are paired within groups of a few hundred; the one left over in each group goes on
to the next level, so the number of levels grows with the logarithm of the largest source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.llm.tables import load
from marketframe.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
GROUP_ROWS = 256
SEED = 17


def word_count(text: str = "text") -> Column:
    """Number of words in a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` words of each source in ``sizes(source, size)``.

    Sources in code-point order, null last, get the weights in turn and share ``total_share``
    times all words by weight.  No target exceeds ``most_copies`` times its source; what that
    cuts off goes to the others by weight.  A source is cut off exactly when it is still above
    its limit after all sources with a lower limit per weight have been cut off.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    by_limit = Window.orderBy("limit_per_weight", "rank")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limited = (
        sources.withColumn("rank", rank)
        .withColumn("weight", F.element_at(cycle, (F.col("rank") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * float(most_copies))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything) * total_share)
        .withColumn("left", F.col("words") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("full", F.col("left") >= F.col("limit_per_weight") * F.sum("weight").over(onwards))
    )
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    open_words = F.col("words") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    return (limited.withColumn("per_weight", open_words / open_weight)
            .select("source", "source_size", "n_docs",
                    F.when(F.col("full"), F.col("limit")).otherwise(F.col("per_weight") * F.col("weight")).alias("target")))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*parts, F.lit(SEED)), F.lit(1 << 52)) / float(1 << 52)


def _settled(share: Column) -> Column:
    return F.when(share < 1e-9, F.lit(0.0)).when(share > 1 - 1e-9, F.lit(1.0)).otherwise(share)


def _item(x: Column, share: Column) -> Column:
    return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["copies"].alias("copies"),
                    share.alias("share"))


def _pair(state: Column, x: Column) -> Column:
    """Pair the held document with the next one; the settled one joins ``done``."""
    held = state["held"]
    up = F.least(held["size"] * (1 - held["share"]), x["size"] * x["share"])
    down = F.least(held["size"] * held["share"], x["size"] * (1 - x["share"]))
    gain = F.when(_uniform(held["doc_id"], x["doc_id"]) * (up + down) < down, up).otherwise(-down)
    a = _item(held, _settled(held["share"] + gain / held["size"]))
    b = _item(x, _settled(x["share"] - gain / x["size"]))
    # An array of one struct binds both results, so each is computed once.
    paired = F.transform(F.array(F.struct(a.alias("a"), b.alias("b"))), lambda p: F.when(
        p["a"]["share"].isin(0.0, 1.0),
        F.struct(p["b"].alias("held"), F.array_append(state["done"], p["a"]).alias("done")),
    ).otherwise(F.struct(p["a"].alias("held"), F.array_append(state["done"], p["b"]).alias("done"))))[0]
    return F.when(held.isNull(), F.struct(x.alias("held"), state["done"].alias("done"))).otherwise(paired)


ITEM = "struct<doc_id:bigint,size:bigint,copies:int,share:double>"


def _round_groups(items: DataFrame) -> DataFrame:
    """One row per (source, slot) of ``items``: the documents settled there and the one left over."""
    start = F.struct(F.lit(None).cast(ITEM).alias("held"), F.lit([]).cast(f"array<{ITEM}>").alias("done"))
    grouped = items.groupBy("source_key", "slot").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return grouped.select("source_key", "slot", F.aggregate("items", start, _pair).alias("state"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, text, source)``.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its source's words in the
    mix), ``taken`` (words the mix takes of it, repeats counted) and ``copies``.  Texts without
    words, null ones included, have size 0 and keep their whole copies only.  Repeated rows are
    decided each on its own.  A null source is a source.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    # A null source needs a key that groups and joins; the prefix keeps it apart from all names.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        word_count().alias("size")).checkpoint()
    targets = (source_targets(sizes, weights, total_share, most_copies)
               .select(key.alias("source_key"), "source_size", "n_docs", F.coalesce("target", F.lit(0.0)).alias("target"))
               .checkpoint())
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(ratio + 1e-12).cast("int")
    planned = (sizes.withColumn("source_key", key).join(targets, "source_key")
               .withColumn("copies", whole).withColumn("share", _settled(F.greatest(ratio - whole, F.lit(0.0)))))
    exact = (F.col("size") == 0) | F.col("share").isin(0.0, 1.0)
    item = F.struct("doc_id", "size", "copies", "share")
    groups = F.ceil(F.col("n_docs") / GROUP_ROWS)
    level = _round_groups(planned.filter(~exact).select(
        "source_key", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), groups).alias("slot"), item.alias("item"))).checkpoint()
    decided = [planned.filter(exact).select("source_key", item.alias("item"))]
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    slots = math.ceil(largest / GROUP_ROWS)
    while True:
        decided.append(level.select("source_key", F.explode("state.done").alias("item")))
        left = level.filter(F.col("state.held").isNotNull()).select("source_key", "slot", F.col("state.held").alias("item"))
        if slots <= 1:
            break
        slots = math.ceil(slots / GROUP_ROWS)
        level = _round_groups(left.withColumn("slot", F.floor(F.col("slot") / GROUP_ROWS))).checkpoint()
    decided.append(left.select("source_key", "item"))  # one a source, its share rounded to the nearest
    rows = decided[0]
    for part in decided[1:]:
        rows = rows.unionByName(part)
    copies = F.col("item.copies") + F.when(F.col("item.size") > 0, F.round("item.share")).otherwise(F.lit(0)).cast("int")
    return (rows.select("source_key", "item.doc_id", "item.size", copies.alias("copies")).join(targets, "source_key")
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def take_copies(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``decisions(doc_id, copies)`` says.

    Rows that share a ``doc_id`` all follow the largest number of copies decided for it.
    """
    copies = decisions.groupBy("doc_id").agg(F.max("copies").alias("__copies")).filter("__copies > 0")
    return (docs.join(copies, "doc_id")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every document in the ``documents`` table that bring its sources to their targets."""
    return mix_sources(load(spark, data_dir, "documents"))
