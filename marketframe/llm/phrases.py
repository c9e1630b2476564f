"""Phrases whose words occur together far more often than apart, from truncated suffix trees.

Every word of a text starts a *suffix*, cut off after three words or at the end of its piece.  The
tree of all suffixes of a language has a node for each phrase, and the suffixes below a node are
the phrase's occurrences.  The tree never exists as a whole:

* Its top holds the *heavy* prefixes: words, and pairs of such words, that start more suffixes than
  one group should hold.  They are counted first.
* All other suffixes are dealt to groups by their shortest prefix that is not heavy, so each
  subtree lies in one group, and a group holds about ``GROUP_SUFFIXES`` of them.
* Each task cuts its texts into suffixes and sends every group the subtrees it found, as sorted
  levels with counts.  A group merges what it gets and reads each phrase's count from its leaves.

Words are known by 64-bit hashes, which take A-Z for a-z, until the best phrases are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.shingles import mix, run_hashes, runs, text_bytes
from marketframe.llm.tables import load, text_chunks
from marketframe.session import checkpoint_root

DEPTH = 3
LEAST = 10
TOP = 2000
COVERED_PERCENT = 50
SCALE = 1_000_000
GROUP_SUFFIXES = 1_000_000
# Larger pieces of text share more of their trees.
TREE_BYTES = 4 << 20
MARKS = 1 << 20
IS_STOP = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
IS_WORD = ~(IS_STOP | np.isin(np.arange(256), list(b" \t")))
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
WORDS = ["w1", "w2", "w3"]


def suffixes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of some texts: a row of ``DEPTH`` word hashes each, 0 after the end of the piece.

    Also the bytes of the texts, and where each suffix's first word starts and ends in them.
    """
    raw, bounds = text_bytes(texts)
    starts, ends = runs(IS_WORD[raw], bounds)
    words = np.maximum(run_hashes(raw, starts, ends), np.uint64(1))
    text = np.searchsorted(bounds, starts, side="right")
    piece = np.cumsum(IS_STOP[raw], dtype=np.int64)[starts] + text if len(starts) else starts
    rows = np.zeros((len(words), DEPTH), np.uint64)
    for k in range(min(DEPTH, len(words))):
        rows[:len(words) - k, k] = np.where(piece[k:] == piece[:len(words) - k], words[k:], 0)
    return rows, raw, starts, ends


def prefix_keys(rows: np.ndarray, salt: int) -> Iterator[np.ndarray]:
    """A 64-bit name for the first word of each row, then the first two, and so on."""
    key = np.full(len(rows), salt, np.int64).view(np.uint64)
    for k in range(rows.shape[1]):
        key = mix(key + rows[:, k] * PLACES[k])
        yield key


def count_rows(rows: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different rows in ascending order, and how often each occurs."""
    counts = np.ones(len(rows), np.int64) if counts is None else counts
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[:len(rows)])
    return rows[first], np.add.reduceat(counts[order], first) if len(first) else counts


def pack_tree(rows: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending rows as a tree: each level holds its nodes' words and numbers of children.

    Nodes that share a parent name it once, so a level is no longer than it has different prefixes.
    """
    parts, size = [np.array([len(rows)], np.int64)], len(rows)
    new = np.zeros(len(rows), bool)
    new[:1] = True
    above = np.zeros(1, np.int64)  # first row of each node of the level above
    for k in range(rows.shape[1]):
        new[1:] |= rows[1:, k] != rows[:-1, k]
        first = np.flatnonzero(new)
        children = np.diff(np.searchsorted(first, np.append(above, size)))
        parts += [children.astype(np.int32), rows[first, k]]
        above = first
    return b"".join(part.tobytes() for part in [*parts, counts.astype(np.int64)])


def unpack_tree(tree: bytes, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """The rows and counts that ``pack_tree`` was given."""
    size = int(np.frombuffer(tree, np.int64, 1)[0])
    at, nodes, levels = 8, 1, []
    for _ in range(depth):
        children = np.frombuffer(tree, np.int32, nodes, at)
        at, nodes = at + 4 * nodes, int(children.sum())
        levels = [np.repeat(level, children) for level in levels]
        levels.append(np.frombuffer(tree, np.uint64, nodes, at))
        at += 8 * nodes
    return np.stack(levels, axis=1).reshape(size, depth), np.frombuffer(tree, np.int64, size, at)


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array]]:
    """Each language's name, salt and texts, in pieces of bounded size."""
    for batch in text_chunks(batches, limit=TREE_BYTES):
        parts = batch.column("part").dictionary_encode()
        codes = parts.indices.to_numpy()
        for code, part in enumerate(parts.dictionary.to_pylist()):
            own = np.flatnonzero(codes == code)
            yield part, batch.column("salt")[int(own[0])].as_py(), batch.column("text").take(pa.array(own))


def _count_words(texts: DataFrame) -> DataFrame:
    """``part``, ``salt``, ``w1`` and ``n`` of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, salt, chunk in _by_part(batches):
            words, counts = np.unique(suffixes(chunk)[0][:, 0], return_counts=True)
            yield pa.record_batch({"part": pa.repeat(part, len(words)), "salt": pa.repeat(salt, len(words)),
                                   "w1": words.view(np.int64), "n": counts})

    found = texts.mapInArrow(count, "part string, salt long, w1 long, n long")
    return found.groupBy("part", "salt", "w1").agg(F.sum("n").alias("n"))


def _count_heavy_pairs(texts: DataFrame, heavy: Broadcast) -> DataFrame:
    """``part``, ``salt``, ``w1``, ``w2`` and ``n`` of all pairs of heavy words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, salt, chunk in _by_part(batches):
            rows = suffixes(chunk)[0][:, :2]
            both = is_known(next(prefix_keys(rows, salt)), heavy.value)
            both = both & np.append(both[1:], False) & (rows[:, 1] > 0)
            pairs, counts = count_rows(rows[both])
            yield pa.record_batch({"part": pa.repeat(part, len(pairs)), "salt": pa.repeat(salt, len(pairs)),
                                   "w1": pairs[:, 0].view(np.int64), "w2": pairs[:, 1].view(np.int64), "n": counts})

    found = texts.mapInArrow(count, "part string, salt long, w1 long, w2 long, n long")
    return found.groupBy("part", "salt", "w1", "w2").agg(F.sum("n").alias("n"))


def is_known(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are among the ascending ``known`` ones."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _names(prefixes: DataFrame, words: list[str]) -> np.ndarray:
    """The ascending names of some prefixes, as ``prefix_keys`` gives them."""
    table = prefixes.select("salt", *words).toArrow()
    key = table["salt"].to_numpy().view(np.uint64)
    for word, place in zip(words, PLACES):
        key = mix(key + table[word].to_numpy().view(np.uint64) * place)
    return np.sort(key)


def count_phrases(texts: DataFrame, least: int = LEAST, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame, int]:
    """All phrases of one to three words in ``texts(part, text)`` that occur ``least`` times or more.

    Returns them as ``part``, ``w1`` to ``w3`` (word hashes, 0 for none) and ``n``; then the number of
    words of each ``part`` as ``total``; then the count beyond which a prefix is heavy.  At most one
    prefix of each depth in that many words can be heavy, and only heavy prefixes and the parts with
    several groups are sent to every task.
    """
    spark = texts.sparkSession
    texts = texts.select("part", F.xxhash64("part").alias("salt"), "text")
    limit = max(least, group_suffixes // 8)
    words = _count_words(texts).checkpoint()
    totals = words.groupBy("part").agg(F.sum("n").alias("total"))
    groups = {r["part"]: -(-r["total"] // group_suffixes) for r in totals.filter(F.col("total") > group_suffixes).collect()}
    heavy = words.filter(F.col("n") > limit)
    first = spark.sparkContext.broadcast(_names(heavy, WORDS[:1]))
    heavy_pairs = _count_heavy_pairs(texts, first).filter(F.col("n") > limit).checkpoint()
    second = spark.sparkContext.broadcast(_names(heavy_pairs, WORDS[:2]))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, salt, chunk in _by_part(batches):
            rows, counts = count_rows(suffixes(chunk)[0])
            one, two, three = prefix_keys(rows, salt)
            key = np.where(is_known(one, first.value), np.where(is_known(two, second.value), three, two), one)
            group = (key % np.uint64(groups.get(part, 1))).astype(np.int64)
            order = np.argsort(group, kind="stable")
            found, at = np.unique(group[order], return_index=True)
            trees = [pack_tree(rows[own], counts[own]) for own in np.split(order, at[1:])] if len(order) else []
            yield pa.record_batch({"part": pa.repeat(part, len(found)), "salt": pa.repeat(salt, len(found)), "group": found,
                                   "tree": pa.array(trees, pa.binary())})

    def read(trees: pa.Table) -> pa.Table:
        rows, counts = count_rows(*map(np.concatenate, zip(*(unpack_tree(tree.as_py()) for tree in trees["tree"]))))
        above = [first.value, second.value, np.empty(0, np.uint64)]  # prefixes with suffixes in other groups too
        nodes, totals = [], []
        for depth, key in enumerate(prefix_keys(rows, trees["salt"][0].as_py()), 1):
            start = np.flatnonzero(np.append(True, (rows[1:, :depth] != rows[:-1, :depth]).any(axis=1)))
            n = np.add.reduceat(counts, start)
            keep = (n >= least) & (rows[start, depth - 1] > 0) & ~is_known(key[start], above[depth - 1])
            node = rows[start[keep]]
            node[:, depth:] = 0
            nodes.append(node)
            totals.append(n[keep])
        node = np.concatenate(nodes).view(np.int64)
        return pa.table({"part": pa.repeat(trees["part"][0].as_py(), len(node)), **{w: node[:, k] for k, w in enumerate(WORDS)},
                         "n": np.concatenate(totals)})

    trees = texts.mapInArrow(grow, "part string, salt long, group long, tree binary")
    found = trees.groupBy("part", "group").applyInArrow(read, "part string, w1 long, w2 long, w3 long, n long")
    none = F.lit(0).cast("long")
    top = (heavy.select("part", "w1", none.alias("w2"), none.alias("w3"), "n")
           .union(heavy_pairs.select("part", "w1", "w2", none.alias("w3"), "n")))
    return found.union(top).checkpoint(), totals, limit


def _look_up(rows: DataFrame, counts: DataFrame, limit: int, first: str, second: str, out: str) -> DataFrame:
    """Add the count of the phrase of the words ``first`` and ``second``.

    Counts beyond ``limit`` belong to few phrases, which many rows ask for: they are broadcast, and
    the rows that found theirs are spread over all tasks of the join with the others.
    """
    known = counts.select("part", F.col("w1").alias(first), F.col("w2").alias(second), F.col("n").alias("__n"))
    rows = rows.join(F.broadcast(known.filter(F.col("__n") > limit).withColumnRenamed("__n", "__top")), ["part", first, second], "left")
    rows = rows.withColumn("__spread", F.when(F.col("__top").isNull(), F.lit(0)).otherwise(F.xxhash64(*WORDS)))
    rest = known.filter(F.col("__n") <= limit).withColumn("__spread", F.lit(0).cast("long"))
    return (rows.join(rest, ["part", first, second, "__spread"], "left")
            .withColumn(out, F.coalesce("__top", "__n")).drop("__top", "__n", "__spread"))


def score_phrases(phrases: DataFrame, limit: int) -> DataFrame:
    """Phrases of two or more words with the score of their worst cut, without those inside longer ones.

    A phrase that occurs ``n`` times, cut into parts that occur ``l`` and ``r`` times, scores
    ``SCALE * n * n / (l * r)``, rounded down; of equal cuts the first counts.  A phrase is left out
    if a longer one holds it and occurs at least ``COVERED_PERCENT`` as often.
    """
    none = F.lit(0).cast("long")

    def cut(k: int, l1: Column | str, l2: Column | str, r1: Column | str, r2: Column | str) -> Column:
        names = zip((l1, l2, r1, r2), ("l1", "l2", "r1", "r2"))
        return F.struct(F.lit(k).alias("k"), *[(F.col(c) if isinstance(c, str) else c).alias(name) for c, name in names])

    longer = phrases.filter("w3 != 0")
    covers = (longer.select("part", "n", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("held"))
              .groupBy("part", "held.w1", "held.w2").agg(F.max("n").alias("cover")))
    pairs = (phrases.filter("w2 != 0 and w3 = 0").join(covers, ["part", "w1", "w2"], "left")
             .filter(100 * F.coalesce("cover", none) < COVERED_PERCENT * F.col("n")).drop("cover"))
    cuts = pairs.withColumn("cut", cut(1, "w1", none, "w2", none)).unionByName(longer.withColumn(
        "cut", F.explode(F.array(cut(1, "w1", none, "w2", "w3"), cut(2, "w1", "w2", "w3", none)))))
    counts = phrases.filter("w3 = 0")
    cuts = cuts.select("part", *WORDS, "n", "cut.*")
    cuts = _look_up(_look_up(cuts, counts, limit, "l1", "l2", "l"), counts, limit, "r1", "r2", "r")
    # Whole decimals, as products of counts can pass 64 bits.
    whole = {c: F.col(c).cast("decimal(16,0)") for c in ("n", "l", "r")}
    cuts = (cuts.withColumn("above", (whole["n"] * whole["n"] * F.lit(SCALE).cast("decimal(7,0)")).cast("decimal(38,0)"))
            .withColumn("below", (whole["l"] * whole["r"]).cast("decimal(38,0)")).withColumn("score", F.expr("above div below")))
    worst = F.min(F.struct("score", "k", "l", "r")).alias("worst")
    return cuts.groupBy("part", *WORDS, "n").agg(worst).select("part", *WORDS, "n", "worst.l", "worst.r", "worst.score")


def _word_texts(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``word`` and ``name`` (its letters, A-Z as a-z) of the hashes in ``words(word)``.

    A table of ``MARKS`` bits leaves out most other words where texts are read; a join drops the rest.
    """
    wanted = np.zeros(MARKS, bool)
    wanted[words.select(F.col("word").bitwiseAND(F.lit(MARKS - 1)).alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(shared.value).view(bool)
        for batch in text_chunks(batches):
            rows, raw, starts, ends = suffixes(batch.column("text"))
            hit = np.flatnonzero(asked[rows[:, 0] & np.uint64(MARKS - 1)])
            found, at = np.unique(rows[hit, 0], return_index=True)
            names = [raw[starts[i]:ends[i]].tobytes().lower().decode() for i in hit[at]]
            yield pa.record_batch({"word": found.view(np.int64), "name": pa.array(names, pa.string())})

    found = texts.select("text").mapInArrow(read, "word long, name string")
    return found.join(words, "word", "left_semi").groupBy("word").agg(F.min("name").alias("name"))


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each part by score and count, and all that tie with the last of them."""
    order = [F.desc("score"), F.desc("n")]
    phrases = phrases.withColumn("__slice", F.pmod(F.xxhash64(*WORDS), F.lit(64)))
    for keys in (["part", "__slice"], ["part"]):  # slices first, so that no task ranks a whole large part
        phrases = phrases.withColumn("__rank", F.rank().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("__rank") <= top)
    return phrases.drop("__slice", "__rank")


def mine_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of two or three words of each language in ``docs(text, lang)``.

    Words are split at spaces and tabs and never joined over marks or line ends.  Returns ``lang``
    (``und`` for null), ``rank`` from 1, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those
    of its two parts), ``n`` (words of the language) and ``score``; equal scores are ordered by ``a``,
    then by the phrase.  Null and empty texts hold no words, repeated rows count as often as they
    occur, and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("part"), F.col("text").cast("string").alias("text"))
    phrases, totals, limit = count_phrases(texts, least, group_suffixes)
    best = _best(score_phrases(phrases, limit), top).checkpoint()
    names = _word_texts(texts, best.select(F.explode(F.array(*WORDS)).alias("word")).filter("word != 0").distinct()).checkpoint()
    for word in WORDS:
        best = best.join(names.select(F.col("word").alias(word), F.col("name").alias(f"{word}_name")), word, "left")
    best = best.withColumn("phrase", F.concat_ws(" ", *[f"{word}_name" for word in WORDS])).join(totals, "part")
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("score"), F.desc("n"), "phrase"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        F.col("part").alias("lang"), "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def mine_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of each language in the ``documents`` table."""
    return mine_phrases(load(spark, data_dir, "documents"))
