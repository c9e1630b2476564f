"""Documents packed into sequences of one length, by patterns of few documents.

How documents go together depends only on how many there are of each length, so the plan is made
from a histogram and costs the same for any corpus:

* All patterns of one to three lengths that fill a sequence exactly are enumerated.
* How often each pattern repeats is fitted to the histogram by non-negative least squares, and
  rounded up in the order of the fit as far as documents are left.
* Documents left over go, longest first, where they leave the least room.

The plan is a list of *slots*: runs of sequences that take a document of one length at one offset.
The n-th document of a length gets the n-th place in the slots of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.tables import load, text_chunks, tokenizer_bytes
from marketframe.llm.token_files import word_tokenizer
from marketframe.operators.stats import running_total
from marketframe.session import checkpoint_root

ROOM = 2048
END_ID = 0
FIT_STEPS = 200


def full_patterns(lengths: np.ndarray, room: int) -> np.ndarray:
    """All ascending triples from ``lengths`` that add up to ``room``; 0 stands for no document."""
    known = np.zeros(room + 1, bool)
    known[lengths] = known[0] = True
    values, found = np.flatnonzero(known), []
    for low in values[3 * values <= room]:
        middle = values[(values >= low) & (2 * values <= room - low)]
        middle = middle[known[room - low - middle]]
        found.append(np.stack([np.full(len(middle), low), middle, room - low - middle], axis=1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats of each pattern, none negative, whose lengths come nearest to ``counts`` by least squares.

    A length weighs as much as its tokens, since short documents left over cost less room.  Each step
    scales a repeat by the ratio of the wanted to the present fit, which never turns a repeat negative
    and never widens the distance.
    """
    weights = np.arange(len(counts)) / len(counts)
    goal = (weights * counts)[patterns].sum(axis=1)
    repeats = np.full(len(patterns), counts.sum() / max(1, 3 * len(patterns)))
    for _ in range(FIT_STEPS):
        present = weights * np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(counts))
        repeats *= goal / np.maximum(present[patterns].sum(axis=1), 1e-12)
    return repeats


def plan_slots(counts: np.ndarray, room: int = ROOM) -> np.ndarray:
    """Where documents go; ``counts[n]`` is the number of documents of length ``n``, up to ``room``.

    Returns rows of length, first sequence, number of sequences and offset, by ascending length.
    Together they hold every document once.
    """
    left = counts.astype(np.int64).copy()
    slots: list[tuple[int, int, int, int]] = []
    sequences = 0
    if left.any():
        patterns = full_patterns(np.flatnonzero(left), room)
        repeats = fit_repeats(patterns, left)
        order = np.argsort(-repeats, kind="stable")
        for lengths, wish in zip(patterns[order].tolist(), np.ceil(repeats[order]).astype(np.int64).tolist()):
            used = [n for n in lengths if n]
            times = min(wish, *(int(left[n]) // used.count(n) for n in used))
            if times > 0:
                offset = 0
                for n in reversed(used):
                    slots.append((n, sequences, times, offset))
                    left[n] -= times
                    offset += n
                sequences += times
    slots += _best_fit(left, room, sequences)
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def _best_fit(left: np.ndarray, room: int, sequences: int) -> Iterator[tuple[int, int, int, int]]:
    """Slots for the documents ``left``, the longest first, each where it leaves the least room.

    Sequences filled alike are one run, so the work depends on the lengths, not on the documents.
    """
    open_runs: list[list[tuple[int, int]]] = [[] for _ in range(room + 1)]  # by free room: first sequence, number
    for length in np.flatnonzero(left)[::-1].tolist():
        count, free = int(left[length]), length
        while count:
            while free <= room and not open_runs[free]:
                free += 1
            if free > room:
                fresh = -(-count // (room // length))
                open_runs[room].append((sequences, fresh))
                sequences += fresh
                free = room
            first, number = open_runs[free].pop()
            times = min(count, number)
            if number > times:
                open_runs[free].append((first + times, number - times))
            yield length, first, times, room - free
            open_runs[free - length].append((first, times))
            count -= times
            free = length


def cut_documents(docs: DataFrame, encode: Callable[[list[bytes]], list[np.ndarray]], room: int = ROOM,
                  end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """The token ids of ``docs(doc_id, text)``, ``end_id`` after each document, in pieces of up to ``room``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and, if kept, ``ids``.
    Only documents longer than ``room`` have several pieces.  A null text counts as empty and holds
    the end id alone.  Repeated rows stay apart.  Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            rows, parts = [], []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), room)):
                    parts.append(ids[start:start + room])
                    rows.append((doc_id, piece, start, len(parts[-1]), zlib.crc32(parts[-1])))
            out = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            if keep_ids:
                ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
                out.append(pa.ListArray.from_arrays(ends, np.concatenate(parts).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(out, names[:len(out)])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
                             + (", ids array<int>" if keep_ids else ""))


def pack_pieces(pieces: DataFrame, room: int = ROOM) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``room``.

    The pieces of a sequence follow one another from offset 0 without gaps and never exceed
    ``room``.  Pieces of one length are told apart by ``doc_id`` and ``piece`` first, so equal tables
    are packed alike.  An empty table stays empty.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    counts = np.zeros(room + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``room`` rows
        counts[row["length"]] = row["count"]
    slots = plan_slots(counts, room)
    starts = np.cumsum(slots[:, 2]) - slots[:, 2]
    shared = pieces.sparkSession.sparkContext.broadcast((starts, slots))

    @F.pandas_udf("sequence_id long, offset long")
    def place(rank: pd.Series) -> pd.DataFrame:
        starts, slots = shared.value
        at = np.searchsorted(starts, rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 1] + rank.to_numpy() - starts[at], "offset": slots[at, 3]})

    ranked = running_total(pieces.withColumn("__one", F.lit(1)), ["length", "doc_id", "piece", "__row"], "__one", "__rank")
    return ranked.withColumn("__place", place("__rank")).select("*", "__place.*").drop("__row", "__one", "__rank", "__place")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of each sequence, from packed pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table lies in sequences of ``ROOM`` tokens."""
    shared = spark.sparkContext.broadcast(tokenizer_bytes("word_bpe_49k.json"))
    pieces = cut_documents(load(spark, data_dir, "documents"), lambda texts: word_tokenizer(shared.value).encode(texts),
                           keep_ids=False)
    return pack_pieces(pieces)
