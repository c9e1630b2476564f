"""Token-id files: every id takes the fewest bits that the vocabulary needs.

A written corpus has two Parquet tables in its folder.  ``blocks`` holds the ids, in the order of
the documents' ids: a row is a block of whole documents, packed at one fixed width, with the
documents' ids and ends.  ``index`` says at which id of the corpus each block starts, so any range
of ids is found by reading a few blocks, and id ``i`` of a block lies at bit ``i * bits``.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.llm.tables import load, text_chunks, tokenizer_bytes
from marketframe.session import work_dir

BLOCK_IDS = 1 << 16
END_ID = 1
WORDS_KEPT = 400_000
LONGEST_KEPT = 64
# Letters whose lower case and composed form are plain: A-Z, a-z and those of Latin-1.
LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch
MARKS = b".,;:!?#$%&*+-=/()[]{}<>|@^_~"
# Byte-level vocabularies write bytes that are no visible Latin-1 characters as characters from 256 on.
_hidden = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(_hidden)}
BLOCK_SCHEMA = ("part long, block int, n_ids long, bits int, doc_ids array<long>, ends array<long>, packed binary")


def id_bits(vocabulary: int) -> int:
    """Bits that the ids 0 to ``vocabulary`` - 1 need."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each, the lowest bit first.  Eight ids fill ``bits`` whole bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = rows[:, k] << np.uint64(shift)
        for j in range(-(-(shift + bits) // 8)):
            out[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()[:-(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` - 1 of a block, reading only the bytes that hold them."""
    first, last = start // 8, -(-stop // 8)
    raw = np.frombuffer(packed, np.uint8)[first * bits:last * bits]
    rows = np.zeros((last - first) * bits, np.uint8)
    rows[:len(raw)] = raw
    rows = rows.reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for j in range(-(-(shift + bits) // 8)):
            value |= rows[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - 8 * first:stop - 8 * first]


class WordTokenizer:
    """The tokenizers library behind a memory of words.

    Only for vocabularies that lower-case, drop white space and keep letters apart from marks before
    merging.  There the ids of a text are those of its words one after the other, a word's closing
    marks have ids of their own, and each different word needs merging once.  Words met lately stay
    in memory: once ``WORDS_KEPT`` are new, those not met since the last such time are dropped.
    """

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        # Spark's tasks fill all cores already; more threads in each only wait for one another.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(model.decode())
        self.merges = self.tokenizer.model
        for text, words in (("a a", "a a"), (" a\n\ta ", "a a"), ("A\u00c9b.,", "a\u00e9b .,"), ("\u00e9ts!?", "\u00e9ts !?")):
            if self.ids(text) != [i for word in words.split() for i in self.ids(word)]:
                raise ValueError("this vocabulary does not encode words and their marks apart")
        self.words = WordMemory(self)

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def merged(self, letters: str) -> list[int]:
        """Ids of lower-case letters, which need no cutting and go straight to the merges."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [token.id for token in self.merges.tokenize(letters)]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each UTF-8 text, cut at ASCII white space."""
        look = self.words.__getitem__
        # Special tokens are written in lower case, so a text that may hold one is left as it is.
        lower = (text if b"<|" in text else text.lower() for text in texts)
        return [np.frombuffer(b"".join(map(look, text.split())), np.uint32) for text in lower]


class WordMemory(dict):
    """Ids by word, as bytes; a word that is not there is encoded when it is asked for."""

    def __init__(self, tokenizer: WordTokenizer):
        super().__init__()
        self.tokenizer, self.earlier = tokenizer, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            letters = word.rstrip(MARKS)
            text = letters.decode()
            if not LETTERS(text):
                ids = array("I", self.tokenizer.ids(word.decode())).tobytes()
            elif len(letters) == len(word) and text == (lower := text.lower()):
                ids = array("I", self.tokenizer.merged(lower)).tobytes()
            else:
                ids = self[text.lower().encode()] + (self[word[len(letters):]] if len(letters) < len(word) else b"")
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids


_tokenizers: dict[int, WordTokenizer] = {}


def word_tokenizer(model: bytes) -> WordTokenizer:
    """The tokenizer of a vocabulary, built once in each process."""
    key = zlib.crc32(model)
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(model)
    return _tokenizers[key]


def write_tokens(docs: DataFrame, path: str, encode: Callable[[list[bytes]], list[np.ndarray]], vocabulary: int,
                 end_id: int = END_ID) -> None:
    """Write the ids of ``docs(doc_id, text)`` in ascending ``doc_id`` order, ``end_id`` after each document.

    ``encode`` turns UTF-8 texts into id arrays.  A null text counts as empty.  Repeated rows are
    written as often as they occur.  A document is never split between blocks.
    """
    bits = id_bits(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, doc_ids, found, size = None, 0, [], [], 0

        def flush() -> pa.RecordBatch:
            ends = np.cumsum([len(ids) for ids in found])
            packed = pack(np.concatenate(found), bits)
            row = {"part": part, "block": block, "n_ids": int(ends[-1]), "bits": bits, "doc_ids": doc_ids,
                   "ends": ends.tolist(), "packed": packed}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in text_chunks(batches):
            texts = [b"" if t is None else t.encode() for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                part = doc_id if part is None else part
                doc_ids.append(doc_id)
                found.append(np.append(ids, np.uint32(end_id)))
                size += len(found[-1])
                if size >= BLOCK_IDS:
                    yield flush()
                    block, doc_ids, found, size = block + 1, [], [], 0
        if found:
            yield flush()

    arrow = pa.schema([("part", pa.int64()), ("block", pa.int32()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                       ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(f"{path}/blocks")
    # A part is named for its first document, so parts in order are documents in order.
    sizes = docs.sparkSession.read.parquet(f"{path}/blocks").select("part", "block", "n_ids")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("part_start")))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.join(parts, "part")
     .withColumn("start", F.col("part_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
     .select("part", "block", "start", "n_ids").write.parquet(f"{path}/index"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each written document, from the files alone.

    ``start`` counts the ids of all documents before it; the checksum is that of the document's
    ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["bits"], 0, row["n_ids"]).astype("<u4")
                ends = np.array(row["ends"], np.int64)
                starts = np.append(0, ends[:-1])
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.record_batch({
                    "part": np.full(len(ends), row["part"], np.int64), "block": np.full(len(ends), row["block"], np.int32),
                    "doc_id": np.array(row["doc_ids"], np.int64), "offset": starts, "n_tokens": ends - starts,
                    "ids_crc32": np.array(crcs, np.int64)})

    found = spark.read.parquet(f"{path}/blocks").mapInArrow(
        documents, "part long, block int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return (found.join(spark.read.parquet(f"{path}/index").drop("n_ids"), ["part", "block"])
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def read_ids(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` - 1 of the corpus; only the blocks that hold them are read."""
    near = (spark.read.parquet(f"{path}/index")
            .filter((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)).drop("n_ids"))
    rows = near.join(spark.read.parquet(f"{path}/blocks"), ["part", "block"]).sort("start").collect()
    parts = [unpack(r["packed"], r["bits"], max(0, start - r["start"]), min(r["n_ids"], stop - r["start"])) for r in rows]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def write_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of the ``documents`` table and describe each document as read back."""
    model = tokenizer_bytes("word_bpe_49k.json")
    spec = json.loads(model)
    size = 1 + max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    shared = spark.sparkContext.broadcast(model)
    path = work_dir(spark, "tokens")
    write_tokens(load(spark, data_dir, "documents"), path, lambda texts: word_tokenizer(shared.value).encode(texts), size)
    return read_documents(spark, path)
