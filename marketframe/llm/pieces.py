"""Exact SentencePiece encoding of merge-type models by backtracking, and decoding.

The merge loop of byte-pair encoding leaves the one sequence of pieces in which every two
neighbours are *compatible*: merging their joined text from single characters gives back just
these two.  The encoder therefore walks through the text with the longest piece at each
position (found by an Aho-Corasick automaton), keeps a piece when it is compatible with the
one before it, else tries the next shorter one, and steps back when none is left.  A bit field
of positions from which the rest of the text cannot be encoded keeps the walk linear.

No piece of such a model holds a space mark after another character, so a text splits into
words (each with the spaces before it) that are encoded on their own and remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.tables import load, tokenizer_bytes

SPACE = "▁"
WORD = re.compile(" *[^ \n]+| +|\n")
# Bounds on what an encoder remembers; beyond them it starts afresh.
WORDS_KEPT = 250_000
LONGEST_KEPT = 64
PAIRS_KEPT = 500_000


class PieceCodec:
    """Encoder and decoder of one SentencePiece BPE model with byte fallback.

    ``encode`` gives the ids that the sentencepiece library gives without begin or end ids and
    without sampling; ``decode`` turns ids back into text as the library does.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, trainer = spec.normalizer_spec, spec.trainer_spec
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
            raise ValueError("only BPE models with byte fallback, a space prefix and no normalisation are supported")
        self.pieces = [p.piece for p in spec.pieces]
        self.decimals = [str(i) for i in range(len(self.pieces))]
        self.surfaces = [p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        self.byte_ids = {}
        for i, p in enumerate(spec.pieces):
            if p.type == p.BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                self.surfaces[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == p.CONTROL:
                self.surfaces[i] = b""
            elif p.type == p.UNKNOWN:
                self.surfaces[i] = trainer.unk_surface.encode()
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == p.NORMAL}
        ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == p.NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("a piece holds a space after another character; words cannot be encoded apart")
        self.known = {piece for piece in ids if len(piece) == 1}
        # A piece that merging cannot build never stands in an encoding.
        built = {piece: i for piece, i in ids.items() if self._merge(piece) == [piece]}
        self.automaton = ahocorasick.Automaton()
        for piece, i in built.items():
            self.automaton.add_word(piece, (len(piece) - 1, i))
        self.automaton.make_automaton()
        self.shorter = [-1] * len(self.pieces)
        for piece, i in built.items():
            self.shorter[i] = next((built[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in built), -1)
        self.lengths = [len(piece) for piece in self.pieces]
        self.compatible: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def _merge(self, text: str) -> list[str]:
        """Merge neighbouring symbols, the best-scored result first, the leftmost among equals."""
        parts, score, none = list(text), self.scores.get, float("-inf")
        joined = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > none:
            i = joined.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces gives back these two."""
        key = left << 32 | right
        fits = self.compatible.get(key)
        if fits is None:
            if len(self.compatible) >= PAIRS_KEPT:
                self.compatible.clear()
            a, b = self.pieces[left], self.pieces[right]
            fits = self.compatible[key] = self._merge(a + b) == [a, b]
        return fits

    def _backtrack(self, text: str) -> list[int]:
        """Ids of a text in which every character is a piece."""
        longest = [0] * len(text)
        for end, (before, i) in self.automaton.iter(text):
            longest[end - before] = i  # matches of one start come in rising length
        lengths, shorter, fits = self.lengths, self.shorter, self._fits
        failed = bytearray(len(text) + 1)
        ids: list[int] = []
        at, piece = 0, longest[0]
        while True:
            end = at + lengths[piece]
            if not failed[end] and (not ids or fits(ids[-1], piece)):
                ids.append(piece)
                if end == len(text):
                    return ids
                at, piece = end, longest[end]
                continue
            piece = shorter[piece]
            while piece < 0:
                failed[at] = 1
                piece = ids.pop()
                at -= lengths[piece]
                piece = shorter[piece]

    def _encode_word(self, word: str) -> list[int]:
        """Ids of a run of characters; those outside the vocabulary become their UTF-8 bytes."""
        if self.known.issuperset(word):
            return self._backtrack(word)
        ids: list[int] = []
        for known, run in groupby(word, self.known.__contains__):
            text = "".join(run)
            ids += self._backtrack(text) if known else [self.byte_ids[b] for b in text.encode()]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text as int32; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        words, found = self.words, []
        for word in WORD.findall(" " + text.replace(SPACE, " ")):
            ids = words.get(word)
            if ids is None:
                ids = np.array(self._encode_word(word.replace(" ", SPACE)), np.int32).tobytes()
                if len(word) <= LONGEST_KEPT:
                    if len(words) >= WORDS_KEPT:
                        words.clear()
                    words[word] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.surfaces.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


_codecs: dict[bytes, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each process."""
    key = hashlib.sha256(model).digest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of int) of every document; a null text has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [own.encode(t or "").tolist() for t in part.column("text").to_pylist()]
                yield pa.record_batch({"id": part.column("id"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and the ``text`` that each row's ids stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            texts = [own.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "text": pa.array(texts, pa.string())})

    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document, its number of piece ids and digests of the ids and of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.  A null text counts as
    empty; repeated rows give repeated results; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                ids = own.encode(text.as_py() or "").tolist()
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join(map(own.decimals.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                                   "ids_sha256": pa.array(encoded, pa.string()),
                                   "decoded_sha256": pa.array(decoded, pa.string())})

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts and digests of every document in the ``documents`` table."""
    return piece_digests(load(spark, data_dir, "documents"), tokenizer_bytes("piece_bpe_32k.model"))
