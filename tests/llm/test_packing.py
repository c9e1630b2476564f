"""Packed sequences against the tokenizer, and plans against the fewest sequences that could do."""

import zlib

import numpy as np
import pytest

from marketframe.llm.packing import cut_documents, fit_repeats, full_patterns, pack_pieces, packed_sequences, plan_slots
from marketframe.llm.tables import tokenizer_bytes
from marketframe.llm.token_files import WordTokenizer, word_tokenizer


def used_rooms(slots, room):
    """Tokens in each sequence; fails where documents of a sequence overlap or leave gaps."""
    places = sorted((first + i, offset, length) for length, first, times, offset in slots.tolist() for i in range(times))
    filled = {}
    for sequence, offset, length in places:
        assert filled.get(sequence, 0) == offset
        filled[sequence] = offset + length
    assert max(filled.values(), default=0) <= room
    return list(filled.values())


def best_fit(counts, room):
    """Number of sequences when each document, the longest first, goes where it leaves the least room."""
    free = np.zeros(room + 1, int)
    for length in np.repeat(np.arange(room + 1), counts)[::-1]:
        near = length + int(np.argmax(free[length:] > 0))
        if free[near]:
            free[near] -= 1
        else:
            near = room
        free[near - length] += 1
    return int(free.sum())


@pytest.mark.parametrize("seed", range(6))
def test_plans_hold_every_document_once(seed):
    draw, room = np.random.default_rng(seed), 60
    counts = np.append(0, draw.integers(0, [3, 40, 900][seed % 3], room)) * (draw.random(room + 1) < [0.3, 1][seed % 2])
    slots = plan_slots(counts, room)
    assert (np.bincount(slots[:, 0], slots[:, 2], room + 1) == counts).all()
    filled = used_rooms(slots, room)
    assert len(filled) <= 1.02 * best_fit(counts, room) + 1


def test_short_documents_alone_still_fill_sequences():
    counts = np.zeros(101, int)
    counts[[3, 7]] = 5000, 1
    assert len(used_rooms(plan_slots(counts, 100), 100)) == 152
    assert len(plan_slots(np.zeros(101, int), 100)) == 0


def test_repeats_come_near_an_exact_cover():
    # 10 sequences of 6 + 4, 5 of 5 + 5 and 7 of 2 + 2 + 6 have exactly these lengths.
    counts = np.array([0, 0, 14, 0, 10, 10, 17, 0, 0, 0, 0])
    patterns = full_patterns(np.flatnonzero(counts), 10)
    assert {tuple(p) for p in patterns.tolist()} == {(0, 4, 6), (0, 5, 5), (2, 2, 6), (2, 4, 4)}
    repeats = fit_repeats(patterns, counts)
    found = np.bincount(patterns.ravel(), np.repeat(repeats, 3), 11)
    assert (repeats >= 0).all() and np.abs(found - counts)[1:].max() < 0.1


def test_packed_sequences_hold_the_library_ids(spark):
    model = tokenizer_bytes("word_bpe_49k.json")
    library = WordTokenizer(model).tokenizer
    rows = [(i, "word " * (7 * i % 90) + "end.", 5) for i in range(300)]
    rows += [(300, None, 1), (301, "", 2), (302, "a b " * 5000, 3), (303, "same text", 4), (303, "same text", 4), (None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4)
    packed = pack_pieces(cut_documents(docs, lambda t: word_tokenizer(model).encode(t), room=128), room=128).cache()
    got = packed.collect()
    want = []
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id, p, s, len(ids[s:s + 128]), zlib.crc32(ids[s:s + 128])) for p, s in enumerate(range(0, len(ids), 128))]
    def key(row):
        return row[0] is not None, row

    assert sorted((tuple(r[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")) for r in got), key=key) == sorted(want, key=key)
    whole = {r["sequence_id"]: r["ids"] for r in packed_sequences(packed).collect()}
    assert sum(map(len, whole.values())) == sum(w[3] for w in want) and max(map(len, whole.values())) <= 128
    assert all(whole[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == r["ids"] for r in got)
    assert len(whole) <= 1.02 * sum(w[3] for w in want) / 128 + 1
    assert pack_pieces(cut_documents(docs.limit(0), lambda t: [], keep_ids=False)).count() == 0
