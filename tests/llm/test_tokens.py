"""Encoders against the libraries whose ids they must give, file round trips, and tool calls."""

import hashlib
import json
import random
import zlib

import numpy as np
import pytest
import sentencepiece

from marketframe.llm.pieces import PieceCodec, decode_documents, encode_documents, piece_digests
from marketframe.llm.tables import tokenizer_bytes
from marketframe.llm.token_files import WordTokenizer, pack, read_documents, read_ids, unpack, word_tokenizer, write_tokens
from marketframe.llm.tool_calls import link_tool_calls

LETTERS = "aab 's're I'LL \n\t\x0b\x1c\x85　éΣσAZ09<|endoftext|>▁.,!漢😀"


def texts(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(LETTERS) for _ in range(draw.randint(0, 40))) for _ in range(n)]


def test_pieces_equal_the_library(spark):
    model = tokenizer_bytes("piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    for text in [*texts(5000, 1), "x" * 20_000]:
        ids = library.encode(text)
        assert own.encode(text).tolist() == ids and own.decode(ids) == library.decode(ids)
    rows = [(1, "A text of words", "x"), (1, "A text of words", "x"), (2, None, "x"), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_documents(docs, model)
    assert sorted((r["doc_id"], r["text"]) for r in decode_documents(encoded, model).collect()) == [
        (1, rows[0][1]), (1, rows[0][1]), (2, ""), (3, "")]
    digests = {r["doc_id"]: r for r in piece_digests(docs, model).collect()}
    ids = ",".join(map(str, library.encode(rows[0][1])))
    assert digests[1]["ids_sha256"] == hashlib.sha256(ids.encode()).hexdigest() and digests[2]["n_tokens"] == 0
    assert piece_digests(docs.limit(0), model).count() == 0


def test_packing_round_trip():
    draw = np.random.default_rng(0)
    for bits in (1, 3, 8, 11, 16, 17, 32):
        for n in (0, 1, 7, 8, 9, 1000):
            ids = draw.integers(0, 1 << bits, n, dtype=np.uint64).astype(np.uint32)
            packed = pack(ids, bits)
            assert len(packed) == -(-n * bits // 8)
            assert (unpack(packed, bits, 0, n) == ids).all() and (unpack(packed, bits, n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_token_files_hold_the_library_ids(spark, tmp_path):
    model = tokenizer_bytes("word_bpe_49k.json")
    plain = WordTokenizer(model).tokenizer
    rows = [*enumerate(texts(400, 2)), (400, None), (401, "word " * 40_000), (401, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = str(tmp_path / "tokens")
    write_tokens(docs, path, lambda t: word_tokenizer(model).encode(t), 49_408)
    got = read_documents(spark, path).sort("start").collect()
    ids = {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids.setdefault(doc_id, []).append(np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4"))
    want = [(doc_id, part) for doc_id, parts in ids.items() for part in parts]
    assert [(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got] == [(d, len(p), zlib.crc32(p)) for d, p in want]
    corpus = np.concatenate([p for _, p in want])
    assert [r["start"] for r in got] == [0, *np.cumsum([len(p) for _, p in want])[:-1]]
    assert (read_ids(spark, path, 100, len(corpus) - 50) == corpus[100:-50]).all()


@pytest.fixture(scope="module")
def linked(spark):
    # Made-up calls: c needs b, which needs a; d and e wait for each other.
    calls = spark.createDataFrame([
        (1, 1, "c", "add", '{"y": 2, "x": 1}', ["b"]), (1, 2, "b", "add", '{"x":"one"}', ["a", "unknown"]),
        (1, 3, "a", "add", '{ "x" : 1, "z": [] }', []), (1, 3, "a", "add", '{ "x" : 1, "z": [] }', []),
        (2, 1, "d", "add", "{}", ["e"]), (2, 2, "e", "sub", "no json", ["d"]), (2, 3, None, "add", None, None)],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "3"), (1, "b", "4"), (1, "c", "5"), (1, "c", "5"), (2, None, "6")],
                                    "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("add", [("x", "integer", True), ("y", "integer", False)])],
                                  "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = link_tool_calls(calls, results, tools).collect()
    assert [(r["conv_id"], r["call_id"], r["message"]) for r in rows if r["problems"] == ["result without a call"]] == [
        (2, None, '{"result":"6"}')]
    return {r["call_id"]: r for r in rows if r["problems"] != ["result without a call"]}


def test_tool_calls(linked):
    assert len(linked) == 6
    assert {k: r["position"] for k, r in linked.items()} == {"a": 1, "b": 2, "c": 3, "d": None, "e": None, None: None}
    assert {k: r["problems"] for k, r in linked.items()} == {
        "a": ["unknown z"], "b": ["not integer: x"], "c": [], "d": ["missing x", "no result"],
        "e": ["arguments are no JSON object", "no result"], None: ["arguments are no JSON object", "no result"]}
    assert linked["c"]["message"] == '{"arguments":{"x":1,"y":2},"id":"c","name":"add","result":"5"}'
    assert json.loads(linked["e"]["message"])["arguments"] == {"arguments": "no json"}


def test_every_result_is_kept_in_its_chat(spark):
    # Made-up chats that both number their calls from 1.
    calls = spark.createDataFrame([(1, 1, "call_1", "say", "{}", []), (2, 1, "call_1", "say", "{}", ["call_2"]), (2, 2, "call_2", "say", "{}", [])],
                                  "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "call_1", "one"), (2, "call_1", "two"), (2, "call_1", "more"), (2, "call_2", "x"), (1, "call_2", "lost")],
                                    "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("say", [])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    got = [(r["conv_id"], r["position"], r["call_id"], json.loads(r["message"])["result"], r["problems"])
           for r in link_tool_calls(calls, results, tools).collect()]
    assert sorted(got, key=lambda r: (r[0], r[1] or 9)) == [
        (1, 1, "call_1", "one", []), (1, None, "call_2", "lost", ["result without a call"]), (2, 1, "call_2", "x", []),
        (2, 2, "call_1", "more", ["several results"]), (2, 3, "call_1", "two", ["several results"])]
