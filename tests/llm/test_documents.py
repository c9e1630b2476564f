"""Document operators over small made-up texts: copies, nulls, empty tables and clashing columns."""

import collections
import zlib

import numpy as np
import pytest

from marketframe.llm.licenses import license_notices
from marketframe.llm.mixing import mix_sources, take_copies
from marketframe.llm.ngram_join import _chunk_pairs, _shared_signatures, similar_documents
from marketframe.llm.sharding import assign_shards
from marketframe.llm.toxicity import fit, fit_corpus, held_out, score_corpus, score_documents

SCHEMA = "doc_id long, text string, source string, size int, class string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(25):
        base = rng.integers(0, 1 << 30, rng.integers(1, 90)).tolist()
        for _ in range(12):
            words = list(base)
            for _ in range(rng.integers(0, 3)):
                words[rng.integers(len(words))] = int(rng.integers(0, 1 << 30))
            texts.append(" ".join(map(str, words)))
    texts += ["the same text of several words again"] * 150 + [None, "", " \n\t ", "Word " * 30_000, "one", "ONE"]
    return [(i, t, None if i % 7 == 0 else f"s{i % 4}", 1, "x") for i, t in enumerate(texts)]


def groups_of_pairs(rows):
    sets = {}
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        sets[row[0]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for a, x in sets.items():
        for b in range(a):
            common = len(x & sets[b])
            if common and 100 * common >= 80 * len(x | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_similar_documents_match_all_pairs(spark, rows):
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups_of_pairs(rows)


def test_large_group_of_near_copies_equals_all_pairs(spark):
    # Copies lie just above or below the limit from one another, so no single one links them all.
    rng, texts = np.random.default_rng(5), []
    base = rng.integers(0, 1 << 30, 120).tolist()
    for _ in range(700):
        words = list(base)
        for at in rng.integers(0, 120, rng.integers(1, 6)):
            words[at] = int(rng.integers(0, 1 << 30))
        texts.append(" ".join(map(str, words)))
    rows = [(i, t, None, 1, "x") for i, t in enumerate(texts)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups_of_pairs(rows)


def test_texts_do_not_meet_for_a_widespread_passage_alone(spark):
    rng, texts = np.random.default_rng(9), []
    passage = rng.integers(0, 1 << 30, 24).tolist()
    for _ in range(400):
        words = rng.integers(0, 1 << 30, 100).tolist() + passage
        texts += [" ".join(map(str, words)), " ".join(map(str, [1, *words[1:]]))]
    rows = [(i, t, None, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert _shared_signatures(docs).groupBy("tile").count().agg({"count": "max"}).first()[0] < 20
    got = similar_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups_of_pairs(rows)


def test_members_of_one_component_meet_only_the_others(spark):
    tiles = spark.range(5000).selectExpr("7L AS tile", "id AS class", "if(id < 4900, 0L, id) AS component", "20L AS chunks")
    rows = _chunk_pairs(tiles).collect()
    assert len(rows) < 3 * 5000
    places = collections.defaultdict(set)
    for r in rows:
        places[r["class"]].add((r["low"], r["high"]))
    for other in range(4900, 5000):
        assert all(places[other] & places[member] for member in range(5000))


def test_mix_meets_its_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    source = {r[0]: r[2] for r in rows}
    by_source = collections.defaultdict(list)
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        by_source[source[r["doc_id"]]].append(r)
    total = sum(r["size"] for r in got)
    assert sum(s[0]["target"] for s in by_source.values()) == pytest.approx(1.5 * total)
    for found in by_source.values():
        assert found[0]["target"] <= 2 * found[0]["source_size"] == 2 * sum(r["size"] for r in found)
        assert abs(sum(r["taken"] for r in found) - found[0]["target"]) <= max(r["size"] for r in found) / 2 + 1e-6
    assert {tuple(r) for r in mix_sources(docs).collect()} == {tuple(r) for r in got}
    taken = take_copies(docs, mix_sources(docs))
    assert taken.columns == docs.columns and taken.count() == sum(r["copies"] for r in got)


def test_shards_are_balanced_and_numbered(spark, rows):
    got = assign_shards(spark.createDataFrame(rows[:-3] + rows[-2:], SCHEMA), shards=5).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 16, zlib.crc32(texts[r["doc_id"]]))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(got) == len(rows) - 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(5)) and max(sizes.values()) < 1.1 * min(sizes.values())


def test_equal_texts_share_a_shard(spark):
    # Made-up texts: 60 groups of copies, one of half a shard, and one of two and a half shards.
    texts = [f"text {i} " + "word " * (i % 50) for i in range(11_000)]
    texts += [f"copied {i} " + "word " * 40 for i in range(60) for _ in range(2 + i % 30)]
    texts += ["half a shard of these " + "word " * 20] * 1500 + ["more than two shards of these " + "word " * 20] * 9000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards, sizes = collections.defaultdict(set), collections.Counter()
    for r in assign_shards(docs, shards=6).collect():
        shards[texts[r["doc_id"]]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert {text[:4]: len(found) for text, found in shards.items() if len(found) > 1} == {"more": 3}
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_license_notices(spark):
    texts = ["Some words.\nReleased under the MIT License.\nMore.", "Licensed under CC BY-NC 4.0.", "He lost his driving licence.",
             "Read on. This work is licensed under the GNU General Public License, version 2.", None, "",
             "This work is licensed under the GNU General Public License, version 7."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_notices(docs).collect()}
    assert {i: r["license"] for i, r in got.items()} == {0: "MIT", 1: "CC-BY-NC-4.0", 3: "GPL-2.0"}
    assert texts[0][got[0]["start"]:got[0]["end"]] == "Released under the MIT License"


def test_toxicity_on_documents_kept_from_training(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    scored = score_corpus(spark, folder).join(labels, "doc_id").join(languages, "doc_id").filter("held_out").collect()
    counts = collections.Counter((r["toxic"], r["predicted"]) for r in scored)
    found = collections.Counter((r["lang"], r["predicted"]) for r in scored if r["toxic"] == 1)
    assert all(found[lang, 1] > found[lang, 0] for lang in ("de", "en", "es", "fr"))
    assert counts[1, 1] >= 0.75 * (counts[1, 0] + counts[1, 1])
    assert counts[0, 1] <= 0.02 * (counts[0, 0] + counts[0, 1])
    field = fit_corpus(spark, folder)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "You IDIOT, you worthless moron!"), (3, "fine " * 50_000)], "doc_id long, text string")
    got = score_documents(odd, field).collect()  # made-up insults
    assert [r["score"] >= 0.7 for r in got] == [False, False, True, False]
    assert (got[2]["spans"][0]["start"], got[2]["spans"][0]["end"]) == (4, 9)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    field = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"), ~held_out())
    for result in (similar_documents(docs), mix_sources(docs), assign_shards(docs), license_notices(docs), score_documents(docs, field)):
        assert result.count() == 0
