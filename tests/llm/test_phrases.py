"""Collocations against counting every phrase in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketframe.llm.phrases import count_rows, mine_phrases, pack_tree, unpack_tree


def brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= least]
        covered = {q for p in found if len(p) == 3 for q in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[q]}
        rows = []
        for p in set(found) - covered:
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up_texts():
    draw = random.Random(3)
    words = ["the", "The", "of", "a", "new", "york", "CITY", "é", "É", "漢字", "x-y", "in", " ", "'s"]
    weights = [30, 5, 20, 20, 8, 8, 6, 4, 4, 3, 2, 10, 1, 2]
    rows = []
    for i in range(400):
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for w in draw.choices(words, weights, k=draw.randint(0, 40)))
        rows.append((text, ["en", "fr", None, "und"][i % 4]))
    passage = "of new york city in the new york " * 3
    return rows + [(passage, "en")] * 60 + [(None, "en"), ("", "xx"), ("one two", "xx"), ("long " * 30_000, "fr")]


@pytest.mark.parametrize("group_suffixes", [100, 2_000_000])
def test_phrases_equal_brute_force(spark, group_suffixes):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, n int").repartition(5)
    got = mine_phrases(docs, least=10, top=25, group_suffixes=group_suffixes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 25)


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_trees_keep_rows_and_counts():
    rows, counts = count_rows(np.random.default_rng(0).integers(0, 4, (500, 3)).astype(np.uint64))
    assert len(rows) == 64 and counts.sum() == 500
    again, numbers = unpack_tree(pack_tree(rows, counts))
    assert (again == rows).all() and (numbers == counts).all()
