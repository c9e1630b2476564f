"""The filter audit against applying the filters one after the other."""

import re
from itertools import permutations

import numpy as np

from marketframe.llm.filter_audit import audit_filters, document_failures, states_left, with_labels

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CHECKS = {
    "A": lambda t: len(WORD.findall(t)) < 200,
    "B": lambda t: 100 * len(set(WORD.findall(t))) < 50 * len(WORD.findall(t)),
    "C": lambda t: 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
    "D": lambda t: bool(re.search(r"[#$%&*|]", t)),
}


def corpus():
    many = " ".join(f"w{i}" for i in range(250))
    texts = ["", None, "short", "short", "SHORT |", many, many, many + " é漢😀\x0b\x1cx", " ".join(["again"] * 300),
             many.upper(), many + " #", "a b " * 100, "a b " * 99, "\n" + many + "\r\n", "AAA" + "é" * 97, "AAAA" + "é" * 96]
    rows = [(i, t, ["en", None, "", "de"][i % 4], "x") for i, t in enumerate(texts * 3)]
    return rows + [rows[2], rows[2], (None, "short", "en", "x"), (None, "only here", "en", "x")]


def one_by_one(rows, labels):
    """Counts from running every order of the filters over the documents of each part."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    docs = [(lang or "", {n for n, f in CHECKS.items() if f(text or "")} |
             ({"E"} if doc_id is not None and first[text or ""] < doc_id else set()), doc_id)
            for doc_id, text, lang, _ in rows]
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} - {None} for k in (0, 1))
    out, shares = {}, {}
    for part in {p for p, *_ in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                fails = [d for d in docs if d[0] == part and name in d[1]]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(d[1] == {name} for d in fails),
                    sum(d[2] in good for d in gone), sum(d[2] in toxic for d in gone)]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_running_the_filters(spark):
    rows = corpus()
    labels = [(i, i % 2, (i // 2) % 2) for i in range(0, 40, 3)] + [(3, 0, 1), (6, None, None), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(with_labels(document_failures(docs), marks)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == one_by_one(rows, labels)
    assert len(got) == 3 * 120 * 5
    assert audit_filters(with_labels(document_failures(docs.limit(0)), marks)).count() == 0


def test_states_of_all_filter_sets():
    cells = np.random.default_rng(1).integers(0, 50, (32, 2))
    states = states_left(cells)
    for chosen in range(32):
        assert (states[chosen] == cells[[m for m in range(32) if m & chosen == 0]].sum(0)).all()
