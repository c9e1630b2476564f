"""Vector operators against brute force over made-up vectors, odd ones included."""

import numpy as np
import pytest

from marketframe.llm.near_vectors import near_duplicates
from marketframe.llm.vector_search import TopLists, top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    vectors = [(base[i % 12] + rng.normal(size=16) * 0.12).astype(np.float32).tolist() for i in range(300)]
    rows = [(i, v, i % 3, "x") for i, v in enumerate(vectors)]
    rows += [(300 + i, vectors[0], 0, "x") for i in range(150)]  # a third of the label is one vector
    rows += [(500, None, 0, "x"), (501, [0.0] * 16, 0, "x"), (502, [float("nan")] * 16, 0, "x"),
             (503, vectors[0], None, "x"), (504, [None] + [1.0] * 15, 0, "x"), (505, [1.0, 2.0], 0, "x"), (506, [], 0, "x")]
    return rows


def test_near_duplicates_match_all_pairs(spark, rows):
    got = {r["vec_id"]: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    usable = [r for r in rows if r[0] < 500]
    x = np.array([r[1] for r in usable], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = np.arange(len(usable))
    while True:
        lower = np.array([min([root[i], *root[near[i]]]) for i in range(len(root))])
        if (lower == root).all():
            break
        root = lower
    ids = np.array([r[0] for r in usable])
    for i, vec_id in enumerate(ids):
        assert (got[vec_id]["n_links"], got[vec_id]["component_id"]) == (near[i].sum(), ids[root[i]])
    for vec_id in range(500, 507):
        assert (got[vec_id]["n_links"], got[vec_id]["component_id"], got[vec_id]["kept"]) == (0, vec_id, True)


def test_top_matches_equal_a_full_sort(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
           for r in top_matches(vectors, vectors.filter("vec_id % 50 = 0")).collect()}
    usable = [r for r in rows if r[0] < 500 or r[0] == 503 or r[0] == 501]
    x = np.floor(256 * np.array([r[1] for r in usable], np.float64))
    ids = np.array([r[0] for r in usable])
    want = {}
    for q in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want |= {(ids[q], n): (ids[i], int(scores[i])) for n, i in enumerate(best, 1)}
    assert got == want


def test_copied_blocks_are_not_broadcast(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = top_matches(vectors, vectors.filter("vec_id % 50 = 0"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert top_matches(empty, empty).count() == 0


@pytest.mark.parametrize("size", [50, 50_000, 2 ** 27])
def test_one_list_a_query_however_many_blocks_it_meets(size):
    rng = np.random.default_rng(size)
    x = rng.integers(-size, size, (3000, 4)).astype(float)
    x[500:1500] = x[7]  # a third of the candidates are equal, so ties decide
    ids, order = np.arange(3000), rng.permutation(3000)
    lists = TopLists(ids[:40], x[:40], 5)
    for block in np.array_split(order, 11):
        lists.meet(ids[block], x[block])
    got = lists.rows().to_pydict()
    assert len(got["query_id"]) == 40 * 5
    scores = x[:40].astype(np.int64) @ x.astype(np.int64).T
    want = [(i, int(scores[q, i])) for q in range(40) for i in [i for i in np.lexsort((ids, -scores[q])) if i != q][:5]]
    assert list(zip(got["vec_id"], got["score"])) == want
