"""The manifest, nearest neighbours and hard negatives against brute-force versions on made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import hard_negatives, merkle_manifest, nearest_neighbours

NAN, INF = float("nan"), float("inf")
VECTORS = "vec_id long, embedding array<float>, label int, score string, cell string, block string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def row_digest(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][k : k + 3]) for k in range(0, len(found[-1]), 3)])
    return found


def beside(tree, place):
    for level in tree[:-1]:
        first = place // 3 * 3
        yield level[first:place], level[place + 1 : first + 3]
        place //= 3


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(3)
    sizes = {None: 1, "": 2, "a": 800, "b": 3, "é": 28, "z": 1}
    rows = [(k, s, rng.choice(["en", None]), len(s or ""), rng.choice([None, "", "one\ntwo", "😀é"])) for s, n in sizes.items() for k in rng.sample(range(5000), n)]
    rows += rows[:1] * 700 + [(None, "b", None, None, None)]  # the same row very often, and one without an id
    rows = [(*r, r[4] if rng.random() < 0.7 else "changed", "own") for r in rows]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, copy string, leaf string").repartition(4)

    leaves = defaultdict(list)
    for i, source, lang, size, text, copy, _ in rows:
        leaves[source].append((i is not None, i, row_digest(i, source, lang, size, text), row_digest(i, source, lang, size, copy)))
    names = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    for own in leaves.values():
        own.sort(key=lambda leaf: (leaf[0], leaf[1] or 0, leaf[2]))
    trees = [levels([leaf[2] for leaf in leaves[s]]) for s in names]
    above = levels([t[-1][0] for t in trees])
    roots = {(i, leaf): (t[-1][0], above[-1][0]) for s, t in zip(names, trees, strict=True) for _, i, leaf, _ in leaves[s]}

    got = merkle_manifest.check_copies(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root) for r in got} == roots
    assert sum(r.verified for r in got) == sum(r[4] == r[5] for r in rows)
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    proofs = defaultdict(list)
    for k, (s, tree) in enumerate(zip(names, trees, strict=True)):
        for place, (_, i, leaf, _) in enumerate(leaves[s]):
            proofs[i, leaf].append(sha(*(d for left, right in [*beside(tree, place), *beside(above, k)] for d in left + right)))
    found = defaultdict(list)
    for r in got:
        found[r.doc_id, r.leaf].append(r.proof_sha256)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in proofs.items()}


def test_manifest_of_no_and_of_one_document(spark):
    one = spark.createDataFrame([(1, None, None, None, None, "")], "doc_id long, source string, lang string, n_chars long, text string, copy string")
    assert merkle_manifest.check_copies(one.limit(0)).collect() == []
    (row,) = merkle_manifest.check_copies(one).collect()
    assert row.leaf == row.subroot == row.root == row_digest(1, None, None, None, None)
    assert row.proof_sha256 == sha() and not row.verified


@pytest.fixture(scope="module")
def vectors():
    """Clusters of different size and length, a vector that is repeated often, and odd rows."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16)) * 4
    rows = [(k, [float(np.float32(x)) for x in centres[(k * k) % 12] * (1 + k % 3) + rng.normal(size=16)], int(rng.integers(4))) for k in range(6000)]
    rows += [(6000 + k, rows[40][1], k % 4) for k in range(900)]
    rows += [(6900, None, 1), (6950, [0.0] * 16, 1), (7000, [NAN] * 16, 2), (7050, [INF, *[1.0] * 15], 2), (7100, [1.0] * 3, 3), (7150, [None, *[1.0] * 15], 3)]
    return [*rows, (7200, rows[5][1], None), (None, rows[6][1], 1), rows[100], rows[3]]


def sound(vector):
    return vector is not None and len(vector) == 16 and all(x is not None and np.isfinite(x) for x in vector)


def test_nearest_neighbours_equal_brute_force(spark, vectors):
    df = spark.createDataFrame([(*v, "own", "own", "own") for v in vectors], VECTORS).repartition(5)
    rows = [(i, v) for i, v, _ in vectors if i is not None and sound(v) and any(v)]
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    got = defaultdict(list)
    for r in nearest_neighbours.nearest(df, F.col("vec_id") % 50 == 0, 20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    right = 0
    assert set(got) == {i for i, _ in rows if i % 50 == 0}
    for i, v in rows:
        if i % 50 == 0:
            scores = (matrix * np.array(v)).sum(1)
            order = np.lexsort((ids, -scores))
            order = order[ids[order] != i][:20]
            assert [s for _, s in got[i]] == sorted((s for _, s in got[i]), reverse=True)
            right += len({*ids[order].tolist()} & {j for j, _ in got[i]}) / 20 / len(got)
    assert right > 0.98


def test_nearest_neighbours_of_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0]), (3, [1.0, 5.0])], "vec_id long, embedding array<double>")
    got = nearest_neighbours.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 1, 1.0), (2, 3, 1.0), (3, 2, -1.0)]
    assert nearest_neighbours.nearest(df.limit(0), F.col("vec_id") == 0).collect() == []


def test_stopping_value_is_the_chi_square_quantile():
    assert nearest_neighbours.far_enough(0.99, 8) == pytest.approx(20.0902, abs=1e-3)
    assert nearest_neighbours.far_enough(0.95, 2) == pytest.approx(5.9915, abs=1e-3)


def test_hard_negatives_equal_brute_force(spark, vectors):
    df = spark.createDataFrame([(*v, "own", "own", "own") for v in vectors], VECTORS).repartition(5)
    rows = [(i, np.floor(256 * np.array(v)), label) for i, v, label in vectors if i is not None and label is not None and sound(v)]
    ids, matrix, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    expected = []
    for i, v, label in {r[0]: r for r in rows if r[0] % 50 == 0}.values():
        scores = matrix @ v
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != i]
        for p in order[labels[order] == label][:5]:
            fits = [n for n in order[labels[order] != label] if 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            expected += [(i, ids[p], k + 1, ids[n], scores[p], scores[n]) for k, n in enumerate(fits[:3])]
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 50 == 0).collect()
    assert len(expected) > 500
    assert sorted(map(tuple, got)) == sorted(expected)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 50 == 0).collect() == []


def test_windows_open_at_positives_and_close_when_full():
    keys = [(1, -100, 0, 9), (1, -96, 1, 5), (1, -95, 1, 6), (1, -80, 0, 7), (1, -70, 1, 8), (1, -60, 1, 4), (1, -49, 1, 3), (2, -90, 1, 1), (2, 0, 0, 8), (2, 0, 1, 2)]
    assert list(hard_negatives.in_windows(iter(keys), 2)) == [(1, 9, 1, 6, 100, 95), (1, 9, 2, 8, 100, 70), (1, 7, 1, 8, 80, 70), (1, 7, 2, 4, 80, 60), (2, 8, 1, 2, 0, 0)]
