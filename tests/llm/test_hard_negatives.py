import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexdex.llm import cover_tree, hard_negatives as module
from lexdex.llm.cover_tree import CoverTree, Windows
from lexdex.llm.hard_negatives import hard_negatives
from lexdex.llm.jobs import mine_hard_negatives


def _brute_force(rows, anchors, positives=5, negatives=5, percent=80):
    out = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        near = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, (own, v) in rows.items() if i != anchor)
        for score, positive, _ in [n for n in near if n[2] == label][:positives]:
            fits = [n for n in near if n[2] != label and percent * -score <= 100 * -n[0] <= 100 * -score]
            out |= {(anchor, positive, r, i, -score, -s) for r, (s, i, _) in enumerate(fits[:negatives], 1)}
    return out


def _rows(n, seed, clusters=12):
    """Vectors around a few centres, with ties, equal vectors and zero vectors."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 20) for _ in range(8)] for _ in range(clusters)]
    rows = {i: (rng.randrange(4), [round(c + rng.gauss(0, 4)) for c in rng.choice(centres)]) for i in range(n)}
    return rows | {n + i: (i % 4, [7] * 8) for i in range(40)} | {n + 40 + i: (i % 4, [0] * 8) for i in range(5)}


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF", 8)
    monkeypatch.setattr(cover_tree, "CHILDREN", 5)
    monkeypatch.setattr(module, "TREE_ROWS", 150)
    monkeypatch.setattr(module, "ANCHORS", 7)
    monkeypatch.setattr(module, "TREES", 2)


def test_equals_brute_force(spark, small_parts):
    rows = _rows(500, 1)
    odd = [(None, 1, [1] * 8), (900, None, [1] * 8), (901, 1, None), (902, 1, [1, None] * 4), (903, 1, [1]), (0, *rows[0]), (0, *rows[0])]
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()] + odd, "id bigint, label int, vector array<bigint>")
    got = [tuple(r) for r in hard_negatives(table, F.col("id") % 20 == 0).collect()]
    want = _brute_force(rows, [i for i in rows if i % 20 == 0])
    assert len(got) == len(set(got)) and set(got) == want
    assert hard_negatives(table, F.lit(False)).count() == 0


def test_tree_covers_its_rows_and_skips_leaves(small_parts, monkeypatch):
    rows = _rows(3000, 2)
    ids, labels = np.array(list(rows)), np.array([r[0] for r in rows.values()])
    vectors = np.array([r[1] for r in rows.values()])
    tree = CoverTree(ids, labels, vectors)
    queries = vectors[:9].astype(float)
    products = queries @ tree.vectors.T
    for node, (start, end, first, last, _) in enumerate(tree.nodes[1:], 1):
        low, high = tree.bounds(queries, node, node + 1)
        assert (low <= products[:, start:end]).all() and (products[:, start:end] <= high).all()
        assert first == last or (tree.nodes[first][0], tree.nodes[last - 1][1]) == (start, end)
    looked = []
    look = Windows._look
    monkeypatch.setattr(Windows, "_look", lambda self, tree, rows, start, end: (looked.append(end - start), look(self, tree, rows, start, end)))
    Windows(ids[:1], labels[:1], vectors[:1], np.array([[-np.inf]]), np.array([[np.inf]]), 3, True).search(tree)
    assert sum(looked) < len(rows) / 2


def test_job_changes_some_labels(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(301, 6)).astype(np.float32)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)] + [(400, None, 1), (500, [float("inf")] * 6, 1), (600, [1.0] * 6, None)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: ((i % 3 + 1) % 10 if i % 7 == 0 else i % 3, [math.floor(256 * float(x)) for x in v]) for i, v in enumerate(vectors)}
    result = mine_hard_negatives(spark, str(tmp_path))
    assert {tuple(r) for r in result.collect()} == _brute_force(whole, [0, 100, 200, 300])
    assert result.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
