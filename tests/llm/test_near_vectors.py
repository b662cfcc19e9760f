import numpy as np

from vitalake.llm import near_vectors
from vitalake.llm.near_vectors import near_vector_groups

SCHEMA = "embedding array<float>, vec_id bigint, label int, component string, id int"


def _rows():
    """Made-up vectors: clusters, exact copies, scaled copies and unusable ones."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = np.repeat(centres, 25, axis=0) + rng.normal(size=(300, 16)) * 0.3
    points[50:60] = points[50]
    points[70] = 3 * points[71]
    rows = [(p.astype(np.float32).tolist(), i, i % 2, None, None) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0] * 4]
    rows += [(v, 300 + i, 0, None, None) for i, v in enumerate(odd)]
    return rows + [(rows[0][0], 400, None, None, None), (rows[0][0], 401, 0, "x", 1)]


def _expected(rows, cosine):
    def usable(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    label = {r[1]: r[1] for r in rows}
    links = dict.fromkeys(label, 0)
    for a in rows:
        for b in rows:
            if a[1] < b[1] and a[2] == b[2] is not None and usable(a[0]) and usable(b[0]) and len(a[0]) == len(b[0]):
                x, y = np.array(a[0]), np.array(b[0])
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine:
                    links[a[1]] += 1
                    links[b[1]] += 1
                    low, high = sorted((label[a[1]], label[b[1]]))
                    label = {k: low if v == high else v for k, v in label.items()}
    return {(i, links[i], c, i == c) for i, c in label.items()}


def test_groups_match_brute_force(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    monkeypatch.setattr(near_vectors, "LEAF", 4)
    assert set(map(tuple, near_vector_groups(docs).collect())) == _expected(rows, 0.93)
    monkeypatch.setattr(near_vectors, "BLOCK", 20)
    assert set(map(tuple, near_vector_groups(docs, 0.8).collect())) == _expected(rows, 0.8)


def test_tree_traversal_finds_every_pair():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(40, 8)), 30, axis=0) + rng.normal(size=(1200, 8)) * 0.1
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = near_vectors.cover_tree(points, np.arange(1200))
    assert tree.children
    a, b = near_vectors.close_pairs(points, tree, tree, 0.93)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(points @ points.T >= 0.93))))


def test_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
