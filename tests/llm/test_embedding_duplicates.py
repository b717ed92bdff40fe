"""Embedding groups against all cosines."""

import numpy as np

from geoforge.llm.embedding_duplicates import embedding_groups, near_pairs


def made_up(rng, n):
    """Random vectors and near copies of them, some of them chains."""
    base = rng.normal(size=(n // 3, 16))
    near = base[rng.integers(0, len(base), n - len(base))]
    return np.concatenate([base, near + rng.normal(size=near.shape) * rng.choice([0.0, 0.03, 0.1, 0.2], (len(near), 1))])


def test_tree_finds_all_pairs():
    rng = np.random.default_rng(3)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (made_up(rng, 300), made_up(rng, 200)))
    b[:50] = a[:50]
    i, j = near_pairs(a, b, 0.98)
    assert set(zip(i, j)) == set(zip(*np.nonzero(a @ b.T >= 0.98)))


def test_groups_match_all_cosines(spark):
    rng = np.random.default_rng(5)
    x, label = made_up(rng, 240), rng.integers(0, 2, 240)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    part = np.arange(240)
    for _ in range(240):
        part = np.array([part[row].min() for row in link])
    expected = {i + 10: (int(link[i].sum()) - 1, int(part[i]) + 10, part[i] == i) for i in range(240)}
    rows = [(i + 10, [float(v) for v in x[i]], int(label[i])) for i in range(240)]
    one = [1.0] + [0.0] * 15
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + one[1:], [None] + one[1:], []]
    rows += [(900 + i, v, 0) for i, v in enumerate(odd)] + [(950, one, None), (951, one, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    for block in (2000, 25):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups(df, block=block).collect()}
        assert got == expected | {i: (0, i, True) for i in (*range(900, 906), 950, 951)}


def test_huge_and_tiny_vectors_and_empty_table(spark):
    df = spark.createDataFrame([(1, [1e300, 1e300], 1), (2, [1e-300, 1e-300], 1), (2, [1e-300, 1e-300], 1)], "vec_id bigint, embedding array<double>, label int")
    assert sorted(map(tuple, embedding_groups(df).collect())) == [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
    assert embedding_groups(df.where("vec_id > 5")).count() == 0
