"""Linked vectors against a comparison of all pairs."""

import numpy as np

from strata.llm.vector_links import link_vectors, spread_out


def brute_force(rows, cosine=0.98):
    usable = {i: np.array(v, dtype=np.float32).astype(float) for i, l, v in rows if l is not None and v and None not in v}
    usable = {i: v for i, v in usable.items() if np.isfinite(v).all() and v.any()}
    label = {i: l for i, l, _ in rows}
    pairs = [(a, b) for a in usable for b in usable if a < b and label[a] == label[b] and len(usable[a]) == len(usable[b])
             and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= cosine]
    return pairs


def test_links_found(spark):
    # Invented vectors: loose ones, a large cloud of near copies, exact copies, and unusable ones.
    rng = np.random.default_rng(3)
    loose = rng.normal(size=(500, 24))
    cloud = rng.normal(size=24) + rng.normal(size=(300, 24)) * 0.12
    pairs = loose[:100] + rng.normal(size=(100, 24)) * 0.1
    vectors = np.concatenate([loose, cloud, pairs, loose[:40]]).tolist()
    rows = [(i, i % 2 if i < 500 else 0, v) for i, v in enumerate(vectors)]
    rows += [(2000, 0, None), (2001, None, vectors[0]), (2002, 0, [0.0] * 24), (2003, 0, [float("nan")] * 24),
             (2004, 0, [None] * 24), (2005, 0, []), (2006, 0, [1.0, 2.0]), (2007, 0, [2.0, 4.0]), (2008, 1, [1e-30, 1e-30, 0.0])]
    got = link_vectors(spark.createDataFrame([r + ("x",) for r in rows], "vec_id long, label int, embedding array<float>, links string")).collect()
    assert len(got) == len(rows)
    expected = brute_force(rows)
    assert 0.97 * 2 * len(expected) <= sum(r.n_links for r in got) <= 2 * len(expected)
    degree = np.bincount(np.array(expected).ravel(), minlength=2010)
    assert all(r.n_links <= degree[r.vec_id] for r in got)
    label = {r.vec_id: r.component_id for r in got}
    assert np.mean([label[a] == label[b] for a, b in expected]) > 0.97
    assert label[2007] == 2006 and all(label[i] == i for i in range(2000, 2007))


def test_vectors_in_a_narrow_cone(spark):
    """Invented vectors with a mean cosine of 0.8, as many text models give, and close copies of a quarter of them."""
    rng = np.random.default_rng(5)
    loose = rng.normal(size=(2400, 32))
    vectors = np.concatenate([loose, loose[:600] + rng.normal(size=(600, 32)) * 0.3]) + 2 * np.sign(rng.normal(size=32))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = np.triu(unit @ unit.T >= 0.98, 1)
    assert 0.75 < (unit[:500] @ unit[:500].T).mean() < 0.85 and close.sum() > 300
    got = link_vectors(spark.createDataFrame([(i, 0, v) for i, v in enumerate(vectors.tolist())], "vec_id long, label int, embedding array<double>"))
    assert 0.95 * 2 * close.sum() <= sum(r.n_links for r in got.collect()) <= 2 * close.sum()


def test_reference_points_lie_apart():
    rng = np.random.default_rng(6)
    rows = np.concatenate([np.eye(8), np.eye(8)[:1] + rng.normal(size=(200, 8)) * 1e-3])
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    chosen = spread_out(rows, 8)
    assert len(chosen) == 8 and (chosen @ chosen.T - np.eye(8)).max() < 0.01
    assert len(spread_out(np.repeat(rows[:3], 5, axis=0), 8)) == 3


def test_odd_rows(spark):
    rows = [(1, 0, [1.0, 0.0]), (1, 0, [1.0, 0.0]), (None, 0, [1.0, 0.0]), (2, 0, [2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = sorted(link_vectors(table).collect(), key=str)
    assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in got] == [
        (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True)]
    assert link_vectors(table.limit(0)).count() == 0
