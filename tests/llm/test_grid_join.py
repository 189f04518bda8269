"""Linked vectors against a comparison of all pairs."""

import numpy as np
import pytest

from hedonic.llm.grid_join import near_vectors


@pytest.mark.parametrize("block, leaf", [(4096, 256), (64, 8)])
def test_links_equal_all_pairs(spark, block, leaf):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 12))
    vectors = centres[rng.integers(0, 30, 500)] + rng.normal(size=(500, 12)) * rng.choice([0.02, 0.3, 0.6], (500, 1))
    vectors[100:160] = vectors[100] * rng.uniform(0.5, 9, (60, 1))
    labels = rng.integers(0, 3, 500)
    rows = [(i, v.tolist(), int(g), 0) for i, (v, g) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows += [(600 + i, v, 1, 0) for i, v in enumerate(odd)] + [(700, vectors[0].tolist(), None, 0), (None, vectors[0].tolist(), int(labels[0]), 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int").repartition(3)
    got = near_vectors(df, block=block, leaf=leaf).toPandas()
    assert len(got) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = np.arange(500)
    for _ in range(500):
        component = np.minimum(component, np.where(near, component, 999).min(axis=1))
    named = got.dropna(subset=["vec_id"]).astype({"vec_id": int}).set_index("vec_id").sort_index()
    assert named.n_links.iloc[:500].tolist() == near.sum(axis=1).tolist()
    assert named.component_id.iloc[:500].tolist() == component.tolist()
    assert named.kept.iloc[:500].tolist() == (component == np.arange(500)).tolist()
    assert (named.n_links.iloc[500:] == 0).all() and named.kept.iloc[500:].all()
    assert near_vectors(df.limit(0)).count() == 0
