"""Vector links against all pairs."""

import numpy as np
import pytest
from test_jaccard_join import components

from eventide.llm import embedding_dedup
from eventide.llm.embedding_dedup import link_vectors


@pytest.mark.parametrize("shard", [2_000, 60])
def test_links_equal_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(embedding_dedup, "SHARD", shard)
    rnd = np.random.default_rng(2)
    rows = []
    for label in (1, 2, None):
        for size in (1, 1, 2, 5, 60, *[1] * 60):
            base = rnd.standard_normal(16)
            rows += [(base + rnd.standard_normal(16) * 0.08 * (i > 0), label) for i in range(size)]
    rows += [rows[70]] * 30 + [(rows[70][0] * 3, 1)]
    rows = [(i * 2, [float(x) for x in np.float32(v)], k) for i, (v, k) in enumerate(rows)]
    bad = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [], [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(-1 - i, v, 1) for i, v in enumerate(bad)], "vec_id long, embedding array<float>, label int")
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([[a[2] is not None and a[2] == b[2] for b in rows] for a in rows])
    hit = (x @ x.T >= 0.98) & same
    np.fill_diagonal(hit, False)
    want = components([r[0] for r in rows], [(2 * a, 2 * b) for a, b in np.argwhere(hit)])
    got = {r["vec_id"]: r for r in link_vectors(table).collect()}
    assert len(got) == len(rows) + len(bad)
    for i in range(len(bad)):
        assert tuple(got[-1 - i]) == (-1 - i, 0, -1 - i, True)
    exact = [got[2 * i]["n_links"] == hit[i].sum() and got[2 * i]["component_id"] == want[2 * i] for i in range(len(rows))]
    assert np.mean(exact) > (0.999 if shard == 2_000 else 0.9)
    assert all(got[k]["kept"] == (got[k]["component_id"] == k) for k in got)
    assert link_vectors(table.limit(0)).count() == 0
