import numpy as np
import pytest

from callguard.llm import vector_graph
from callguard.llm.vector_graph import link_near_vectors, recall

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def brute_force(rows, least):
    """Links and smallest reachable id of every row."""
    def sound(v):
        return v is not None and None not in v and np.isfinite(v).all() and np.any(v)

    units = {i: np.array(v, dtype=float) / np.linalg.norm(v) for i, v, label, _ in rows if label is not None and sound(v)}
    labels = {i: label for i, _, label, _ in rows}
    links = {i: set() for i, *_ in rows}
    for a in units:
        for b in units:
            if a != b and labels[a] == labels[b] and len(units[a]) == len(units[b]) and units[a] @ units[b] >= least:
                links[a].add(b)
    smallest = {}
    for i in sorted(links):
        reached = [i]
        while reached:
            at = reached.pop()
            if at not in smallest:
                smallest[at] = i
                reached += links[at]
    return {i: (len(links[i]), smallest[i]) for i in links}


@pytest.mark.parametrize("cluster", [60, 5000])
def test_finds_nearly_all_links_and_only_true_ones(spark, monkeypatch, cluster):
    monkeypatch.setattr(vector_graph, "CLUSTER_VECTORS", cluster)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = [centres[i % 40] + rng.normal(size=16) * (0.05 if i % 3 else 0.6) for i in range(500)]
    vectors += [centres[0] + rng.normal(size=16) * 0.03 for _ in range(80)] + [vectors[3]] * 20
    rows = [(i, v.astype(np.float32).tolist(), i % 2, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(1100, rows[3][1], None, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    result = link_near_vectors(df).cache()
    got = {r.vec_id: r for r in result.collect()}
    assert len(got) == len(rows)
    true = brute_force(rows, 0.93)
    assert all(got[i].n_links <= n for i, (n, _) in true.items())
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(n for n, _ in true.values())
    assert sum(got[i].component_id == c for i, (_, c) in true.items()) >= 0.97 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(1000, 1006), 1100])
    assert got[1007].component_id == 1006
    assert recall(df, result, 50) >= 0.9
    assert link_near_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.01, 0.07])
def test_counts_every_link_of_a_group_much_larger_than_a_cluster(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_graph, "CLUSTER_VECTORS", 40)
    monkeypatch.setattr(vector_graph, "ASKING_VECTORS", 100)
    rng = np.random.default_rng(6)
    centre = rng.normal(size=16) / 4
    vectors = [centre + rng.normal(size=16) * spread if i % 3 else rng.normal(size=16) for i in range(900)]
    rows = [(i, v.astype(np.float32).tolist(), 0, "x") for i, v in enumerate(vectors + vectors[1:4])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows, 0.93)
