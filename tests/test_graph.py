import random

from tessera.operators.graph import connected_components, edge_components, transitive_closure


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_long_shuffled_chain_and_random_graph_resolve(spark):
    rng = random.Random(5)
    ids = list(range(1500))
    rng.shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    loose = [(rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(350)]
    rows = chain + loose
    got = {r.node: r.component for r in edge_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {k: v for k, v in _union_find([(a, b) for a, b in rows if a != b]).items()}


def test_components_without_memberships_or_edges(spark):
    nodes = spark.createDataFrame([(3,), (4,), (4,)], "node long")
    none = spark.createDataFrame([], "node long, group string")
    assert sorted(map(tuple, connected_components(nodes, none).collect())) == [(3, 3), (4, 4)]
    assert edge_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_closure_of_a_cycle_has_shortest_depths(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src long, dst long")
    got = {(r.src, r.dst): r.depth for r in transitive_closure(edges).collect()}
    assert got == {(1, 2): 1, (2, 3): 1, (3, 1): 1, (1, 3): 1, (1, 1): 2, (2, 1): 2, (2, 2): 3, (3, 2): 2, (3, 3): 2}
