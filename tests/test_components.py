"""Connected components against a small union-find, on random graphs with a hot node."""

import random

from lobbylens.operators.components import connected_components


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    for trial in range(3):
        edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
        edges += [(0, rng.randrange(200)) for _ in range(60)]  # one hot node
        edges += [(500 + i, 501 + i) for i in range(30)]  # a long chain
        nodes = {n for e in edges for n in e}
        df = spark.createDataFrame(edges, "src long, dst long")
        got = {r["node"]: r["component"] for r in connected_components(df).collect()}
        assert got == union_find(edges, nodes)
