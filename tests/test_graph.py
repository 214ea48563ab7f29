import random

from somnolake.operators.graph import bipartite_components, connected_components


def expected_components(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def labels(df):
    rows = df.collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graph_with_hub_loops_and_nulls(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(500, n) for n in range(600, 700)] + [(7, 7), (None, 3), (3, None)]
    got = labels(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b"))
    assert got == expected_components(edges)


def test_long_chain_is_one_component(spark):
    nodes = list(range(1000))
    random.Random(1).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:]))
    got = labels(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b"))
    assert len(got) == 1000 and set(got.values()) == {0}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


def test_bipartite_chain_takes_smallest_right_value(spark):
    edges = [(f"P{i}", f"D{i}") for i in range(130)] + [(f"P{i}", f"D{i + 1}") for i in range(130)]
    left, right = bipartite_components(spark.createDataFrame(edges, "p string, d string"), "p", "d")
    assert {r.component for r in left.collect()} == {"D0"} == {r.component for r in right.collect()}
    assert left.count() == 130 and right.count() == 131
