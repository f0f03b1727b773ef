"""Connected components against a brute-force search over random edges."""

import random

from peloton.operators.components import connected_components


def test_random_graph_matches_brute_force(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(90, 90), (5, None)]
    least = {n: n for e in edges[:-1] for n in e}
    for _ in least:
        for a, b in edges[:-1]:
            least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    assert {r.node: r.component for r in got.collect()} == least


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
