import random

import pytest

from tests.support import rows_of
from tests.tables import create_df
from trendlens.operators import graph
from trendlens.operators.graph import connected_components, page_rank, propagate_labels


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1200, leaf) for leaf in range(1000, 1100))]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in [*range(1001, 1100), 1200]] + [
        (2001, 2000),
        (2002, 2000),
    ]
    assert rows_of(connected_components(create_df(spark, "a b", edges))) == expected


@pytest.fixture(params=[0, graph.MAX_BROADCAST_NODES], ids=["shuffled", "broadcast"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", request.param)
    monkeypatch.setattr(graph, "LANE_EDGES", 1)


def test_page_rank_of_a_weighted_path(spark, either_join):
    edges_df = create_df(spark, "a b weight", [(1, 2, 3), (2, 3, 1)])
    left = middle = right = 1 / 3
    for _ in range(7):
        left, middle, right = (
            0.05 + 0.85 * contribution
            for contribution in (middle * 3 / 4, left + right, middle / 4)
        )
    assert rows_of(page_rank(edges_df, iterations=7)) == [
        (1, 1, 3, pytest.approx(left)),
        (2, 2, 4, pytest.approx(middle)),
        (3, 1, 1, pytest.approx(right)),
    ]


def test_label_propagation_detects_communities(spark, either_join):
    triangles = [(1, 2, 5), (2, 3, 5), (1, 3, 5), (4, 5, 5), (5, 6, 5), (4, 6, 5)]
    edges_df = create_df(spark, "a b weight", [*triangles, (3, 4, 1), (7, 8, 2)])
    labels = dict(rows_of(propagate_labels(edges_df, iterations=3)))
    assert labels == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7, 8: 7}
