import random

from tests.llm.corpus import reference_connected_components
from tripstats.llm.components import connected_components
from tripstats.llm.forests import reduce_to_spanning_forests


def test_connected_components_handles_paths_stars_self_loops_and_nulls(frame):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600, 3)),
        (700, 701),
        (701, 700),
    ]
    actual = dict(
        connected_components(
            frame([*edges, (800, 800), (None, 5), (801, None)], "a long, b long")
        ).collect()
    )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_spanning_forests_preserve_connectivity_with_fewer_edges(frame):
    rng = random.Random(2)
    edges = [
        (group * 20 + rng.randrange(20), group * 20 + rng.randrange(20))
        for group in range(5)
        for _ in range(150)
    ]
    forest_edges = [
        tuple(row)
        for row in reduce_to_spanning_forests(
            frame(edges, "a long, b long"), links_per_task=300
        ).collect()
    ]
    assert len(forest_edges) < len(edges) / 2
    assert reference_connected_components(
        range(100), forest_edges
    ) == reference_connected_components(range(100), edges)
