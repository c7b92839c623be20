"""Tests that compare connected components, and the jam clusters built on them, with a flood-fill reference."""

import random
from itertools import pairwise

import pytest

from flowcast.operators.components import connected_components
from flowcast.plans.traffic import jam_clusters
from tests import brute_force
from tests.comparison import records, to_sorted_tuples
from tests.made_up import MINUTE

pytestmark = pytest.mark.side_by_side


def _make_edges(shape):
    rng = random.Random(4)
    nodes = [str(node_id) for node_id in rng.sample(range(10**6), 600)]
    if shape == "chain":
        return list(pairwise(nodes))
    return [(nodes[0], node) for node in nodes[:200]] + [
        tuple(rng.choices(nodes, k=2)) for _ in range(250)
    ] * 2


@pytest.mark.parametrize("shape", ["chain", "hub"])
def test_connected_components_are_independent_of_chunking(spark, shape):
    edges = _make_edges(shape)
    actual = records(
        connected_components(
            spark.createDataFrame(edges, "a string, b string"), edges_per_chunk=60
        )
    )
    components = brute_force.group_rows(actual, "component").values()
    assert {
        frozenset(row["node"] for row in component) for component in components
    } == brute_force.find_components(edges)
    assert len(actual) == len({node for edge in edges for node in edge})


def test_jam_clusters_are_connected_components_of_congested_cells(
    shuffling_spark, data_dir
):
    congested = [
        cell for cell in brute_force.view("cells", data_dir) if cell["speed"] < 40
    ]
    car_counts = {
        (cell["cell_minute"], cell["monitor_id"]): cell["car_count"]
        for cell in congested
    }
    targets = brute_force.view("usable_targets", data_dir)
    adjacent_pairs = {
        pair for target in targets for pair in pairwise(target["neighbours"])
    }
    edges = [
        ((minute, monitor), (minute + n * MINUTE, monitor))
        for minute, monitor in car_counts
        for n in (0, 1)
    ]
    edges += [
        ((minute, src), (minute, dst))
        for minute in {key[0] for key in car_counts}
        for src, dst in adjacent_pairs
    ]
    jams = brute_force.find_components(
        [edge for edge in edges if edge[0] in car_counts and edge[1] in car_counts]
    )
    assert to_sorted_tuples(jam_clusters(shuffling_spark, data_dir)) == sorted(
        (
            min(jam)[1],
            min(jam)[0],
            max(jam)[0],
            len(jam),
            len({key[1] for key in jam}),
            sum(map(car_counts.get, jam)),
        )
        for jam in jams
    )
