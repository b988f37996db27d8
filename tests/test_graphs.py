"""Test connected components, proximity edges and clipping against brute-force implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations

from tests.compare import assert_matches_sql
from tillwatch.analytics.networks import build_proximity_edges
from tillwatch.functions.geo import KM_PER_DEGREE
from tillwatch.operators.clipping import compute_clipped_limits
from tillwatch.operators.components import connected_components
from tillwatch.sources.dataset import Dataset


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spark):
    rng = random.Random(0)
    chain = [-(2**63), *rng.sample(range(10**15, 10**16), 300), 2**63 - 1]
    edges = [
        *zip(chain, chain[1:]),
        *((0, leaf) for leaf in range(1, 200)),
        (-1, -1),
        (-2, -3),
        (-3, -2),
        (-2, -3),
    ]
    rng.shuffle(edges)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        session.createDataFrame(edges, "src long, dst long"), 1
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_proximity_edges_yield_same_components_as_all_pairs(spark):
    rng = random.Random(0)
    coords = [(rng.uniform(40, 42), rng.uniform(-100, -97)) for _ in range(120)]
    coords += [
        (rng.uniform(-1, 1), (rng.uniform(179, 181) + 180) % 360 - 180)
        for _ in range(100)
    ]
    coords += [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(60)]
    coords += [
        (rng.gauss(10, 0.02), rng.gauss(centre, 0.02))
        for centre in (10, 10.3, 10.65)
        for _ in range(60)
    ]
    coords += [(-30.0, 20.0)] * 150

    def distance_km(src, dst):
        (lat1, lon1), (lat2, lon2) = (
            map(math.radians, coords[index]) for index in (src, dst)
        )
        cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
            lat2
        ) * math.cos(lon1 - lon2)
        return math.degrees(math.acos(min(cosine, 1))) * KM_PER_DEGREE

    ids = range(len(coords))
    all_pairs = [
        *zip(ids, ids),
        *(pair for pair in combinations(ids, 2) if distance_km(*pair) <= 25),
    ]
    points_df = spark.createDataFrame(
        [(index, *coords[index]) for index in ids], "id int, lat double, lon double"
    )
    edges = list(map(tuple, build_proximity_edges(points_df, 25).collect()))
    assert find_connected_components(edges) == find_connected_components(all_pairs)
    assert len(edges) < 3 * len(coords)


def test_multi_pass_clipping_matches_reference_sql(spark, odd_dir):
    limits_df = compute_clipped_limits(
        Dataset(spark, odd_dir).ledger, amounts_per_pass=1
    )
    assert not limits_df.filter("n_dropped > 0").isEmpty()
    assert_matches_sql(limits_df, odd_dir, "clipped_control_limits")
