"""Test connected components on graph topologies that are pathological for naive label propagation."""

import numpy as np

from cohortspark.operators.components import connected_components
from cohortspark.session import create_small_dataframe


def test_long_chains_stars_and_cycles(either_session):
    nodes = [f"n{i:04d}" for i in np.random.default_rng(15).permutation(1000)]
    chain = nodes[:500]
    star = nodes[500:800]
    cycle = nodes[800:900]
    pairs = nodes[900:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(pairs[::2], pairs[1::2]),
        *zip(pairs[1::2], pairs[::2]),
        ("alone", "alone"),
    ]
    expected_components = [chain, star, cycle, *zip(pairs[::2], pairs[1::2])]
    components = connected_components(
        create_small_dataframe(either_session, edges, "a string, b string")
    ).collect()
    assert sorted(components) == sorted(
        (node, min(component))
        for component in expected_components
        for node in component
    )
