"""Test distributed connected components against an in-memory disjoint-set reference."""

import random

from spindrift.operators.components import connected_components
from spindrift.operators.frames import create_literal_df
from spindrift.storage.scratch import Workspace
from tests.llm.support import compute_components_and_degrees
from tests.support import assert_rows


def test_matches_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    links = [*zip(chain, chain[1:]), *((400, leaf) for leaf in range(300, 400)), (7, 7)]
    links += [tuple(rng.sample(range(500, 700), 2)) for _ in range(120)]
    edges_df = create_literal_df(
        spark, [(max(link), min(link)) for link in links], "node long, root long"
    )
    expected = compute_components_and_degrees(range(700), links)
    with Workspace(spark) as workspace:
        result_df = connected_components(workspace, edges_df)
        assert_rows(
            result_df,
            [(node, root) for node, (root, _) in expected.items() if root != node],
        )
