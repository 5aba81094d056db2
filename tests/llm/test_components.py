import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm.components import connected_components, union_pairs
from tests.llm.support import reference_connected_components
from tests.support import assert_rows_equal, create_df


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
@settings(deadline=None)
def test_local_union_find_matches_reference(edges):
    roots = np.arange(20)
    union_pairs(roots, *np.array(edges).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(20), edges)


def test_handles_chain_star_self_loop_duplicate_and_null_edges(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 100),
    ]
    result = connected_components(
        create_df(spark, [*edges, (None, 3)], "a long, b long")
    )
    expected = reference_connected_components([*chain, *range(100, 200), 500], edges)
    assert_rows_equal(
        result, [(node, root) for node, root in expected.items() if node != root]
    )
