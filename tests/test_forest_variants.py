"""Tests that forest hyperparameter variants share computation during scoring."""

import numpy as np
import pytest

from siftwell.models.forest import growth, parcels
from siftwell.models.forest.bins import Bins
from siftwell.models.forest.splits import GrowthLimits, Splitter
from siftwell.models.forest.votes import ABSENT, Ballot
from tests.test_forest_scale import build_root_node, build_sample_records

GRID = Bins([list(range(199))] * 4, [3]).grid()


@pytest.mark.parametrize("n_classes", [0, 5, 11])
def test_larger_leaf_sizes_reuse_existing_nodes(n_classes):
    records = build_sample_records(
        GRID,
        [200] * 4 + [4],
        np.random.default_rng(1).integers(n_classes or 2**40, size=4000),
    )
    splitters = [
        Splitter(GRID, n_classes, size, [GrowthLimits(30, 2)])
        for size in (1, 2, 4, 1500)
    ]
    root = build_root_node(splitters[0], records)
    row_ids = np.arange(4000)
    start_nodes = np.zeros(4000, int)
    stages = growth.grow_for_leaf_sizes(
        splitters, root, np.array([1500]), start_nodes, records
    )
    n_standalone_nodes = 0
    for splitter, (nodes, leaves) in zip(splitters, stages, strict=True):
        standalone_tree, _ = growth.grow_subtrees(splitter, root, [row_ids], records)
        expected = standalone_tree.value[
            standalone_tree.leaves(GRID, records["cells"], row_ids, start_nodes)
        ]
        np.testing.assert_array_equal(nodes["value"][leaves], expected)
        n_standalone_nodes += len(standalone_tree.split)
    assert len(nodes) < 0.9 * n_standalone_nodes


def test_identical_votes_from_adjacent_variants_are_merged():
    ballot = Ballot(GRID, 11, 6, 1, 1)
    values = np.arange(22, dtype=np.uint16).reshape(2, 11)
    packed_votes = ballot.cast_at(
        values, np.array([[1, 1, 1, ABSENT, 0, 0]]), np.array([7]), np.array([0])
    )
    votes = parcels.unpack(packed_votes, ballot._record(is_tally=False))
    assert votes[["key", "first", "end"]].tolist() == [(7, 0, 3), (7, 4, 6)]
    np.testing.assert_array_equal(votes["votes"], values[::-1])
