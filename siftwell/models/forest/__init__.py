"""Random forests that are deterministic at any table or cluster size.

Bootstrap weights are derived from a hash of the row and tree, each node's feature subset from a hash of its path, and
all sums use integers. A node's split therefore depends only on the training rows, not on where it is computed.

``bins``
    Bin thresholds from a full sort of the training values. Rows are materialized once as small integer bin indices.
``splits``
    Per-node histograms and best-split selection.
``levels``
    Level-wise tree growth: tasks build partial histograms and Spark merges them per node, without shuffling rows.
``subtrees``, ``growth``
    Once a node is small, one shuffle sends its rows to a task that grows the subtree with the same split rule. A fully
    grown tree has about as many nodes as rows, so these subtrees are kept in a table.
``parcels``, ``votes``
    The packed block format used to transfer rows, histograms and votes; computing and aggregating votes.
``model``, ``learner``
    Prediction, explanation and persistence; hyperparameters, and cross-validation that shares work between forests.
"""

from siftwell.models.forest.learner import RandomForest, score_forests
from siftwell.models.forest.model import Forest

__all__ = ["Forest", "RandomForest", "score_forests"]
