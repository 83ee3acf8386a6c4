"""Decision trees stored as flat arrays, with vectorized traversal."""

import io
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

LEAF = -1
# In the upper levels, a leaf's ``left`` holds the ID of the task that owns its subtree, or this value if it has none.
FINAL = -1
# A boolean mask is cheaper than an index array as long as at least one row in this many is set.
_MAX_MASK_SPARSITY = 16
# Smaller groups of rows are not worth a separate traversal step.
_MIN_GROUP_ROWS = 1024
# Traversal batches are sized to fit the CPU cache. Finished rows are dropped once one in this many has reached a leaf.
_WALKERS_PER_STEP, _MOST_WAITING = 2**14, 4


class BinLayout(NamedTuple):
    """Maps each bin to its ``column``, its ``feature`` and that feature's ``first`` bin.

    ``feature`` is -1 for categorical values that have no one-hot feature. A split is identified by a bin, and sends a
    row left if its bin lies between the feature's first bin and the split bin, inclusive.
    """

    column: np.ndarray
    feature: np.ndarray
    first: np.ndarray

    @property
    def n_columns(self) -> int:
        """The number of columns in a binned row."""
        return int(self.column[-1]) + 1

    @property
    def n_features(self) -> int:
        """The number of numeric and one-hot features."""
        return int(self.feature.max()) + 1

    @property
    def cell_type(self) -> np.dtype:
        """The smallest signed integer dtype that can hold any bin index."""
        return np.min_scalar_type(-len(self.column))

    def goes_right(
        self, split: np.ndarray, bins: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (split, row) pairs that go right. ``row_idx`` indexes the matrix ``bins``."""
        row_bins = bins.take(row_idx * bins.shape[1] + self.column.take(split))
        return (row_bins > split) | (row_bins < self.first.take(split))

    def divide(
        self, split: int, columns: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``rows`` into left and right, as masks or indices to match the input. ``columns`` is column-major."""
        split, is_mask = int(split), rows.dtype == bool
        row_bins = (
            columns[self.column[split]]
            if is_mask
            else columns[self.column[split]].take(rows)
        )
        is_left = row_bins == split if self.first[split] == split else row_bins <= split
        return (
            (rows & is_left, rows & ~is_left)
            if is_mask
            else (rows.compress(is_left), rows.compress(~is_left))
        )


class Trees(NamedTuple):
    """Arrays of each node's ``split``, ``left`` child and integer ``value``. The right child is at ``left + 1``."""

    roots: np.ndarray
    split: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        """Concatenate the trees of all parts into one set of arrays."""
        offsets = np.cumsum(
            [0, *(len(part.split) for part in parts[:-1])], dtype=np.int32
        )
        shifted = (
            p._replace(roots=p.roots + offset, left=p.left + offset)
            for p, offset in zip(parts, offsets, strict=True)
        )
        return cls(*map(np.concatenate, zip(*shifted, strict=True)))

    @property
    def n_bytes(self) -> int:
        """The total size of the arrays in bytes."""
        return sum(array.nbytes for array in self)

    def to_bytes(self) -> bytes:
        """Serialize the byte-transposed, compressed nodes in NumPy's ``.npz`` format, without executable code."""
        fields = self.split, self.left - _expected_left_indices(self.split), self.value
        transposed = (
            np.ascontiguousarray(field).view(np.uint8).reshape(len(field), -1).T.ravel()
            for field in fields
        )
        compressed = [
            np.frombuffer(pa.Codec("zstd", 1).compress(field), np.uint8)
            for field in transposed
        ]
        templates = [field[:0] for field in fields]
        np.savez(
            buffer := io.BytesIO(), self.roots, len(self.split), *templates, *compressed
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialize the output of :meth:`to_bytes`. Also reads models that were saved as plain arrays."""
        arrays = list(np.load(io.BytesIO(content)).values())
        if len(arrays) == len(cls._fields):
            return cls(*arrays)
        roots = arrays[0]
        n_nodes = int(arrays[1])
        templates = arrays[2:5]
        compressed = arrays[5:]
        split, left, value = fields = [
            np.empty((n_nodes, *template.shape[1:]), template.dtype)
            for template in templates
        ]
        for field, payload in zip(fields, compressed, strict=True):
            transposed = np.frombuffer(
                pa.Codec("zstd").decompress(payload, field.nbytes), np.uint8
            )
            field.view(np.uint8).reshape(n_nodes, -1)[:] = transposed.reshape(
                -1, n_nodes
            ).T
        return cls(roots, split, left + _expected_left_indices(split), value)

    def ways_to(self, is_target: np.ndarray) -> np.ndarray:
        """Return a mask of the target leaves and all their ancestors."""
        path_mask = is_target & (self.split == LEAF)
        internal = np.flatnonzero(self.split != LEAF)
        while (
            is_ancestor := path_mask[self.left[internal]]
            | path_mask[self.left[internal] + 1]
        ).any():
            path_mask[internal[is_ancestor]] = True
            internal = internal[~is_ancestor]
        return path_mask

    def first_marked(self, masks: np.ndarray) -> np.ndarray:
        """For each mask and node, return the first marked node on its path from the root, or else the node itself."""
        node_idx = np.arange(len(self.split), dtype=np.int32)
        level = self.roots
        marked_idx = np.where(masks, node_idx, len(node_idx))
        while len(level := level.compress(self.split.take(level) != LEAF)):
            parents = level.repeat(2)
            level = (self.left.take(level)[:, None] + [0, 1]).ravel()
            for indices in marked_idx:
                # A node's index is always greater than its parent's.
                indices[level] = np.minimum(indices.take(level), indices.take(parents))
        return np.minimum(marked_idx, node_idx)

    def deal(
        self, layout: BinLayout, columns: np.ndarray, root: int, path_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route all rows through one tree along ``path_mask``, yielding each non-empty leaf and its row indices."""
        stack = [(root, np.ones(columns.shape[1], bool))]
        while stack:
            node_idx, rows = stack.pop()
            if not path_mask[node_idx]:
                continue
            split = self.split[node_idx]
            if rows.dtype == bool and (
                split == LEAF or np.count_nonzero(rows) * _MAX_MASK_SPARSITY < len(rows)
            ):
                rows = np.flatnonzero(rows)
            if len(rows) and split == LEAF:
                yield node_idx, rows
            elif len(rows):
                stack.extend(
                    enumerate(
                        layout.divide(split, columns, rows), start=self.left[node_idx]
                    )
                )

    def descend_in_crowds(
        self, layout: BinLayout, columns: np.ndarray, root: int
    ) -> np.ndarray:
        """Route rows through one tree in groups, stopping at leaves or small groups, and return each row's node."""
        n_rows = columns.shape[1]
        row_nodes = np.empty(n_rows, np.intp)
        stack = [(root, np.ones(n_rows, bool))]
        while stack:
            node_idx, rows = stack.pop()
            if self.split[node_idx] == LEAF or np.count_nonzero(rows) < max(
                _MIN_GROUP_ROWS, n_rows // _MAX_MASK_SPARSITY
            ):
                row_nodes[rows.nonzero()] = node_idx
            else:
                stack.extend(
                    enumerate(
                        layout.divide(self.split[node_idx], columns, rows),
                        start=self.left[node_idx],
                    )
                )
        return row_nodes

    def steps(
        self,
        layout: BinLayout,
        bins: np.ndarray,
        row_idx: np.ndarray,
        node_idx: np.ndarray,
    ) -> Iterator[tuple]:
        """Advance (row, start node) pairs one level at a time, yielding the active pairs, their nodes and next nodes."""
        pair_idx = np.arange(len(node_idx))
        while len(pair_idx):
            split = self.split.take(node_idx)
            if (split == LEAF).any():
                active = np.flatnonzero(split != LEAF)
                pair_idx, row_idx, node_idx, split = (
                    values.take(active)
                    for values in (pair_idx, row_idx, node_idx, split)
                )
            child_idx = self.left.take(node_idx) + layout.goes_right(
                split, bins, row_idx
            )
            yield pair_idx, node_idx, child_idx
            node_idx = child_idx

    def leaves(
        self,
        layout: BinLayout,
        bins: np.ndarray,
        row_idx: np.ndarray,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the leaf reached by each (row, start node) pair."""
        leaf_idx = np.empty_like(node_idx)
        bins = np.ascontiguousarray(bins)
        for start in range(0, len(node_idx), _WALKERS_PER_STEP):
            batch = slice(start, start + _WALKERS_PER_STEP)
            leaf_idx[batch] = self._walk(
                layout,
                bins,
                row_idx[batch] * bins.shape[1],
                node_idx[batch].astype(np.intp),
            )
        return leaf_idx

    def _walk(
        self,
        layout: BinLayout,
        bins: np.ndarray,
        offset: np.ndarray,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        leaf_idx, pair_idx = node_idx.copy(), np.arange(len(node_idx))
        while len(pair_idx):
            split = self.split.take(node_idx)
            is_active = split != LEAF
            if (len(pair_idx) - np.count_nonzero(is_active)) * _MOST_WAITING >= len(
                pair_idx
            ):
                leaf_idx[pair_idx], active, is_active = (
                    node_idx,
                    np.flatnonzero(is_active),
                    True,
                )
                pair_idx, offset, node_idx, split = (
                    values.take(active)
                    for values in (pair_idx, offset, node_idx, split)
                )
            bin_idx = split.astype(np.intp)
            row_bins = bins.take(layout.column.take(bin_idx, mode="clip") + offset)
            child_idx = self.left.take(node_idx) + (
                (row_bins > split)
                | (row_bins < layout.first.take(bin_idx, mode="clip"))
            )
            node_idx = np.where(is_active, child_idx, node_idx)
        return leaf_idx


def _expected_left_indices(split: np.ndarray) -> np.ndarray:
    """Return the baseline for delta-encoding ``left``.

    Children are mostly stored in the order of their parents, so the deltas take few distinct values.
    """
    is_internal = split != LEAF
    return 2 * is_internal.cumsum(dtype=np.int32) * is_internal
