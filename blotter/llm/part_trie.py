"""A lexicographic trie over distinct subvectors, used to find the nearest codebook entry for each one.

A node at depth ``d`` represents a prefix of ``d + 1`` components. Its squared distance to each entry
is its parent's plus one term, so subvectors with a common prefix share that computation.
"""

from dataclasses import dataclass

import numpy as np

_DISTANCES_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class PartTrie:
    """A trie stored by level in lexicographic order, with each node's last component in ``values`` and parent in ``parents``.

    ``leaves`` holds the distinct subvectors in the same order, and ``leaf_of`` maps each input row to its leaf.
    """

    values: list[np.ndarray]
    parents: list[np.ndarray]
    leaves: np.ndarray
    leaf_of: np.ndarray

    @classmethod
    def of(cls, subvectors: np.ndarray) -> "PartTrie":
        """Build a trie from an integer matrix with one subvector per row. Rows may be unsorted and contain duplicates."""
        order = np.lexsort(subvectors.T[::-1])
        sorted_rows = subvectors[order]
        # A row starts a new node at every depth from the first component where it differs from the previous row.
        new_node_mask = np.ones(subvectors.shape, bool)
        new_node_mask[1:] = np.logical_or.accumulate(
            sorted_rows[1:] != sorted_rows[:-1], axis=1
        )
        values = []
        parents = []
        node_ids = np.zeros(len(subvectors), np.int64)
        for components, is_new in zip(sorted_rows.T, new_node_mask.T):
            values.append(components[is_new])
            parents.append(node_ids[is_new])
            node_ids = np.cumsum(is_new) - 1
        return cls(
            values,
            parents,
            sorted_rows[new_node_mask[:, -1]],
            node_ids[np.argsort(order)],
        )

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each leaf's nearest entry and the squared distance to it. Ties resolve to the lowest index.

        The traversal is depth-first over batches of adjacent nodes: a batch's subtrees are fully processed
        before the next batch starts, so only one batch of distances per depth is held in memory.
        """
        codes, errors = np.empty((2, len(self.leaves)), np.int64)
        batch_size = max(1, _DISTANCES_AT_ONCE // len(entries))
        stack = [(0, 0, len(self.values[0]), 0, np.zeros((1, len(entries)), np.int64))]
        while stack:
            depth, start, end, parent_start, parent_distances = stack.pop()
            batch_end = min(start + batch_size, end)
            if batch_end < end:
                stack.append((depth, batch_end, end, parent_start, parent_distances))
            distances = np.square(
                self.values[depth][start:batch_end, None] - entries[:, depth]
            )
            distances += parent_distances[
                self.parents[depth][start:batch_end] - parent_start
            ]
            if depth + 1 < len(self.values):
                stack.append(
                    (
                        depth + 1,
                        *np.searchsorted(self.parents[depth + 1], [start, batch_end]),
                        start,
                        distances,
                    )
                )
            else:
                codes[start:batch_end] = distances.argmin(axis=1)
                errors[start:batch_end] = distances[
                    np.arange(batch_end - start), codes[start:batch_end]
                ]
        return codes, errors

    def weighted_sums(
        self, entries: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each entry, the total weight and the weighted sum of the subvectors nearest to it."""
        codes, _ = self.nearest(entries)
        leaf_weights = np.zeros(len(self.leaves), np.int64)
        np.add.at(leaf_weights, self.leaf_of, weights)
        counts = np.zeros(len(entries), np.int64)
        sums = np.zeros_like(entries)
        np.add.at(counts, codes, leaf_weights)
        np.add.at(sums, codes, self.leaves * leaf_weights[:, None])
        return counts, sums
