"""Nested word classes of roughly equal frequency, for factoring a full-vocabulary softmax into a few small ones.

In this hierarchical softmax, a word is predicted by choosing its class, then its subclass, and so on down to the word
itself (Goodman, 2001). The classes form a Huffman tree, so more frequent words have shorter paths. Deep classes are
visited too rarely to learn how they depend on context, so paths are truncated to the branches near the root.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

from scorewright.llm.arrays import RaggedArray, counts_to_offsets, concat_ranges


@dataclass(frozen=True)
class WordClasses:
    """A Huffman tree with one leaf per hash in ``words``, plus a final leaf shared by all out-of-vocabulary words.

    ``shares[class, child]`` is the child's fraction of the class's mass. ``choices`` holds branches as flat indices
    into that table, and the truncated path to leaf ``i`` is ``choices[bounds[i]:bounds[i + 1]]``.
    """

    words: pd.Index
    masses: np.ndarray
    shares: np.ndarray
    choices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(
        cls,
        words: np.ndarray,
        masses: np.ndarray,
        other_mass: float,
        branching: int,
        levels: int,
    ) -> WordClasses:
        """Build a tree with ``branching`` children per class, keeping the top ``levels`` branches of each leaf's path.

        The product of the shares along a full path equals the leaf's fraction of the total mass.
        """
        masses = np.append(masses, other_mass).astype(float)
        n_classes = max(1, -(-len(words) // (branching - 1)))
        n_leaves = n_classes * (branching - 1) + 1
        node_masses = [*masses.tolist(), *[0.0] * (n_leaves - len(masses))]
        heap = sorted(zip(node_masses, range(n_leaves), strict=True))
        children = np.empty((n_classes, branching), np.intp)
        for class_id in range(n_classes):
            child_masses, children[class_id] = zip(
                *(heapq.heappop(heap) for _ in range(branching)), strict=True
            )
            node_masses.append(sum(child_masses))
            heapq.heappush(heap, (node_masses[-1], n_leaves + class_id))
        shares = (
            np.take(node_masses, children) / np.array(node_masses[n_leaves:])[:, None]
        ).astype(np.float32)
        full_paths = _build_leaf_paths(children, n_leaves, len(masses))
        paths = full_paths.where(
            concat_ranges(-full_paths.counts, full_paths.counts) >= -levels
        )
        return cls(
            pd.Index(words),
            masses,
            shares,
            paths.values,
            counts_to_offsets(paths.counts),
        )

    def leaves_of(self, words: np.ndarray) -> np.ndarray:
        """Return the leaf index of each hashed word, or ``len(self.words)`` for out-of-vocabulary words."""
        indices = self.words.get_indexer(words)
        return np.where(indices < 0, len(self.words), indices)

    def paths_to(self, leaves: np.ndarray) -> RaggedArray:
        """Return the branches on the truncated path to each leaf."""
        depths = self.bounds[leaves + 1] - self.bounds[leaves]
        return RaggedArray(
            self.choices[concat_ranges(self.bounds[leaves], depths)], depths
        )


def _build_leaf_paths(
    children: np.ndarray, first_class_node: int, n_leaves: int
) -> RaggedArray:
    """Build all leaf-to-root paths in one vectorized traversal. The root has no parent, so its branch is -1."""
    parent_branch = np.append(np.argsort(children.ravel()), -1)
    levels = [parent_branch[:n_leaves]]
    while levels[-1].max() >= 0:
        levels.append(
            np.where(
                levels[-1] < 0,
                -1,
                parent_branch[first_class_node + levels[-1] // children.shape[1]],
            )
        )
    padded_paths = np.column_stack(levels)
    return RaggedArray(
        padded_paths[padded_paths >= 0].astype(np.int32),
        (padded_paths >= 0).sum(axis=1),
    )
