"""Union-find for reducing the edges found by one task to a spanning forest."""

import numpy as np


class UnionFind:
    """Disjoint sets over ``range(size)``. ``root`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, first: np.ndarray, second: np.ndarray) -> None:
        """Merge the sets containing ``first[i]`` and ``second[i]`` for every ``i``."""
        while len(unmerged := np.flatnonzero(self.root[first] != self.root[second])):
            first = self.root[first[unmerged]]
            second = self.root[second[unmerged]]
            np.minimum.at(
                self.root, np.maximum(first, second), np.minimum(first, second)
            )
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def attached(self) -> np.ndarray:
        """Return a boolean mask of the non-root elements."""
        return self.root != np.arange(len(self.root))
