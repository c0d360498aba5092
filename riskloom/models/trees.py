"""Fitted trees as plain data structures that can be truncated, saved, exported and explained.

The root is node 1, and node n has children 2n (left) and 2n + 1 (right). Missing values and values
less than or equal to a node's threshold go left.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module's classes by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Batch:
    """A columnar batch of rows: one array per required feature slot, with NaN where missing."""

    n_rows: int
    values: Mapping[int, np.ndarray]

    def where(self, mask: np.ndarray) -> Batch:
        """Return the rows where ``mask`` is true."""
        return Batch(
            int(mask.sum()),
            {slot: column[mask] for slot, column in self.values.items()},
        )


@dataclass(frozen=True)
class Tree:
    """A decision tree.

    ``splits`` maps internal nodes to a feature slot and threshold. ``leaves`` maps leaf nodes to
    their values.
    """

    splits: Mapping[int, tuple[int, float]]
    leaves: Mapping[int, float]

    @property
    def nodes(self) -> list[int]:
        """All node IDs in ascending order."""
        return sorted([*self.splits, *self.leaves])

    def scaled(self, factor: float) -> Tree:
        """Return a copy with every leaf value multiplied by ``factor``."""
        return Tree(
            self.splits, {leaf: factor * value for leaf, value in self.leaves.items()}
        )

    def reached(self, batch: Batch) -> dict[int, np.ndarray]:
        """Return the indices of the rows that reach each node. Each row follows a single path."""
        rows = {1: np.arange(batch.n_rows)}
        for node, (slot, threshold) in sorted(self.splits.items()):
            goes_right = batch.values[slot][rows[node]] > threshold
            rows[2 * node], rows[2 * node + 1] = (
                rows[node][~goes_right],
                rows[node][goes_right],
            )
        return rows

    def predict(self, batch: Batch) -> np.ndarray:
        """Return the leaf value for each row."""
        rows = self.reached(batch)
        predictions = np.empty(batch.n_rows)
        for leaf, value in self.leaves.items():
            predictions[rows[leaf]] = value
        return predictions

    def expected_value(self, node_counts: Mapping[int, int]) -> float:
        """Return the mean leaf value, weighted by the training row counts in ``node_counts``."""
        return sum(
            value * _row_fraction(node_counts, leaf, 1)
            for leaf, value in self.leaves.items()
        )

    def shapley_values(
        self, batch: Batch, node_counts: Mapping[int, int]
    ) -> dict[int, np.ndarray]:
        """Compute exact Shapley values per used slot and row (Lundberg, Erion and Lee, 2018).

        A leaf's weight is a product with one factor per feature on its path. If the feature is
        known, the factor indicates whether the row follows the path; otherwise it is the fraction
        of training rows that do. The Shapley values of a product are integrals of a polynomial,
        which Gauss-Legendre quadrature evaluates exactly. They are precomputed in a lookup table
        per leaf, indexed by a bitmask of the features on which a row follows the path.
        """
        goes_right = {
            n: batch.values[slot] > threshold
            for n, (slot, threshold) in self.splits.items()
        }
        shap_values = {slot: np.zeros(batch.n_rows) for slot, _ in self.splits.values()}
        points, weights = np.polynomial.legendre.leggauss(max(self.leaves).bit_length())
        points, weights = (points + 1) / 2, weights / 2
        for leaf, value in self.leaves.items():
            fractions, on_path = {}, {}
            for node in (leaf >> shift for shift in range(leaf.bit_length() - 1)):
                slot = self.splits[node // 2][0]
                fractions[slot] = fractions.get(slot, 1.0) * _row_fraction(
                    node_counts, node, node // 2
                )
                on_path[slot] = on_path.get(slot, True) & (
                    goes_right[node // 2] == bool(node % 2)
                )
            unknown = np.array(list(fractions.values()))
            known = (
                np.arange(2 ** len(fractions))[:, None] >> np.arange(len(fractions))
            ) & 1
            factors = unknown + points[:, None, None] * (known - unknown)
            leave_one_out = factors.prod(axis=2, keepdims=True) / factors
            lookup = (
                value
                * (known - unknown)
                * (weights[:, None, None] * leave_one_out).sum(axis=0)
            )
            bitmask = sum(
                flags * (1 << bit) for bit, flags in enumerate(on_path.values())
            )
            for bit, slot in enumerate(fractions):
                shap_values[slot] += lookup[bitmask, bit]
        return shap_values


def _row_fraction(node_counts: Mapping[int, int], node: int, ancestor: int) -> float:
    return 1.0 if node == ancestor else node_counts[node] / node_counts[ancestor]


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log-odds are ``base`` plus the sum of the tree predictions."""

    base: float
    trees: tuple[Tree, ...] = ()

    def first(self, n_trees: int) -> BoostedTrees:
        """Return the model truncated to its first ``n_trees`` trees."""
        return BoostedTrees(self.base, self.trees[:n_trees])

    def split_counts(self) -> Counter[int]:
        """Count the splits on each feature slot."""
        return Counter(slot for tree in self.trees for slot, _ in tree.splits.values())

    def log_odds(self, batch: Batch) -> np.ndarray:
        """Return each row's log-odds of the positive class."""
        return sum(
            (tree.predict(batch) for tree in self.trees),
            np.full(batch.n_rows, self.base),
        )

    def to_json(self) -> dict:
        """Return the model as a JSON-serializable dict, at full precision."""
        trees = [
            {"splits": dict(tree.splits), "leaves": dict(tree.leaves)}
            for tree in self.trees
        ]
        return {"base": self.base, "trees": trees}

    @classmethod
    def from_json(cls, data: Mapping) -> BoostedTrees:
        """Deserialize a model from the output of ``to_json``."""
        trees = (
            Tree(
                {int(node): tuple(split) for node, split in tree["splits"].items()},
                {int(node): value for node, value in tree["leaves"].items()},
            )
            for tree in data["trees"]
        )
        return cls(data["base"], tuple(trees))
