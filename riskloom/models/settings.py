"""Hyperparameters for training boosted trees."""

from __future__ import annotations

from dataclasses import dataclass

from riskloom.operators.folds import SEED


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of one boosted-tree model. Each boosting round adds one tree.

    Training stops ``patience`` rounds after the best held-out AUC. Each tree is grown to
    ``max_depth`` and pruned to ``max_leaves``, keeping its best splits. ``row_share`` is the
    fraction of rows sampled per tree and ``feature_share`` the fraction of features sampled per
    node. ``skip_copies`` excludes features that duplicate an earlier one at float32 precision.

    A ``trees_per_step`` above 1 trades accuracy for speed: that many trees are fitted in the same
    passes from the same gradients. Keep ``trees_per_step * learning_rate`` well below 1.
    """

    max_rounds: int
    patience: int
    learning_rate: float
    max_depth: int
    max_leaves: int
    min_leaf_rows: int
    row_share: float
    feature_share: float
    max_bins: int = 255
    trees_per_step: int = 1
    skip_copies: bool = True
    seed: int = SEED

    def __post_init__(self) -> None:
        for name in (
            "max_rounds",
            "patience",
            "max_depth",
            "min_leaf_rows",
            "trees_per_step",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("max_leaves", "max_bins"):
            if getattr(self, name) < 2:
                raise ValueError(f"{name} must be at least 2")
        for name in ("learning_rate", "row_share", "feature_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")
