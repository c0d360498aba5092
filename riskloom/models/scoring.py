"""Partition-local scoring of packed feature rows with fitted trees.

Thousands of trees are too many for one SQL expression, so they are evaluated on Arrow batches.
The batches contain only the features used in splits, and feature rows are never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, lit

from riskloom.models.trees import Batch, BoostedTrees
from riskloom.operators.features import FEATURES_COL, select_slots
from riskloom.operators.folds import FOLD_COL

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NodeRowCounts = Sequence[Mapping[int, int]]


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def used_slots(*models: BoostedTrees) -> list[int]:
    """Return the feature slots that any of the models splits on, in ascending order."""
    return sorted({slot for model in models for slot in model.split_counts()})


def log_odds_array(
    models: Sequence[BoostedTrees], held_out: Sequence[int] | None = None
) -> Column:
    """Return an array column with each model's log-odds.

    If ``held_out`` gives each model's validation fold, rows with a fold are scored out-of-fold:
    only the models that held out that fold score them, and the other entries are null.
    """
    slots = used_slots(*models)

    @arrow_udf("array<double>")
    def predict_log_odds(values: pa.Array, folds: pa.Array) -> pa.Array:
        batch = _to_batch(values, slots)
        row_folds = folds.to_numpy(zero_copy_only=False)
        scores = np.full((batch.n_rows, len(models)), np.nan)
        for model_index, model in enumerate(models):
            if held_out is None:
                scores[:, model_index] = model.log_odds(batch)
            else:
                mask = (row_folds == held_out[model_index]) | np.isnan(row_folds)
                scores[mask, model_index] = model.log_odds(batch.where(mask))
        return to_list_array(scores)

    return predict_log_odds(
        select_slots(slots), lit(0) if held_out is None else col(FOLD_COL)
    )


def count_node_rows(rows: DataFrame, model: BoostedTrees) -> NodeRowCounts:
    """Count the rows that reach each node of each tree."""
    slots = used_slots(model)
    nodes = [
        (tree_index, node)
        for tree_index, tree in enumerate(model.trees)
        for node in tree.nodes
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(nodes), np.int64)
        for record_batch in batches:
            batch = _to_batch(record_batch[FEATURES_COL], slots)
            counts = []
            for tree in model.trees:
                rows_by_node = tree.reached(batch)
                counts += [len(rows_by_node[node]) for node in tree.nodes]
            totals += counts
        yield pa.record_batch({"position": np.arange(len(nodes)), "n_rows": totals})

    features_df = rows.select(select_slots(slots).alias(FEATURES_COL))
    partial_counts_df = features_df.mapInArrow(
        count_partition, "position bigint, n_rows bigint"
    )
    totals = dict(partial_counts_df.groupBy("position").sum("n_rows").collect())
    node_counts = [{} for _ in model.trees]
    for position, (tree_index, node) in enumerate(nodes):
        node_counts[tree_index][node] = totals.get(position, 0)
    return node_counts


def base_value(model: BoostedTrees, node_counts: NodeRowCounts) -> float:
    """Return the SHAP base value: the mean log-odds over the training rows."""
    return model.base + sum(
        tree.expected_value(n) for tree, n in zip(model.trees, node_counts)
    )


def contributions_array(model: BoostedTrees, node_counts: NodeRowCounts) -> Column:
    """Return each row's Shapley values for ``used_slots``, summing to log-odds minus base value."""
    slots = used_slots(model)
    index_by_slot = {slot: index for index, slot in enumerate(slots)}

    @arrow_udf("array<double>")
    def compute_shapley_values(values: pa.Array) -> pa.Array:
        batch = _to_batch(values, slots)
        totals = np.zeros((len(slots), batch.n_rows))
        for tree, counts in zip(model.trees, node_counts):
            for slot, contribution in tree.shapley_values(batch, counts).items():
                totals[index_by_slot[slot]] += contribution
        return to_list_array(totals.T)

    return compute_shapley_values(select_slots(slots))


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert packed feature rows to a matrix, mapping null to NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def _to_batch(arrays: pa.Array, slots: Sequence[int]) -> Batch:
    return Batch(len(arrays), dict(zip(slots, to_matrix(arrays).T.copy())))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))
