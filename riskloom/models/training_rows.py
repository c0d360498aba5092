"""Binned training data shared by several models, with each model's current log-odds."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from threading import Semaphore
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, rand, when

from riskloom.models.binning import (
    BINNED,
    Bins,
    binned_vector,
    shuffle_as_bytes,
    unbinned_batch,
    with_vectors,
)
from riskloom.models.scoring import log_odds_array, to_list_array, to_matrix, used_slots
from riskloom.models.similar_rows import LeafPartitioner
from riskloom.models.trees import BoostedTrees, Tree
from riskloom.operators.auc import exact_auc
from riskloom.operators.folds import FOLD_COL
from riskloom.sources.workspace import materialize


class SubsampleSpec(NamedTuple):
    """Row subsampling for a model's next rounds: one sample of the training folds per seed."""

    held_out: int | None
    share: float
    seeds: tuple[int, ...]

    @property
    def is_eligible(self) -> Column:
        """Whether a row is outside the held-out fold and can be sampled."""
        return (
            lit(True)
            if self.held_out is None
            else ~col(FOLD_COL).eqNullSafe(self.held_out)
        )

    @property
    def flags(self) -> Column:
        """Per seed, whether a single-tree forest would sample an eligible row in its partition.

        The flags are computed before repartitioning, so they do not depend on the number of cores.
        """
        sample_flags = (rand(seed + 1) < self.share for seed in self.seeds)
        return when(self.is_eligible, array(*sample_flags))


class RowRequest(NamedTuple):
    """A model's data request for a stage. Large tables are repartitioned to ``n_tasks``, if set."""

    slots: Sequence[int]
    draws: SubsampleSpec
    n_tasks: int | None


class ModelRows(NamedTuple):
    """One model's training rows. Repartitioned rows carry their sample flags in ``drawn``.

    Every task shuffles one histogram per node and feature, whose size barely depends on row count.
    Running one task per core instead of per partition keeps a tree's shuffle size from growing with
    the table. A model holds the ``turn`` semaphore while MLlib keeps its own copy of the rows.
    ``bins`` describes the slots in ``BINNED``.
    """

    rows: DataFrame
    is_dealt: bool
    turn: Semaphore
    bins: Mapping[int, Bins]


class TrainingRows:
    """Checkpointed training data with ``fold``, ``outcome``, ``BINNED`` bytes and ``log_odds``.

    Models are identified by their index in ``log_odds``. Only new trees are applied to these rows,
    and the row order is fixed, so a lost executor's partitions are reread from shared storage.
    Vectors are several times larger than the binned bytes, so they are built only as MLlib input.
    """

    def __init__(
        self,
        rows: DataFrame,
        bins: Mapping[int, Bins],
        partitioner: LeafPartitioner | None = None,
    ):
        checkpointed_df = materialize(rows)
        self._n_partitions = checkpointed_df.rdd.getNumPartitions()
        self._rows = checkpointed_df
        self._bins = bins
        self._similar = partitioner
        self._in_place = with_vectors(checkpointed_df, bins)

    @classmethod
    def prepare(
        cls,
        features: DataFrame,
        positive: Column,
        bins: Mapping[int, Bins],
        models: Sequence[BoostedTrees],
        order_rows: Callable[[DataFrame], DataFrame],
    ) -> TrainingRows:
        """Bin the packed feature slots listed in ``bins`` and initialize log-odds from ``models``.

        ``order_rows`` is applied after binning, when the rows are much smaller.
        """
        is_new = not any(model.trees for model in models)
        log_odds = (
            lit([model.base for model in models]) if is_new else log_odds_array(models)
        )
        rows = features.withColumns(
            {"outcome": positive.cast("double"), "log_odds": log_odds}
        )
        ordered_df = shuffle_as_bytes(rows, binned_vector(bins), bins, order_rows)
        return cls(ordered_df.select(FOLD_COL, "outcome", BINNED, "log_odds"), bins)

    def of_models(
        self, requests: Sequence[RowRequest], max_concurrency: int
    ) -> list[ModelRows]:
        """Return each model's training rows, with its slots in ``vector`` and its ``log_odds``.

        Models that request the same number of tasks share one repartition, and those that also use
        the same slots share one copy of the vectors. Vectors are cached only if they cover all
        slots and were not repartitioned, because the cache competes with MLlib's copies for memory.
        """
        specs = list(dict.fromkeys(request.draws for request in requests))
        has_subsets = len({tuple(request.slots) for request in requests}) > 1
        repartitioned = {
            n_tasks: self._dealt(specs, n_tasks)
            for n_tasks in {request.n_tasks for request in requests}
            if n_tasks and round(self._n_partitions / n_tasks) > 1
        }
        if has_subsets:
            repartitioned = {
                n_tasks: materialize(rows) for n_tasks, rows in repartitioned.items()
            }

        @cache
        def get_vectors(slots: tuple[int, ...], n_tasks: int | None) -> DataFrame:
            if n_tasks in repartitioned or len(slots) < len(self._bins):
                return materialize(
                    with_vectors(
                        repartitioned.get(n_tasks, self._rows), self._bins, slots
                    )
                )
            self._in_place.persist().count()
            return self._in_place

        model_rows = []
        semaphore = Semaphore(max_concurrency)
        for model_idx, (slots, spec, n_tasks) in enumerate(requests):
            rows = get_vectors(tuple(slots), n_tasks).where(spec.is_eligible)
            rows = rows.withColumn("log_odds", col("log_odds")[model_idx])
            if n_tasks in repartitioned:
                rows = rows.withColumn("drawn", col("drawn")[specs.index(spec)])
            model_rows.append(
                ModelRows(rows, n_tasks in repartitioned, semaphore, self._bins)
            )
        return model_rows

    def _dealt(self, specs: Sequence[SubsampleSpec], n_tasks: int) -> DataFrame:
        self._similar = self._similar or LeafPartitioner.fit(self._rows, self._bins)
        flagged_df = self._rows.withColumn(
            "drawn", array(*(spec.flags for spec in specs))
        )
        return self._similar.deal(flagged_df, n_tasks)

    def held_out_aucs(
        self, new_trees: Sequence[Sequence[Tree]], held_out: Sequence[int | None]
    ) -> list[list[float | None]]:
        """Return each model's exact AUC on its held-out fold, if any, after each new tree."""
        folds = {
            model_idx: fold
            for model_idx, fold in enumerate(held_out)
            if fold is not None
        }
        if not folds:
            return [[] for _ in new_trees]
        bins = self._bins
        slots = _slots_used_by_trees(new_trees)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in batches:
                for model_idx, fold in folds.items():
                    fold_rows = records.filter(records[FOLD_COL].to_numpy() == fold)
                    if not fold_rows.num_rows:
                        continue
                    batch = unbinned_batch(fold_rows[BINNED], bins, slots)
                    scores = to_matrix(fold_rows["log_odds"])[:, model_idx]
                    for step, tree in enumerate(new_trees[model_idx]):
                        scores = scores + tree.predict(batch)
                        model_ids = np.full(len(fold_rows), model_idx)
                        steps = np.full(len(fold_rows), step)
                        yield pa.record_batch(
                            {
                                "model": model_ids,
                                "step": steps,
                                "score": scores,
                                "y": fold_rows["outcome"],
                            }
                        )

        held_out_df = self._rows.where(col(FOLD_COL).isin(set(folds.values())))
        scored_df = held_out_df.mapInArrow(
            score_batches, "model bigint, step bigint, score double, y double"
        )
        auc_df = exact_auc(scored_df, "score", col("y") == 1, ["model", "step"])
        aucs = {(row.model, row.step): row.auc for row in auc_df.collect()}
        return [
            [
                aucs.get((model_idx, step))
                for step in range(len(trees))
                if model_idx in folds
            ]
            for model_idx, trees in enumerate(new_trees)
        ]

    def advanced(self, new_trees: Mapping[int, Sequence[Tree]]) -> TrainingRows:
        """Return rows with updated log-odds for only the given models, and unpersist these rows."""
        bins = self._bins
        slots = _slots_used_by_trees(list(new_trees.values()))

        @arrow_udf("array<double>")
        def update_log_odds(binned: pa.Array, log_odds: pa.Array) -> pa.Array:
            batch = unbinned_batch(binned, bins, slots)
            previous = to_matrix(log_odds)
            updated = [
                sum((tree.predict(batch) for tree in trees), previous[:, model_idx])
                for model_idx, trees in new_trees.items()
            ]
            return to_list_array(np.column_stack(updated))

        rows = self._rows.withColumn("log_odds", update_log_odds(BINNED, "log_odds"))
        updated_rows = TrainingRows(rows, bins, self._similar)
        self.release()
        return updated_rows

    def release(self) -> None:
        """Unpersist the cached vectors."""
        self._in_place.unpersist()


def _slots_used_by_trees(trees_by_model: Sequence[Sequence[Tree]]) -> list[int]:
    return used_slots(*(BoostedTrees(0.0, tuple(trees)) for trees in trees_by_model))
