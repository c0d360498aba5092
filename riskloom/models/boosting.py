"""Gradient boosting for a binary outcome, with early stopping on held-out AUC.

MLlib fits the individual trees. Its ``GBTClassifier`` has no warm start, so it cannot stop early on
a metric, and it gives the first tree full weight regardless of the learning rate. This module uses
MLlib's weighted regression trees instead: fitted to the working response of the logistic loss,
their leaves are Newton steps (Friedman, Hastie and Tibshirani, 2000).

The rows are sorted and binned once. All folds and variants train concurrently on that shared copy,
which stores each model's current log-odds, so a late round costs no more than an early one.
"""

from __future__ import annotations

import heapq
import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.models.binning import (
    BINNED,
    Bins,
    fit_bins,
    goes_left_sql,
    deduplicate_slots,
)
from riskloom.models.settings import BoostingSettings
from riskloom.models.training_rows import (
    SubsampleSpec,
    ModelRows,
    RowRequest,
    TrainingRows,
)
from riskloom.models.trees import BoostedTrees, Tree
from riskloom.operators.features import FeatureFrame
from riskloom.operators.folds import FOLD_COL
from riskloom.sources.workspace import clean_up_shuffle_files

# Every task shuffles one histogram per node, which costs as much as reading a few thousand rows,
# so partitions should be large. Small tables get a few smaller ones to retain some parallelism.
_ROWS_PER_PARTITION = 40_000
_MAX_CELLS_PER_PARTITION = 48_000_000
_ROWS_PER_SMALL_PARTITION = 5_000
_MAX_SMALL_PARTITIONS = 4

# Number of fold models that saturates all cores. On large tables MLlib samples split candidates per
# task, so a model's task count must not depend on how many other models are training concurrently.
_FOLDS_TO_FILL_CORES = 3

# Never process all of a model's rows in a single task, however many models share the cores.
_MIN_TASKS_PER_MODEL = 2

# MLlib caches four bytes per row and feature while fitting a tree, and spills to disk when memory
# runs out. Above this many cells per core, models not needed to saturate the cores are queued.
_CACHED_CELLS_PER_CORE = 250_000_000

# Unpacking cost grows with vector length, so at this many features or more, trees read the bytes.
_LONG_VECTOR = 32

# Number of steps between evaluating the new rounds and updating the stored log-odds.
_STEPS_PER_STAGE = 10

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingTask:
    """Specification of one model to train on the given feature ``slots`` (default: all).

    With a ``held_out`` fold, the model trains on the other folds and uses that one for early
    stopping. Otherwise it trains on all rows for ``max_rounds``.
    """

    settings: BoostingSettings
    held_out: int | None = None
    slots: tuple[int, ...] | None = None


@dataclass(eq=False)
class FitResult:
    """A task's model and its held-out AUC after each round (None if a class is absent).

    ``inputs`` are the candidate feature slots for its splits.
    """

    task: TrainingTask
    grown: BoostedTrees
    curve: list[float | None] = field(default_factory=list)
    inputs: Sequence[int] = ()

    @property
    def best_iteration(self) -> int:
        """The earliest round with the highest AUC, or the last round if no fold was held out."""
        return (
            len(self.grown.trees)
            if self.task.held_out is None
            else best_iteration(self.curve)
        )

    @property
    def model(self) -> BoostedTrees:
        """The ensemble truncated to the best iteration."""
        return self.grown.first(self.best_iteration)

    @property
    def auc(self) -> float | None:
        """The held-out AUC of ``model``."""
        return self.curve[self.best_iteration - 1] if self.curve else None

    @property
    def last_round(self) -> int:
        """The round at which training stops unless the AUC improves first."""
        settings = self.task.settings
        if self.task.held_out is None:
            return settings.max_rounds
        return min(settings.max_rounds, best_iteration(self.curve) + settings.patience)

    @property
    def needs_trees(self) -> bool:
        """Whether the model has yet to reach ``last_round``."""
        return len(self.grown.trees) < self.last_round

    def record(self, aucs: Sequence[float | None]) -> None:
        """Append AUCs to the validation curve, ignoring rounds after ``last_round``."""
        for auc in aucs:
            if len(self.curve) < self.last_round:
                self.curve.append(auc)


def best_iteration(curve: Sequence[float | None]) -> int:
    """Return the earliest round (1-based) with the highest AUC, or 1 if no AUC is available."""
    valid_aucs = [auc for auc in curve if auc is not None]
    return curve.index(max(valid_aucs)) + 1 if valid_aucs else 1


def fit_models(
    data: FeatureFrame,
    positive: Column,
    tasks: Sequence[TrainingTask],
    known_bins: Sequence[Bins] | None = None,
) -> list[FitResult]:
    """Train all tasks on materialized rows and return the results in task order."""
    stage_results = fit_in_stages(
        data, positive, list(dict.fromkeys(tasks)), known_bins=known_bins
    )
    fits_by_task = {fit.task: fit for fit in stage_results}
    return [fits_by_task[task] for task in tasks]


def fit_in_stages(
    data: FeatureFrame,
    positive: Column,
    tasks: Sequence[TrainingTask],
    resume_from: Mapping[TrainingTask, FitResult] | None = None,
    known_bins: Sequence[Bins] | None = None,
) -> Iterator[FitResult]:
    """Train all tasks on materialized rows, yielding each fit after every stage.

    A fit is yielded for the last time once ``needs_trees`` is false. Pass any earlier state in
    ``resume_from`` to resume training; the result is identical given the same number of cores.
    When training repeatedly on the same rows, pass their ``fit_bins`` output as ``known_bins``.
    """
    if not tasks:
        return
    df = (
        data.rows
        if FOLD_COL in data.rows.columns
        else data.rows.withColumn(FOLD_COL, lit(0))
    )
    spark = df.sparkSession
    counts_df = df.groupBy(FOLD_COL).agg(count("*"), count_if(positive))
    max_bins = max(task.settings.max_bins for task in tasks)
    fold_counts, bins = run_concurrently(
        spark, counts_df.collect, lambda: known_bins or fit_bins(data, max_bins)
    )
    fits = [
        (resume_from or {}).get(task)
        or FitResult(task, _initial_model(task, fold_counts))
        for task in tasks
    ]
    for fit in fits:
        slots = fit.task.slots or range(len(bins))
        fit.inputs = (
            deduplicate_slots(slots, bins)
            if fit.task.settings.skip_copies
            else sorted(slots)
        )
    n_rows = sum(n for _, n, _ in fold_counts)
    n_cores = spark.sparkContext.defaultParallelism
    training_rows = TrainingRows.prepare(
        df,
        positive,
        {
            slot: bins[slot]
            for slot in sorted({slot for fit in fits for slot in fit.inputs})
        },
        [fit.grown for fit in fits],
        lambda binned_df: repartition_for_training(
            binned_df, data.id_columns, n_rows, len(bins)
        ),
    )

    def train_stage() -> list[list[Tree]]:
        n_cells = max(n_rows * max(len(fit.inputs) for fit in fits), 1)
        max_concurrent = max(
            n_cores * _CACHED_CELLS_PER_CORE // n_cells, _FOLDS_TO_FILL_CORES
        )
        model_rows = training_rows.of_models(
            [_build_row_request(fit, n_cores) for fit in fits], max_concurrent
        )

        def train_model(index: int, task: TrainingTask | None = None) -> list[Tree]:
            fit = replace(fits[index], task=task or fits[index].task)
            if (
                _training_size(fit.task, fold_counts)[0]
                < 2 * fit.task.settings.min_leaf_rows
            ):
                return [Tree({}, {1: 0.0})] * (fit.last_round - len(fit.grown.trees))
            return _grow_trees(model_rows[index], fit, bins)

        first_steps = {
            _first_step_task(fit.task): index for index, fit in enumerate(fits)
        }
        if len(first_steps) == len(fits) or any(fit.grown.trees for fit in fits):
            return map_concurrently(spark, train_model, range(len(fits)))
        shared_trees = dict(
            map_concurrently(
                spark,
                lambda task: (task, train_model(first_steps[task], task)),
                first_steps,
            )
        )
        return [
            [
                tree.scaled(fit.task.settings.learning_rate)
                for tree in shared_trees[_first_step_task(fit.task)]
            ]
            for fit in fits
        ]

    try:
        while fits:
            new_trees = train_stage()
            curves = training_rows.held_out_aucs(
                new_trees, [fit.task.held_out for fit in fits]
            )
            for fit, trees, aucs in zip(fits, new_trees, curves):
                fit.grown = BoostedTrees(fit.grown.base, (*fit.grown.trees, *trees))
                fit.record(aucs)
                progress = (fit.task.held_out, len(fit.grown.trees), fit.auc)
                _log.info("Held-out fold %s: %d trees, best AUC %s", *progress)
                yield fit
            unfinished = {
                index: new_trees[index]
                for index, fit in enumerate(fits)
                if fit.needs_trees
            }
            if fits := [fits[index] for index in unfinished]:
                training_rows = training_rows.advanced(unfinished)
    finally:
        training_rows.release()


def repartition_for_training(
    rows: DataFrame, ids: Sequence[str], n_rows: int, width: int
) -> DataFrame:
    """Repartition rows into even partitions sized for tree training, sorted deterministically.

    MLlib samples rows by position, so this keeps reruns and task retries reproducible.
    """
    n_partitions = max(
        n_rows // _ROWS_PER_PARTITION,
        n_rows * width // _MAX_CELLS_PER_PARTITION,
        min(n_rows // _ROWS_PER_SMALL_PARTITION + 1, _MAX_SMALL_PARTITIONS),
    )
    return rows.repartition(n_partitions, *ids).sortWithinPartitions(*ids)


def _training_size(
    task: TrainingTask, fold_counts: Sequence[tuple[int, int, int]]
) -> tuple[int, int]:
    """Return the total and positive row counts across a task's training folds."""
    train_counts = [counts for counts in fold_counts if counts[0] != task.held_out]
    return sum(n for _, n, _ in train_counts), sum(n for _, _, n in train_counts)


def _initial_model(
    task: TrainingTask, fold_counts: Sequence[tuple[int, int, int]]
) -> BoostedTrees:
    n_rows, n_positive = _training_size(task, fold_counts)
    return BoostedTrees(math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)))


def _first_step_task(task: TrainingTask) -> TrainingTask:
    """Return the task's unscaled first step, shared by tasks that differ only in learning rate."""
    n_trees = min(task.settings.trees_per_step, task.settings.max_rounds)
    return replace(
        task, settings=replace(task.settings, learning_rate=1.0, max_rounds=n_trees)
    )


def _seed(settings: BoostingSettings, n_fitted: int) -> int:
    """Return a step's seed. Seeds are spaced far apart because the partition index is added."""
    return settings.seed + 1_000_003 * n_fitted


def _build_row_request(fit: FitResult, n_cores: int) -> RowRequest:
    """Build the row request for a fit's next stage.

    With several trees per step, each tree samples its own rows without repartitioning.
    """
    settings = fit.task.settings
    held_out = fit.task.held_out
    seeds = (
        _seed(settings, len(fit.grown.trees) + step) for step in range(_STEPS_PER_STAGE)
    )
    n_concurrent = 1 if held_out is None else _FOLDS_TO_FILL_CORES
    n_tasks = max(math.ceil(n_cores / n_concurrent), _MIN_TASKS_PER_MODEL)
    subsample = SubsampleSpec(held_out, settings.row_share, tuple(seeds))
    return RowRequest(
        fit.inputs, subsample, n_tasks if settings.trees_per_step == 1 else None
    )


def _grow_trees(own: ModelRows, fit: FitResult, bins: Sequence[Bins]) -> list[Tree]:
    """Fit one stage of trees on a model's training rows, starting from their ``log_odds``."""
    settings, trees = fit.task.settings, []
    for step in range(_STEPS_PER_STAGE):
        n_fitted = len(fit.grown.trees) + len(trees)
        if n_fitted >= fit.last_round:
            break
        n_trees = min(settings.trees_per_step, settings.max_rounds - n_fitted)
        step_df = own.rows.where(col("drawn")[step]) if own.is_dealt else own.rows
        train_df = _update_log_odds(step_df, trees, fit.inputs, own.bins).selectExpr(
            "vector",
            "1 / (1 + exp(-log_odds)) AS p",
            "greatest(p * (1 - p), 1e-6D) AS weight",
            "(outcome - p) / weight AS label",
        )
        estimator = RandomForestRegressor(
            featuresCol="vector",
            weightCol="weight",
            leafCol="leaves",
            numTrees=n_trees,
            maxDepth=min(settings.max_depth, settings.max_leaves - 1),
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_leaf_rows,
            subsamplingRate=1.0 if own.is_dealt else settings.row_share,
            bootstrap=False,
            featureSubsetStrategy=repr(float(settings.feature_share)),
            seed=_seed(settings, n_fitted),
        )
        with own.turn:
            forest = estimator.fit(train_df)
        clean_up_shuffle_files(train_df.sparkSession)
        trees += [
            _convert_mllib_tree(mllib_tree, fit, bins) for mllib_tree in forest.trees
        ]
    return trees


def _update_log_odds(
    rows: DataFrame, trees: Sequence[Tree], slots: Sequence[int], bins: Sequence[Bins]
) -> DataFrame:
    """Add the trees' predictions to the ``log_odds`` column.

    A short vector is unpacked once for all trees. With a long vector, the trees need only a few of
    its values and read them directly from the ``BINNED`` bytes.
    """
    if not trees:
        return rows
    is_long_vector = len(slots) >= _LONG_VECTOR
    byte_predicate = goes_left_sql(bins)

    def vector_predicate(slot: int, encoded: float) -> str:
        return f"{BINNED}[{slots.index(slot)}] <= {encoded}D"

    def tree_to_sql(tree: Tree, node: int = 1) -> str:
        if node in tree.leaves:
            return f"{tree.leaves[node]!r}D"
        slot, threshold = tree.splits[node]
        goes_left = (byte_predicate if is_long_vector else vector_predicate)(
            slot, bins[slot].encode(threshold)
        )
        return f"IF({goes_left}, {tree_to_sql(tree, 2 * node)}, {tree_to_sql(tree, 2 * node + 1)})"

    # A SQL lambda bypasses codegen, which would take longer than interpreting the trees.
    sum_sql = " + ".join(["log_odds", *map(tree_to_sql, trees)])
    wrapped_df = rows.withColumn(
        "wrapped", array(BINNED if is_long_vector else vector_to_array("vector"))
    )
    other_cols = (name for name in rows.columns if name != "log_odds")
    return wrapped_df.selectExpr(
        *other_cols, f"transform(wrapped, {BINNED} -> {sum_sql})[0] AS log_odds"
    )


def _convert_mllib_tree(
    mllib_tree: DecisionTreeRegressionModel, fit: FitResult, bins: Sequence[Bins]
) -> Tree:
    """Convert an MLlib tree to a ``Tree``, keeping the highest-gain splits up to ``max_leaves``.

    A node's best split does not depend on other nodes, so the result matches leaf-wise growth.
    Each child's share of its parent's weight is derived from the parent and child means.
    """
    settings = fit.task.settings
    splits = {}
    leaves = {}
    candidates = []

    def add_leaf(node_id: int, node, mean: float, weight: float) -> None:
        leaves[node_id] = mean
        if _is_internal_node(node):
            heapq.heappush(candidates, (-weight * node.gain(), node_id, node, weight))

    root = mllib_tree._java_obj.rootNode()
    add_leaf(1, root, root.prediction(), 1.0)
    while candidates and len(leaves) < settings.max_leaves:
        _, node_id, node, weight = heapq.heappop(candidates)
        split = node.split()
        left = node.leftChild()
        right = node.rightChild()
        slot = fit.inputs[split.featureIndex()]
        splits[node_id] = (slot, bins[slot].threshold(split.threshold()))
        left_mean = left.prediction()
        right_mean = right.prediction()
        left_fraction = (leaves.pop(node_id) - right_mean) / (
            left_mean - right_mean or math.inf
        )
        add_leaf(2 * node_id, left, left_mean, weight * left_fraction)
        add_leaf(2 * node_id + 1, right, right_mean, weight * (1 - left_fraction))

    return Tree(splits, leaves).scaled(settings.learning_rate)


def _is_internal_node(node) -> bool:
    return node.getClass().getSimpleName() == "InternalNode"
