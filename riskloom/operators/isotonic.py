"""Exact distributed isotonic regression of rates, with at most one block of steps per task.

The pool adjacent violators algorithm (PAVA) reaches the optimal fit regardless of merge order.
Each contiguous block is therefore pooled independently and the remaining steps are split into new
blocks, until they fit in one block or no violations remain across any block boundary.
"""

from __future__ import annotations

from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence

from riskloom.operators.ordering import with_row_number
from riskloom.sources.workspace import materialize

STEPS_PER_BLOCK = 200_000

_STEPS_SCHEMA = "first long, last long, n_rows long, n_positive long"


def fit_decreasing_isotonic(
    counts_df: DataFrame, score_col: str, block_size: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Add ``probability``, the least-squares fit of the rates that is non-increasing in the score.

    ``counts_df`` must have one row per score, with ``n_rows`` and ``n_positive`` columns.
    """
    if block_size < 2:
        raise ValueError("block_steps must be at least 2")
    points_df = materialize(with_row_number(counts_df, [], [score_col], "position"))
    steps_df = _pool_adjacent_violators(points_df, block_size)

    # Replicate each step to every block it spans, then forward-fill its rate from its start position.
    block_ids = sequence(_block_id("first", block_size), _block_id("last", block_size))
    step_starts_df = steps_df.select(
        explode(block_ids).alias("block"),
        col("first").alias("position"),
        (col("n_positive") / col("n_rows")).alias("rate"),
    )
    combined_df = points_df.withColumn("block", _block_id("position", block_size))
    combined_df = combined_df.unionByName(step_starts_df, allowMissingColumns=True)
    probability = F.min("rate").over(Window.partitionBy("block").orderBy("position"))
    fitted_df = combined_df.withColumn("probability", probability).where("rate IS NULL")
    return fitted_df.select(*counts_df.columns, "probability")


def _block_id(position_col: str, block_size: int, offset: int = 0) -> Column:
    return expr(f"(`{position_col}` - 1 + {offset}) DIV {block_size}")


def _pool_adjacent_violators(points_df: DataFrame, block_size: int) -> DataFrame:
    """Return the ``first`` and ``last`` position and the counts of each fitted step."""

    def pool_block(block: pa.Table) -> pa.Table:
        block = block.drop_columns(["block", "position"]).sort_by("first")
        stack = []
        for first, last, n_rows, n_positive in zip(*block.to_pydict().values()):
            while stack and stack[-1][3] * n_rows <= n_positive * stack[-1][2]:
                first, _, prev_n_rows, prev_n_positive = stack.pop()
                n_rows = n_rows + prev_n_rows
                n_positive = n_positive + prev_n_positive
            stack.append((first, last, n_rows, n_positive))
        return pa.table(list(zip(*stack)), names=block.column_names)

    numbered_df = points_df.selectExpr(
        "position AS first", "position AS last", "n_rows", "n_positive", "position"
    )
    step_counts = [points_df.count()]
    for offset in cycle([0, block_size // 2]):
        fits_one_block = step_counts[-1] <= block_size
        block_id = _block_id("position", block_size, 0 if fits_one_block else offset)
        blocks = numbered_df.withColumn("block", block_id).groupBy("block")
        steps_df = materialize(blocks.applyInArrow(pool_block, _STEPS_SCHEMA))
        step_counts.append(steps_df.count())
        if fits_one_block or step_counts[-3:] == [step_counts[-1]] * 3:
            return steps_df
        numbered_df = with_row_number(steps_df, [], ["first"], "position")
