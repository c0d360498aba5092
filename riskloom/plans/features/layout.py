"""Feature table layouts: the input columns and category levels fitted from the data.

A profile and a layout together determine every feature and its position. Saving the layout
allows a later run to build the same features for new applicants.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, NumericType

from riskloom.operators.cleaning import sentinels_to_null
from riskloom.operators.columns import column_names, require_columns
from riskloom.operators.encoding import Levels, fit_levels
from riskloom.operators.reshape import SPLIT_COL
from riskloom.plans.features.profiles import ApplicationBlock, HistoryBlock
from riskloom.sources.schemas import APPLICANT_ID, ID_COLUMNS, LABEL_COL


@dataclass(frozen=True)
class TableLayout:
    """A table's numeric input columns and the levels of its categorical input columns."""

    numbers: list[str]
    levels: Levels

    @property
    def columns(self) -> list[str]:
        """All input columns."""
        return [*self.numbers, *self.levels]


Layout = dict[str, TableLayout]


def required_input_columns(block: ApplicationBlock | HistoryBlock) -> set[str]:
    """Return the input columns required by a block's definition."""
    required_cols = {APPLICANT_ID, *block.sentinels}
    required_cols.update(
        column for formula in block.derived.values() for column in formula.inputs
    )
    if isinstance(block, HistoryBlock):
        required_cols.update(block.columns or ())
        required_cols.update(block.counted.values())
        required_cols.update(column for column, _ in block.segments.values())
        if block.snapshots:
            required_cols.add(block.snapshots.key)
    return required_cols


def fit_layout(
    blocks: Iterable[ApplicationBlock | HistoryBlock], tables: Mapping[str, DataFrame]
) -> Layout:
    """Fit the layout of the blocks' source tables in a single job over their string columns."""
    numeric_cols, category_dfs = {}, {}
    for block in blocks:
        table_name = block.table
        require_columns(tables[table_name], required_input_columns(block), table_name)
        category_dfs[table_name] = sentinels_to_null(
            tables[table_name].drop(SPLIT_COL), block.sentinels
        )
        numeric_cols[table_name] = _numeric_input_columns(tables[table_name])
        if isinstance(block, ApplicationBlock):
            continue
        if block.columns is not None:
            numeric_cols[table_name] = list(block.columns)
        if not block.encodes_text:
            keyed_df = category_dfs[table_name].where(col(APPLICANT_ID).isNotNull())
            category_dfs[table_name] = keyed_df.select(*block.counted.values())
        if block.snapshots:
            child_name = block.snapshots.table
            numeric_cols[child_name], category_dfs[child_name] = (
                _numeric_input_columns(tables[child_name]),
                tables[child_name],
            )
    levels = fit_levels(
        {name: df.drop(*ID_COLUMNS) for name, df in category_dfs.items()}
    )
    return {
        name: TableLayout(numeric_cols[name], levels[name]) for name in numeric_cols
    }


def _numeric_input_columns(df: DataFrame) -> list[str]:
    return column_names(
        df, (NumericType, BooleanType), exclude=(*ID_COLUMNS, LABEL_COL)
    )
