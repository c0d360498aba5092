"""Shared expressions and transformations that keep definitions consistent across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, try_divide

from riskloom.operators.cleaning import nans_to_null, sentinels_to_null
from riskloom.operators.columns import numeric_columns, string_columns
from riskloom.operators.folds import FOLD_COL
from riskloom.operators.reshape import SPLIT_COL, TRAIN, melt
from riskloom.plans.features.profiles import APPLICATION_FORMULAS, PAYMENT_FORMULAS
from riskloom.sources.schemas import APPLICANT_ID, EMPLOYMENT_SENTINEL, LABEL_COL


def is_defaulted() -> Column:
    """Return whether an application is labelled as a default; false if the label is null."""
    return col(LABEL_COL).eqNullSafe(1)


def training_default_rate() -> Column:
    """Return the default rate of a group's training rows, or null if it has none."""
    return try_divide(count_if(is_defaulted()), count_if(col(SPLIT_COL) == TRAIN))


def join_folds(applications: DataFrame, folds: DataFrame) -> DataFrame:
    """Add the ``fold`` column, which is null for rows outside the training split."""
    assignments = folds.select(col(APPLICANT_ID).alias("_assigned"), FOLD_COL)
    join_condition = (col(APPLICANT_ID) == col("_assigned")) & (col(SPLIT_COL) == TRAIN)
    return applications.join(assignments, join_condition, "left").drop("_assigned")


def clean_numeric_columns(applications: DataFrame) -> DataFrame:
    """Replace NaN and the "not employed" sentinel value with null."""
    return sentinels_to_null(nans_to_null(applications), EMPLOYMENT_SENTINEL)


def numeric_input_columns(applications: DataFrame) -> list[str]:
    """Return the numeric application column names, excluding the ID and label."""
    return numeric_columns(applications, exclude=(APPLICANT_ID, LABEL_COL))


def melt_numeric_columns(applications: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Clean the numeric inputs and unpivot them into ``column_name`` and ``value`` rows."""
    return melt(
        clean_numeric_columns(applications),
        id_cols,
        numeric_input_columns(applications),
    )


def melt_categorical_columns(
    applications: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the string columns into ``column_name`` and ``level`` rows."""
    categorical_cols = string_columns(applications, exclude=[SPLIT_COL])
    return melt(
        applications, id_cols, categorical_cols, value="level", value_type="string"
    )


def with_income_ratios(applications: DataFrame) -> DataFrame:
    """Add the credit-to-income and annuity-to-income ratios."""
    ratio_cols = ("credit_income_ratio", "annuity_income_ratio")
    return applications.withColumns(
        {name: APPLICATION_FORMULAS[f"app_{name}"].column() for name in ratio_cols}
    )


def prepare_payments(payments: DataFrame) -> DataFrame:
    """Drop payments with no applicant ID, convert NaN to null and add timing and amount metrics.

    All four added columns are null for a missed payment, so it counts as neither late nor on time.
    """
    formula_keys = {
        "payment_ratio": "ins_payment_ratio",
        "shortfall": "ins_payment_diff",
        "days_late": "ins_dpd",
        "days_early": "ins_dbd",
    }
    cleaned_df = nans_to_null(payments.where(col(APPLICANT_ID).isNotNull()))
    return cleaned_df.withColumns(
        {name: PAYMENT_FORMULAS[key].column() for name, key in formula_keys.items()}
    )
