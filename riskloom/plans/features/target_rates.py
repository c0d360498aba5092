"""Target encoding by default rate, for columns with too many levels to one-hot encode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, lit, try_divide

from riskloom.operators.folds import FOLD_COL, FOLDS, SEED
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import SPLIT_COL
from riskloom.plans.common import join_folds, melt_categorical_columns, is_defaulted
from riskloom.plans.evaluation.ranking import stratified_folds
from riskloom.sources.schemas import APPLICANT_ID, LABEL_COL
from riskloom.sources.tables import read_applications
from riskloom.sources.workspace import materialize, resolve_output_folder, write_table

LEVEL_KEY_COLUMNS = ("column_name", "level")


def category_default_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prior_rows: float = 20.0,
    seed: int = SEED,
) -> DataFrame:
    """Target-encode each application's categories as default rates, without leaking its label.

    Training rows use out-of-fold rates, and new applicants use rates from all training rows. Each
    level is smoothed with ``prior_rows`` pseudo-observations at the overall rate of those same
    rows, which shrinks rare and unseen levels towards that rate. Per-level counts are written to
    ``levels.parquet``.
    """
    folds_df = materialize(stratified_folds(spark, data_dir, seed))
    applications = materialize(join_folds(read_applications(spark, data_dir), folds_df))
    melted_df = melt_categorical_columns(
        applications, [SPLIT_COL, APPLICANT_ID, LABEL_COL, FOLD_COL]
    )
    counts_df = (
        melted_df.where(col(FOLD_COL).isNotNull())
        .groupBy(*LEVEL_KEY_COLUMNS)
        .agg(*_out_of_fold_counts())
    )
    folder = resolve_output_folder(spark, "category_default_rates", output_dir)
    levels_df = write_table(counts_df, f"{folder}/levels.parquet")

    fold_index = coalesce(FOLD_COL, lit(0))
    total_rows, total_defaults = folds_df.agg(*_out_of_fold_counts()).first()
    overall_rate = try_divide(
        lit(total_defaults)[fold_index], lit(total_rows)[fold_index]
    )
    n_rows, n_positive = (
        coalesce(col(name)[fold_index], lit(0)) for name in ("n_rows", "n_positive")
    )
    smoothed_rate = try_divide(
        n_positive + prior_rows * overall_rate, n_rows + prior_rows
    )
    return lookup_join(melted_df, levels_df, LEVEL_KEY_COLUMNS).select(
        SPLIT_COL,
        APPLICANT_ID,
        FOLD_COL,
        *LEVEL_KEY_COLUMNS,
        n_rows.alias("n_rows"),
        smoothed_rate.alias("default_rate"),
    )


def _out_of_fold_counts() -> list[Column]:
    """Return row and default count arrays; element n excludes fold n, and element 0 covers all."""
    out_of_fold_filters = [col(FOLD_COL) != fold for fold in (0, *FOLDS)]
    return [
        array(*map(count_if, out_of_fold_filters)).alias("n_rows"),
        array(
            *(count_if(condition & is_defaulted()) for condition in out_of_fold_filters)
        ).alias("n_positive"),
    ]
