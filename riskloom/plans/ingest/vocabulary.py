"""Persisted category vocabularies, and the one-hot encodings and names derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    lower,
    regexp_replace,
    substring,
    when,
)

from riskloom.functions.names import UNSAFE_CHARS_PATTERN
from riskloom.operators.encoding import (
    count_levels,
    encode_sparse,
    level_order,
    build_indicator_table,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import with_row_number
from riskloom.operators.reshape import SPLIT_COL, TRAIN, union_with_tag
from riskloom.plans.features.profiles import FULL_PROFILE, LIGHT_PROFILE
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION
from riskloom.sources.tables import read_applications, read_tables
from riskloom.sources.workspace import materialize, resolve_output_folder, write_table

CATEGORICAL_SOURCE_TABLES = (
    APPLICATION,
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
)


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ordered levels of every categorical column, with their row counts.

    The last level of every column is null, even if the column contains no nulls.
    """
    tables = read_tables(spark, data_dir, CATEGORICAL_SOURCE_TABLES)
    counts_by_source = {
        name: count_levels(df.drop(SPLIT_COL)) for name, df in tables.items()
    }
    counts_df = union_with_tag(counts_by_source, "source")
    ranked_df = with_row_number(
        counts_df, ["source", "column_name"], [level_order()], "position"
    )
    vocabulary = ranked_df.select(
        "source", "column_name", col("position").cast("int"), "level", "n_rows"
    )
    folder = resolve_output_folder(spark, "category_vocabulary", output_dir)
    return write_table(vocabulary, f"{folder}/vocabulary.parquet")


def one_hot_saved_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode all applications with a saved vocabulary fitted on the training set only.

    New data therefore keeps the training feature layout; an unseen value sets no indicator.
    """
    applications = read_applications(spark, data_dir)
    indicators_df = build_indicator_table(
        applications.where(col(SPLIT_COL) == TRAIN).drop(SPLIT_COL)
    )
    folder = resolve_output_folder(spark, "one_hot_saved_vocabulary", output_dir)
    vocabulary = write_table(indicators_df, f"{folder}/vocabulary.parquet")
    return encode_sparse(applications, [SPLIT_COL, APPLICANT_ID], vocabulary)


def sanitize_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized name of every application indicator and flag remaining collisions.

    Duplicate truncated names only get a numeric suffix here, as in many tools. ``clash`` flags
    light profile names that are still equal ignoring case, and so would collide in a
    case-insensitive store. The feature tables avoid this by using ``sanitize_names``.
    """
    indicators_df = build_indicator_table(
        read_applications(spark, data_dir).drop(SPLIT_COL)
    )
    names_df = indicators_df.select(
        (col("indicator") + 1).alias("position"),
        concat_ws("_", "column_name", coalesce("level", lit("nan"))).alias("raw_name"),
    )
    sanitized_name = regexp_replace("raw_name", UNSAFE_CHARS_PATTERN, "_")
    for profile in (FULL_PROFILE, LIGHT_PROFILE):
        truncated_df = names_df.withColumn(
            "cut", substring(sanitized_name, 1, profile.max_name_length)
        )
        suffix = col("turn") - 1
        suffixed_name = concat_ws("_", "cut", when(suffix > 0, suffix.cast("string")))
        ranked_df = with_row_number(truncated_df, ["cut"], ["position"], "turn")
        names_df = ranked_df.select(
            *names_df.columns, suffixed_name.alias(f"{profile.name}_name")
        )
    names_df = materialize(names_df.withColumn("folded", lower("light_name")))
    collisions_df = materialize(
        names_df.groupBy("folded").agg((count("*") > 1).alias("clash"))
    )
    return lookup_join(names_df, collisions_df, ["folded"]).drop("folded")
