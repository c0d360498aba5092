"""Jobs that build and write application features and complete feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, when, zip_with

from riskloom.functions.names import string_array
from riskloom.operators.compaction import FLOAT_TOLERANCE, compact_features
from riskloom.operators.encoding import active_indicator_names
from riskloom.operators.features import FLAG_TYPE, FeatureFrame
from riskloom.operators.reshape import SPLIT_COL, separate_splits
from riskloom.plans.features.blocks import (
    APPLICATION_ID_COLUMNS,
    build_application_features,
    derive_application_columns,
    build_feature_table,
)
from riskloom.plans.features.history import unpack_block_columns
from riskloom.plans.features.layout import Layout, fit_layout
from riskloom.plans.features.profiles import FULL_PROFILE, LIGHT_PROFILE, Profile
from riskloom.sources.schemas import APPLICATION, LABEL_COL
from riskloom.sources.tables import read_applications, read_tables
from riskloom.sources.workspace import (
    resolve_output_folder,
    materialize_partitioned,
    write_tables,
)


def build_features(
    spark: SparkSession, data_dir: str, profile: Profile
) -> tuple[FeatureFrame, Layout]:
    """Return a profile's lazy feature table and layout for all applications in ``data_dir``."""
    tables = read_tables(spark, data_dir, [APPLICATION, *profile.history_tables])
    layout = fit_layout(profile.blocks, tables)
    return build_feature_table(profile, tables, layout), layout


def application_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean applications, derive 15 affordability and rating features, and encode categories.

    Writes ``train`` and ``test`` tables with identical one-hot columns. The returned DataFrame
    instead lists each row's active indicators in an array, so its schema is data-independent.
    """
    return _encode_applications(spark, data_dir, FULL_PROFILE, output_dir)


def application_light(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``application_full``, but derive 12 features and keep unknown gender as a level."""
    return _encode_applications(spark, data_dir, LIGHT_PROFILE, output_dir)


def feature_table_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full profile's ``train`` and ``test`` tables from all eight sources.

    The tables are written in wide format, with integers downcast to their narrowest type and
    other features to single precision. The returned DataFrame is in long format, with one row per
    application and non-null feature, at full precision.
    """
    features = build_features(spark, data_dir, FULL_PROFILE)[0].transform(
        lambda df: materialize_partitioned(df, SPLIT_COL)
    )
    folder = resolve_output_folder(spark, "feature_table_full", output_dir)
    _write_splits(compact_features(features), FULL_PROFILE, folder)
    return features.long()


def feature_table_light(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the light profile's ``train`` and ``test`` tables.

    The tables are written in wide format. A feature is downcast to single precision only if all
    its values stay within ``FLOAT_TOLERANCE``. The returned DataFrame has one row per application,
    with indicators and level counts as arrays.
    """
    features, layout = build_features(spark, data_dir, LIGHT_PROFILE)
    features = features.transform(lambda df: materialize_partitioned(df, SPLIT_COL))
    folder = resolve_output_folder(spark, "feature_table_light", output_dir)
    _write_splits(compact_features(features, FLOAT_TOLERANCE), LIGHT_PROFILE, folder)

    application_features = [
        feature for feature in features.features if feature.block == APPLICATION
    ]
    indicator_names = [
        feature.name for feature in application_features if feature.dtype == FLAG_TYPE
    ]
    indicator_values = features.values(indicator_names)
    return features.rows.select(
        *APPLICATION_ID_COLUMNS,
        *features.columns(
            [
                feature.name
                for feature in application_features
                if feature.dtype != FLAG_TYPE
            ]
        ),
        array_compact(
            zip_with(
                string_array(indicator_names),
                indicator_values,
                lambda name, value: when(value == 1, name),
            )
        ).alias("indicators"),
        *(
            column
            for block in LIGHT_PROFILE.history
            for column in unpack_block_columns(features, block, layout)
        ),
    )


def _encode_applications(
    spark: SparkSession, data_dir: str, profile: Profile, output_dir: str | None
) -> DataFrame:
    applications = read_applications(spark, data_dir)
    layout = fit_layout([profile.application], {APPLICATION: applications})
    folder = resolve_output_folder(spark, f"application_{profile.name}", output_dir)
    _write_splits(
        build_application_features(profile.application, applications, layout),
        profile,
        folder,
    )
    categorical_cols = list(layout[APPLICATION].levels)
    df = derive_application_columns(profile.application, applications, layout)
    return df.withColumn("indicators", active_indicator_names(categorical_cols)).drop(
        *categorical_cols
    )


def _write_splits(features: FeatureFrame, profile: Profile, folder: str) -> None:
    write_tables(
        separate_splits(features.wide(profile.max_name_length), LABEL_COL), folder
    )
