"""Save and load packed feature tables together with their feature metadata."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.features import Feature, FeatureFrame
from riskloom.sources import files
from riskloom.sources.stored_table import VersionedTable


def has_features(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a complete feature table."""
    return files.exists(spark, f"{folder}/features.json")


def save_features(
    feature_frame: FeatureFrame, folder: str, bucket_key: str | None = None
) -> None:
    """Save a new feature table. The metadata file is written last and acts as the commit marker."""
    spark = feature_frame.rows.sparkSession
    if has_features(spark, folder):
        raise FileExistsError(f"{folder} already holds a feature table")
    VersionedTable(spark, folder, bucket_key).replace(feature_frame.rows)
    files.write_json(
        spark, f"{folder}/features.json", [asdict(f) for f in feature_frame.features]
    )


def load_features(
    spark: SparkSession, folder: str, keys_df: DataFrame | None = None
) -> FeatureFrame:
    """Load a table written by ``save_features``. With ``keys_df``, other keys may be pruned."""
    feature_metadata = files.read_json(spark, f"{folder}/features.json")
    df = VersionedTable(spark, folder).read(keys_df)
    return FeatureFrame(df, tuple(Feature(**feature) for feature in feature_metadata))
