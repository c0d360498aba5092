"""Shared setup for modelling jobs: hyperparameters and a materialized feature table with folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.concurrency import run_concurrently
from riskloom.models.cross_validation import cross_validate
from riskloom.models.settings import BoostingSettings
from riskloom.operators.features import FeatureFrame
from riskloom.operators.reshape import SPLIT_COL
from riskloom.plans.common import join_folds, is_defaulted
from riskloom.plans.evaluation.ranking import stratified_folds
from riskloom.plans.features.profiles import Profile
from riskloom.plans.features.tables import build_features
from riskloom.plans.modelling.outputs import Run
from riskloom.sources.workspace import materialize

# Hyperparameters for the full and light profiles.
FULL_SETTINGS = BoostingSettings(
    max_rounds=6000,
    patience=300,
    learning_rate=0.015,
    max_depth=8,
    max_leaves=34,
    min_leaf_rows=180,
    row_share=0.82,
    feature_share=0.72,
)
LIGHT_SETTINGS = BoostingSettings(
    max_rounds=5000,
    patience=250,
    learning_rate=0.02,
    max_depth=8,
    max_leaves=48,
    min_leaf_rows=220,
    row_share=0.82,
    feature_share=0.72,
)


def with_folds(features: FeatureFrame, folds: DataFrame) -> FeatureFrame:
    """Add each training row's ``fold`` to the features."""
    return features.transform(lambda df: join_folds(df, folds))


def build_features_with_folds(
    spark: SparkSession, data_dir: str, profile: Profile, seed: int
) -> FeatureFrame:
    """Build a profile's feature table with stratified folds and materialize it for reuse."""
    (features, _), folds = run_concurrently(
        spark,
        lambda: build_features(spark, data_dir, profile),
        lambda: materialize(stratified_folds(spark, data_dir, seed)),
    )
    return with_folds(features, folds).transform(materialize)


def train_profile(
    spark: SparkSession, data_dir: str, profile: Profile, settings: BoostingSettings
) -> Run:
    """Build a profile's features and train its models with five-fold cross-validation."""
    features = build_features_with_folds(spark, data_dir, profile, settings.seed)
    fold_fits = cross_validate(features, is_defaulted(), settings)
    return Run(profile.name, profile.description, features, fold_fits)


def filter_by_split(features: FeatureFrame, split: str) -> FeatureFrame:
    """Return the features for the given split (train or test)."""
    return features.transform(lambda df: df.where(col(SPLIT_COL) == split))
