"""Score post-processing: rank blending and probability calibration."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, posexplode, when

from riskloom.functions.scalar import nan_to_null
from riskloom.operators.auc import exact_auc
from riskloom.operators.cleaning import nans_to_null
from riskloom.operators.isotonic import fit_decreasing_isotonic
from riskloom.operators.ordering import with_rank_counts
from riskloom.operators.reshape import melt, create_local_frame
from riskloom.plans.common import is_defaulted
from riskloom.plans.evaluation.ranking import PRIMARY_RATING_COL
from riskloom.sources.schemas import APPLICANT_ID, LABEL_COL, RATING_COLUMNS
from riskloom.sources.tables import read_table


def score_blend_review(
    spark: SparkSession, data_dir: str, total_weight: int = 4
) -> DataFrame:
    """Grid search integer weights for a rank blend of the three ratings and flag the best by AUC.

    Missing ratings get the middle rank. Ties go to the blend with fewer ratings, so a blend is
    selected only if it outperforms every simpler one.
    """
    train_df = nans_to_null(read_table(spark, data_dir, "application_train"))
    long_df = melt(train_df, [APPLICANT_ID, LABEL_COL], RATING_COLUMNS, name="rating")
    long_df = long_df.withColumn("is_known", col("value").isNotNull())
    ranked_df = with_rank_counts(
        long_df, ["rating", "is_known"], "value", [APPLICANT_ID]
    )
    centered_risk_rank = expr("IF(is_known, n_ranked - n_equal - 2 * n_below, 0)")
    applicant_ranks = ranked_df.groupBy(APPLICANT_ID, LABEL_COL).agg(
        *(
            F.sum(when(col("rating") == r, centered_risk_rank)).alias(r)
            for r in RATING_COLUMNS
        )
    )

    candidates = product(range(total_weight + 1), repeat=len(RATING_COLUMNS))
    weight_grid = [weights for weights in candidates if sum(weights) == total_weight]
    blend_exprs = (
        expr(
            " + ".join(
                f"{weight} * {rating}"
                for weight, rating in zip(weights, RATING_COLUMNS)
            )
        )
        for weights in weight_grid
    )
    blended_df = applicant_ranks.select(
        LABEL_COL, posexplode(array(*blend_exprs)).alias("blend", "risk")
    )
    auc_df = exact_auc(blended_df, "risk", is_defaulted(), ["blend"]).where(
        "auc IS NOT NULL"
    )
    aucs = {weight_grid[row.blend]: row.auc for row in auc_df.collect()}
    best_weights = max(
        aucs,
        key=lambda weights: (aucs[weights], weights.count(0), weights),
        default=None,
    )
    return create_local_frame(
        spark,
        (
            (*weights, aucs.get(weights), weights == best_weights)
            for weights in weight_grid
        ),
        "weight_1 int, weight_2 int, weight_3 int, auc double, chosen boolean",
    )


def score_calibration(
    spark: SparkSession, data_dir: str, rating: str = PRIMARY_RATING_COL
) -> DataFrame:
    """Calibrate a rating to default probabilities using non-increasing isotonic regression.

    The fit is exact over the distinct rating values, with no binning or smoothing.
    """
    train_df = read_table(spark, data_dir, "application_train")
    score_counts = (
        train_df.groupBy(nan_to_null(rating).alias("score"))
        .agg(count("*").alias("n_rows"), count_if(is_defaulted()).alias("n_positive"))
        .where("score IS NOT NULL")
    )
    return fit_decreasing_isotonic(score_counts, "score")
