"""Default rates by categorical level, numeric decile and credit history coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    nullif,
    try_divide,
)

from riskloom.operators.ordering import with_running_totals
from riskloom.operators.reshape import SPLIT_COL, melt, union_all
from riskloom.plans.common import (
    melt_categorical_columns,
    clean_numeric_columns,
    is_defaulted,
    melt_numeric_columns,
    training_default_rate,
    with_income_ratios,
)
from riskloom.sources.schemas import ACCOUNT_ID, APPLICANT_ID, LABEL_COL, RATING_COLUMNS
from riskloom.sources.tables import read_applications, read_table, read_tables
from riskloom.sources.workspace import materialize

DECILE_FEATURES = (
    "credit_income_ratio",
    "annuity_income_ratio",
    "days_birth",
    "days_employed",
    *RATING_COLUMNS,
)

COVERAGE_FLAGS = {
    "bureau": "has_bureau",
    "bureau_balance": "has_bureau_balance",
    "previous_application": "has_previous",
    "pos_cash_balance": "has_pos",
    "installments_payments": "has_installments",
    "credit_card_balance": "has_card",
}


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance overall and for every level of every categorical column.

    ``lift`` is a level's default rate divided by the overall default rate.
    """
    train = read_table(spark, data_dir, "application_train")
    aggregates = [
        *_label_counts(),
        avg(is_defaulted().cast("double")).alias("default_rate"),
    ]
    overall_df = train.agg(lit("all").alias("column_name"), *aggregates)
    levels_df = (
        melt_categorical_columns(train, [LABEL_COL])
        .groupBy("column_name", "level")
        .agg(*aggregates)
    )
    lift = try_divide("default_rate", overall_df.select("default_rate").scalar())
    return union_all([levels_df, overall_df]).withColumn("lift", lift)


def default_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by exact decile of debt burden, age, employment and ratings.

    Tied values share a decile, so some deciles may be empty. Missing values form decile 0.
    """
    train = with_income_ratios(
        clean_numeric_columns(read_table(spark, data_dir, "application_train"))
    )
    deciles_df = _count_by_decile(
        melt(train, [LABEL_COL], DECILE_FEATURES, name="feature"), "feature"
    )
    return deciles_df.withColumn("default_rate", col("n_positive") / col("n_rows"))


def _count_by_decile(melted_df: DataFrame, group_col: str) -> DataFrame:
    counts_df = melted_df.groupBy(group_col, "value").agg(
        count("value").alias("n_known"), *_label_counts()
    )
    decile = expr("IF(value IS NULL, 0, 1 + (10 * n_known_before) DIV n_known_total)")
    return (
        with_running_totals(counts_df, [group_col], ["value"], ["n_known"])
        .groupBy(group_col, decile.cast("int").alias("decile"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_positive").alias("n_positive"),
        )
    )


def _label_counts() -> list[Column]:
    return [count("*").alias("n_rows"), count_if(is_defaulted()).alias("n_positive")]


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application column's information value and each bin's weight of evidence (WoE).

    Unlike AUC, this also captures categorical columns, missing values and non-monotonic risk.
    A ``bin`` is a categorical level or a numeric decile, and null for missing values. A positive
    WoE means below-average risk. Adding 0.5 to both class counts in each bin keeps the WoE finite.
    """
    train = read_table(spark, data_dir, "application_train")
    deciles_df = _count_by_decile(
        melt_numeric_columns(train, [LABEL_COL]), "column_name"
    )
    deciles_df = deciles_df.withColumn(
        "decile", nullif("decile", lit(0)).cast("string")
    )
    levels_df = (
        melt_categorical_columns(train, [LABEL_COL])
        .groupBy("column_name", "level")
        .agg(*_label_counts())
    )
    renames = {"decile": "bin", "level": "bin"}
    bins_df = materialize(
        union_all(df.withColumnsRenamed(renames) for df in (deciles_df, levels_df))
    )

    n_bad = col("n_positive") + 0.5
    n_good = col("n_rows") - col("n_positive") + 0.5
    bad_share = n_bad / col("all_bad")
    good_share = n_good / col("all_good")
    woe = log(good_share / bad_share)
    # Both broadcast tables are small: one row per input column.
    totals_df = bins_df.groupBy("column_name").agg(
        F.sum(n_bad).alias("all_bad"), F.sum(n_good).alias("all_good")
    )
    joined_df = bins_df.join(broadcast(totals_df), "column_name")
    iv = F.sum((good_share - bad_share) * woe).alias("information_value")
    return joined_df.join(
        broadcast(joined_df.groupBy("column_name").agg(iv)), "column_name"
    ).select(*bins_df.columns, woe.alias("weight_of_evidence"), "information_value")


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applicant count and default rate for each combination of history sources."""
    tables = read_tables(spark, data_dir, COVERAGE_FLAGS)
    accounts_with_balance = tables["bureau_balance"].select(ACCOUNT_ID).distinct()
    tables["bureau_balance"] = tables["bureau"].join(accounts_with_balance, ACCOUNT_ID)
    # Use a bitmask with one bit per table, so all six need only one aggregation and one join.
    bits = {table: 1 << index for index, table in enumerate(COVERAGE_FLAGS)}
    source_bits_df = union_all(
        tables[table].select(APPLICANT_ID, lit(bit).alias("bit"))
        for table, bit in bits.items()
    )
    bitmask_df = source_bits_df.groupBy(APPLICANT_ID).agg(
        bit_or("bit").alias("sources")
    )
    flags = (
        col("sources").bitwiseAND(bit).eqNullSafe(bit).alias(COVERAGE_FLAGS[table])
        for table, bit in bits.items()
    )
    return (
        read_applications(spark, data_dir)
        .join(bitmask_df, APPLICANT_ID, "left")
        .groupBy(SPLIT_COL, *flags)
        .agg(
            count("*").alias("n_applicants"),
            training_default_rate().alias("default_rate"),
        )
    )
