import pytest
from pyspark.sql.functions import col

from riskloom.operators import cleaning, compaction, encoding
from riskloom.operators.columns import (
    MissingColumnsError,
    column_names,
    require_columns,
)
from riskloom.operators.features import column_measures, pack_features
from riskloom.operators.reshape import (
    separate_splits,
    create_local_frame,
    union_with_tag,
    union_splits,
)
from tests.compare import collect_rows
from tests.tables import NAN


def test_sentinels_become_null_only_on_exact_match(spark):
    rows = [(365243, "XNA", "XNA"), (-10, "xna", "x"), (None, "XNA ", None)]
    df = create_local_frame(spark, rows, "days int, gender string, other string")
    cleaned_df = cleaning.sentinels_to_null(df, {"days": 365243, "gender": "XNA"})
    assert collect_rows(cleaned_df) == [(None, None, "XNA"), *rows[1:]]
    assert cleaned_df.dtypes == df.dtypes


def test_nans_to_null_preserves_dtypes(spark):
    df = create_local_frame(
        spark, [(NAN, NAN, "NaN")], "`a.b` double, f float, s string"
    )
    assert collect_rows(cleaning.nans_to_null(df)) == [(None, None, "NaN")]
    assert cleaning.nans_to_null(df).dtypes == df.dtypes


def test_coerce_numeric(spark):
    rows = [(True, "1.5", "k"), (None, "x", "k")]
    df = create_local_frame(spark, rows, "b boolean, s string, k string")
    assert collect_rows(cleaning.coerce_numeric(df, ["k"])) == [
        (1, 1.5, "k"),
        (None, None, "k"),
    ]


def test_normalize_keys(spark):
    df = create_local_frame(spark, [(7.0, 1), (NAN, 2)], "key double, other int")
    normalized_df = cleaning.normalize_keys(df, ["key", "absent"])
    assert normalized_df.dtypes == [("key", "bigint"), ("other", "int")]
    assert collect_rows(normalized_df) == [(7, 1), (None, 2)]


def test_sanitize_columns(spark):
    df = create_local_frame(spark, [], "`a b` int, `A/b` int")
    assert cleaning.sanitize_columns(df, 160).columns == ["a_b", "A_b_1"]


def test_selects_columns_by_prefix_and_reports_missing_columns(spark):
    df = create_local_frame(spark, [], "flag_a int, flag_b int, other int")
    assert column_names(df, prefix="flag_", exclude=["flag_b"]) == ["flag_a"]
    with pytest.raises(MissingColumnsError, match="loans lacks needed columns: x, y"):
        require_columns(df, ["other", "y", "x"], "loans")


def test_splits_round_trip_through_union_by_name(spark):
    train_df = create_local_frame(spark, [(1, 0, "a")], "id int, label int, x string")
    test_df = create_local_frame(spark, [("b", 1)], "x string, id int")
    combined_df = union_splits(train_df, test_df)
    assert collect_rows(combined_df) == [("train", 1, 0, "a"), ("test", 1, None, "b")]
    restored = separate_splits(combined_df, "label")
    assert (collect_rows(restored["train"]), collect_rows(restored["test"])) == (
        [(1, 0, "a")],
        [(1, "b")],
    )


def test_union_with_tag_tags_rows_by_source(spark):
    combined_df = union_with_tag({fold: spark.range(fold) for fold in (1, 2)}, "fold")
    assert collect_rows(combined_df, "fold", "id") == [(1, 0), (2, 0), (2, 1)]


def test_one_hot_encoding_covers_known_levels_and_null(spark):
    train_df = create_local_frame(spark, zip(["b", "a", "B"]), "c string")
    levels = encoding.fit_levels({"t": train_df})["t"]
    df = create_local_frame(
        spark, enumerate(["b", "a", None, "new"]), "id int, c string"
    )
    packed = encoding.one_hot_encode(df, ["id"], levels)
    assert packed.names == encoding.one_hot_encode(train_df, []).names
    assert packed.names == ["c=B", "c=a", "c=b", "c_nan"]
    wide_df = packed.wide(180)
    assert wide_df.columns == ["id", "c_B", "c_a", "c_b_1", "c_nan"]
    assert collect_rows(wide_df.drop("id")) == [
        (0, 0, 1, 0),
        (0, 1, 0, 0),
        (0, 0, 0, 1),
        (0, 0, 0, 0),
    ]


def test_fit_levels_raises_instead_of_truncating_above_max_levels(spark):
    df = spark.range(11).select(col("id").cast("string"))
    with pytest.raises(encoding.TooManyLevelsError):
        encoding.fit_levels({"t": df}, max_levels=10)


@pytest.mark.parametrize("max_levels", [100, 1])
def test_inlined_and_joined_sparse_encodings_match(spark, many_partitions, max_levels):
    train_df = create_local_frame(
        spark, [("b", None), ("a", None)], "c string, d string"
    )
    rows = [(1, "b", None), (2, None, "new"), (3, "new", "new")]
    df = create_local_frame(spark, rows, "id int, c string, d string")
    encoded_df = encoding.encode_sparse(
        df, ["id"], encoding.build_indicator_table(train_df), max_levels
    )
    assert collect_rows(encoded_df, "id") == [
        (1, 4, [1, 3], 0),
        (2, 4, [2], 1),
        (3, 4, [], 2),
    ]


def test_integers_are_downcast_to_smallest_type_that_fits(spark):
    rows = [(-128, 0, 0, 0, None, 0.5), (127, 128, 32768, 2**63 - 1, None, NAN)]
    df = create_local_frame(
        spark, rows, "a long, b long, c long, d long, e int, f double"
    )
    new_types = [choice.new_type for choice in compaction.choose_types_by_range(df)]
    assert new_types == ["tinyint", "smallint", "int", "bigint", "int", "float"]


def test_doubles_are_downcast_only_within_tolerance(spark):
    rows = [(0.5, 16777217.0, float("inf"), 1e300, None), (1.25, 0.0, NAN, 0.0, None)]
    df = create_local_frame(
        spark, rows, "a double, b double, c double, d double, e double"
    )
    expected = ["float", "double", "float", "double", "float"]
    choices = compaction.choose_types_by_tolerance(df)
    assert [choice.new_type for choice in choices] == expected
    assert choices[1][1:3] == (1.0, 1)
    packed = pack_features(df, [], column_measures(df, df.columns))
    compacted = compaction.compact_features(packed, compaction.FLOAT_TOLERANCE)
    assert [feature.dtype for feature in compacted.features] == expected
