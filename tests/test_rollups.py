import pytest
from pyspark.sql.functions import col, current_date, expr

from riskloom.operators import aggregates
from riskloom.operators.aggregates import SNAPSHOT_STATISTICS, group_statistics
from riskloom.operators.features import (
    FLAG_TYPE,
    Measure,
    join_feature_blocks,
    column_measures,
    pack_features,
)
from riskloom.operators.reshape import create_local_frame
from riskloom.plans.features.blocks import history_features
from riskloom.plans.features.layout import fit_layout
from riskloom.plans.features.profiles import FULL_PROFILE, HistoryBlock, ratio
from riskloom.sources.tables import read_tables
from tests.compare import collect_rows
from tests.tables import write_sources


def collect_group_statistics(spark, groups, value_type="int", **options):
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_frame(spark, rows, f"key int, x {value_type}")
    return dict(group_statistics(df, "key", "all", **options).rows.collect())


def test_all_null_group_sums_to_zero_and_null_keys_are_dropped(spark):
    actual = collect_group_statistics(
        spark, {1: [1, 3, None], 2: [5], 3: [None], None: [9]}
    )
    assert actual == {
        1: [2, 3, 1, 4, 2],
        2: [5, 5, 5, 5, None],
        3: [None, None, None, 0, None],
    }


def test_size_includes_null_values(spark):
    assert collect_group_statistics(
        spark, {1: [1, 3, None]}, statistics=SNAPSHOT_STATISTICS
    ) == {1: [1, 3, 2, 3]}


def test_flag_statistics_match_numeric_statistics(spark):
    groups = {1: [1, 1, 0, 0], 2: [1], 3: [0, None, 0], 4: [None], 5: [1, 1, None]}
    measures = [Measure("flag", "x = 1", FLAG_TYPE), Measure("number", "x")]
    for values in collect_group_statistics(spark, groups, measures=measures).values():
        assert values[:5] == pytest.approx(values[5:])


def test_variance_is_numerically_stable_with_large_offset(spark):
    groups = {1: [1e12 + 1, 1e12 + 2, 1e12 + 3]}
    assert collect_group_statistics(spark, groups, "double", statistics=["var"]) == {
        1: [1]
    }


def test_level_counts_are_null_only_when_all_values_are_null(spark):
    groups = {1: ["a", "a"], 2: ["b", None], 3: [None], 4: ["new"]}
    actual = collect_group_statistics(
        spark, groups, "string", counts={"x": ("x", ["a", "b"])}
    )
    assert actual == {1: [2, 0], 2: [0, 1], 3: [None, None], 4: [0, 0]}


def test_segments_may_overlap(spark):
    segments = {"positive": col("x") > 0, "large": col("x") > 5}
    actual = collect_group_statistics(
        spark, {1: [-1, 2, 7], 2: [None, 3]}, statistics=["sum"], segments=segments
    )
    assert actual == {1: [8, 9, 7], 2: [3, 3, None]}


@pytest.mark.parametrize("max_results", [16, 1000])
@pytest.mark.parametrize("heavy_keys", [None, [], [0, 77]])
def test_results_do_not_depend_on_aggregate_batching_or_hot_keys(
    spark, many_partitions, monkeypatch, max_results, heavy_keys
):
    df = spark.range(0, 90, numPartitions=3).selectExpr(
        "IF(id < 30, 0, nullif(id % 7, 6)) AS key",
        "nullif(id % 5, 4) AS x",
        "IF(key = 3 OR id % 4 = 0, NULL, STRING(id % 3)) AS kind",
    )
    measures = [Measure(f"power_{n}", f"power(x, {n})") for n in range(5)]
    measures += [Measure(f"above_{n}", f"x > {n}", FLAG_TYPE) for n in range(3)]
    options = {"measures": measures, "counts": {"kind": ("kind", ["0", "1", "absent"])}}
    is_rare = expr("x = 1 AND key < 3")
    overall_stats, rare_stats = (
        dict(group_statistics(input_df, "key", "all", **options).rows.collect())
        for input_df in (df, df.where(is_rare))
    )
    monkeypatch.setattr(aggregates, "MAX_RESULTS_PER_PART", max_results)
    actual = group_statistics(
        df, "key", "all", segments={"rare": is_rare}, heavy_keys=heavy_keys, **options
    )
    assert actual.names[42:44] == ["all_kind_count=absent", "rare_power_0_mean"]
    assert collect_rows(actual.rows, "key") == [
        (key, pytest.approx(overall_stats[key] + rare_stats.get(key, [None] * 43)))
        for key in range(6)
    ]


def test_unknown_statistic_raises_value_error(spark):
    with pytest.raises(ValueError, match="median"):
        collect_group_statistics(spark, {}, statistics=["median"])


def test_join_feature_blocks_returns_one_row_per_spine_row(spark):
    def make_block(rows, name):
        df = create_local_frame(spark, rows, f"key int, {name} double")
        return pack_features(df, ["key"], column_measures(df, [name]))

    blocks = [make_block([(1, 10), (9, 90)], "b"), make_block([], "c")]
    joined = join_feature_blocks(
        make_block([(1, 1), (2, 2)], "a"), blocks, "key", count_as="n"
    )
    assert joined.names == ["a", "b", "c"]
    assert collect_rows(joined.rows, "key") == [
        (1, 1, [1, 10, None]),
        (2, 0, [2, None, None]),
    ]


@pytest.mark.parametrize("slots", [[], [3, 4, 5, 0], list(range(39, -1, -2))])
def test_selects_arbitrary_features_from_packed_array(spark, slots):
    packed = pack_features(
        spark.range(1), [], [Measure(str(n), f"nullif({n}, 3)") for n in range(40)]
    )
    (actual,) = packed.rows.select(packed.values(list(map(str, slots)))).first()
    assert actual == [None if slot == 3 else slot for slot in slots]


@pytest.fixture(scope="module")
def bureau_features(spark, tmp_path_factory):
    accounts = [(1, 1, "Active"), (2, 1, "Active"), (3, 2, "Closed"), (4, 2, "active")]
    snapshots = [(1, 1), (1, 1), (1, 1), (2, 5), (99, 7)]
    data_dir = write_sources(
        tmp_path_factory.mktemp("accounts"),
        bureau=[
            dict(zip(["sk_id_bureau", "sk_id_curr", "credit_active"], a))
            for a in accounts
        ],
        bureau_balance=[
            {"sk_id_bureau": key, "months_balance": month} for key, month in snapshots
        ],
    )
    block = FULL_PROFILE.block("bureau")
    tables = read_tables(spark, data_dir, block.tables)
    features = history_features(block, tables, fit_layout([block], tables))
    return {
        key: dict(zip(features.names, values))
        for key, values in features.rows.collect()
    }


def test_accounts_are_weighted_equally_regardless_of_snapshot_count(bureau_features):
    assert bureau_features[1]["buro_bb_months_balance_mean_mean"] == 3
    assert bureau_features[1]["buro_bb_months_balance_size_sum"] == 4
    assert bureau_features[2]["buro_bb_months_balance_size_mean"] is None


def test_empty_segment_is_null_and_all_null_segment_sums_to_zero(bureau_features):
    assert bureau_features[1]["active_amt_credit_sum_sum"] == 0
    assert {
        v for name, v in bureau_features[2].items() if name.startswith("active_")
    } == {None}


def test_builds_features_from_custom_block_definition(spark):
    rows = [(1, 6.0, 2, True, "web"), (1, 2.0, 0, False, "shop")]
    schema = "sk_id_curr int, fee double, `n.calls` int, vip boolean, channel string"
    tables = {
        "calls": create_local_frame(spark, rows, schema).withColumn(
            "day", current_date()
        )
    }
    derived = {"per_call": ratio("fee", "n.calls")}
    block = HistoryBlock("calls", "calls", "call", ("max",), derived, encodes_text=True)
    features = history_features(block, tables, fit_layout([block], tables))
    assert dict(zip(features.names, features.rows.first().features)) == {
        "call_fee_max": 6,
        "call_n.calls_max": 2,
        "call_vip_max": 1,
        "call_per_call_max": 2,
        "call_channel=shop_max": 1,
        "call_channel=web_max": 1,
        "call_channel_nan_max": 0,
    }
