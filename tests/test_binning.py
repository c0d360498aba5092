import numpy as np
import pytest
from pyspark.sql.functions import unwrap_udt

from riskloom.models.binning import (
    FLOAT32_MIN,
    binned_vector,
    fit_bins,
    shuffle_as_bytes,
    unbinned_batch,
    deduplicate_slots,
)
from riskloom.operators.features import Feature, FeatureFrame
from riskloom.operators.reshape import create_local_frame

N_ROWS = 900
MAX_BINS = 10


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(4)
    continuous = rng.normal(size=N_ROWS)
    return {
        "smooth": continuous,
        "mostly zero": np.where(rng.random(N_ROWS) < 0.8, 0.0, continuous),
        "mostly missing": np.where(rng.random(N_ROWS) < 0.8, np.nan, continuous),
        "rare flag": (np.arange(N_ROWS) == 5) * 1.0,
        "extreme": rng.choice(
            [np.inf, -np.inf, 1e308, -1e308, np.nan, -0.0, 0.0], N_ROWS
        ),
        "rounded apart": rng.choice([0.1 + 0.2, 0.3], N_ROWS),
        "empty": np.full(N_ROWS, np.nan),
        "copy": continuous,
    }


@pytest.fixture(scope="module")
def data(spark, columns):
    rows = enumerate(np.array(list(columns.values())).T.tolist())
    df = create_local_frame(spark, rows, "id int, features array<double>")
    return FeatureFrame(df, tuple(map(Feature, columns)))


@pytest.fixture(scope="module")
def bins(data):
    return dict(zip(data.names, fit_bins(data, MAX_BINS)))


def test_bins_are_equal_frequency_with_one_reserved_for_missing_values(columns, bins):
    assert (
        np.bincount(bins["smooth"].encode(columns["smooth"])).tolist()
        == [0] + [100] * 9
    )
    assert max(len(feature.edges) + 1 for feature in bins.values()) == MAX_BINS


def test_edges_separate_rare_values_but_ignore_rounding_errors(bins):
    assert bins["rare flag"].edges == (FLOAT32_MIN, 0.5)
    assert bins["rounded apart"].edges == bins["empty"].edges == (FLOAT32_MIN,)
    assert len(bins["mostly zero"].edges) > MAX_BINS / 2


def test_split_on_bins_matches_split_on_raw_values(columns, bins):
    for name, feature in bins.items():
        encoded = feature.encode(columns[name])
        for split in np.unique(encoded)[:-1] + 0.5:
            assert (
                (encoded > split) == (columns[name] > feature.threshold(split))
            ).all(), name


def test_sparse_vectors_store_bins_and_omit_default_bin(data, columns, bins):
    names = ["mostly missing", "mostly zero", "rare flag", "empty"]
    bins_by_slot = {slot: bins[name] for slot, name in zip(data.slots(names), names)}
    vectors = [
        row[0]
        for row in data.rows.orderBy("id").select(binned_vector(bins_by_slot)).collect()
    ]
    expected = np.array([bins[name].encode(columns[name]) for name in names]).T
    assert [vector.toArray().tolist() for vector in vectors] == expected.tolist()
    assert sum(len(vector.indices) for vector in vectors) < N_ROWS / 2


def test_deduplicate_slots_keeps_first_of_identical_features(bins):
    assert deduplicate_slots(range(8), list(bins.values())) == list(range(7))
    assert deduplicate_slots([7, 1], list(bins.values())) == [1, 7]


def test_unbinned_values_split_like_raw_values_at_every_edge(data, columns, bins):
    bins_by_slot = dict(enumerate(bins.values()))
    vectors = (
        data.rows.orderBy("id")
        .select(unwrap_udt(binned_vector(bins_by_slot)))
        .toArrow()[0]
    )
    batch = unbinned_batch(vectors.combine_chunks(), bins_by_slot, [4, 1, 2])
    for slot, values in batch.values.items():
        raw_values = columns[data.names[slot]]
        edges = bins_by_slot[slot].edges
        assert ((values[:, None] > edges) == (raw_values[:, None] > edges)).all()


def test_sparse_feature_keeps_all_edges_in_large_table_regardless_of_partitioning(
    spark,
):
    df = spark.range(1_000_000).selectExpr(
        "id",
        "array(IF(id % 2000 = 0, sqrt(id), NULL), IF(id = 0, -1e30, 1e7 + id)) AS features",
    )
    data = FeatureFrame(df, (Feature("sparse"), Feature("narrow but for an outlier")))
    sparse, narrow = fit_bins(data, 255)
    assert len(sparse.edges) == len(narrow.edges) == 254
    assert np.diff(narrow.edges[1:]) == pytest.approx(1_000_000 / 254, rel=0.1)
    assert fit_bins(data.transform(lambda df: df.repartition(5)), 255) == [
        sparse,
        narrow,
    ]


@pytest.mark.parametrize("max_bins", [MAX_BINS, 256, 257, 1000])
def test_shuffle_as_bytes_preserves_vectors(data, max_bins):
    bins_by_slot = dict(enumerate(fit_bins(data, max_bins)))
    vector_col = binned_vector(bins_by_slot)
    shuffled_df = shuffle_as_bytes(
        data.rows, vector_col, bins_by_slot, lambda df: df.repartition(3)
    )
    expected = dict(data.rows.select("id", vector_col).collect())
    assert dict(shuffled_df.select("id", "vector").collect()) == expected
