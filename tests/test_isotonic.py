"""Blockwise isotonic regression gives the unique least-squares fit for any block boundaries."""

import numpy as np
import pytest

from riskloom.operators.isotonic import fit_decreasing_isotonic

SCHEMA = "score long, n_rows long, n_positive long"


def reference_isotonic_fit(counts):
    """Compute the decreasing isotonic fit with the min-max formula.

    Each point's fitted value is the minimum over start indices of the maximum over end indices
    of the positive rate, across all intervals that contain the point.
    """
    cum_rows, cum_positives = np.vstack([[0, 0], np.cumsum(counts, axis=0)]).T
    rates = (cum_positives - cum_positives[:, None]) / np.maximum(
        cum_rows - cum_rows[:, None], 1
    )
    return [rates[: n + 1, n + 1 :].max(axis=1).min() for n in range(len(counts))]


@pytest.mark.parametrize(
    ("counts", "block_steps"),
    [
        (
            [
                (3, int(n))
                for n in np.random.default_rng(0).binomial(3, np.linspace(1, 0, 200))
            ],
            40,
        ),
        ([(10, n) for n in (9, 8, 7, 5, 6, 4, 3, 2, 1)], 4),
        ([*((10, n) for n in range(9, 1, -1)), (1000, 1000)], 4),
    ],
    ids=["noisy", "out of order only across a cut", "the last point pools all"],
)
def test_small_blocks_match_reference_fit(spark, counts, block_steps):
    df = spark.createDataFrame(
        [(score, *pair) for score, pair in enumerate(counts)], SCHEMA
    )
    actual = (
        fit_decreasing_isotonic(df, "score", block_steps).orderBy("score").collect()
    )
    assert [(row.n_rows, row.n_positive) for row in actual] == counts
    assert [row.probability for row in actual] == pytest.approx(
        reference_isotonic_fit(counts), abs=1e-12
    )


def test_empty_input(spark):
    assert (
        fit_decreasing_isotonic(spark.createDataFrame([], SCHEMA), "score").collect()
        == []
    )
