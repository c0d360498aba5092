"""Test the behaviour jobs on small inputs against hand-computed results."""

from tests.tables import NAN
from tests.worked import assert_result_rows, table

SNAPSHOT_COLUMNS = "sk_id_bureau months_balance status"
DPD_COLUMNS = "sk_id_curr sk_id_prev months_balance sk_dpd"
PAYMENT_COLUMNS = (
    "sk_id_curr days_instalment days_entry_payment amt_instalment amt_payment"
)


def test_arrears_recency_uses_worst_rated_snapshot_per_window(run_on):
    result_df = run_on(
        "bureau_arrears_recency",
        bureau=table(
            "sk_id_curr sk_id_bureau", (1, 10), (1, 11), (1, 12), (2, 20), (None, 30)
        ),
        bureau_balance=table(
            SNAPSHOT_COLUMNS,
            *[
                (10, -6, "0"),
                (10, -6, "1"),
                (10, -24, "2"),
                (10, -25, "4"),
                (10, None, "5"),
            ],
            *[
                (11, -1, "0"),
                (12, -1, "C"),
                (20, -1, " 3"),
                (30, -1, "5"),
                (99, -1, "5"),
            ],
        ),
    )
    assert_result_rows(
        result_df,
        "sk_id_curr n_accounts n_rated n_in_arrears worst_6 worst_24 worst_ever last_arrears_month",
        (1, 3, 2, 1, 1, 2, 4, -6),
        (2, 1, 0, 0, None, None, None, None),
    )


def test_missing_month_ends_arrears_streak_without_cure(run_on):
    months = [(-9, 5), (-8, 0), (-8, 40), (-6, 3), (-5, 0), (-4, None), (None, 9)]
    result_df = run_on(
        "arrears_streaks",
        pos_cash_balance=table(DPD_COLUMNS, *((1, 7, *month) for month in months)),
        credit_card_balance=table(DPD_COLUMNS, (1, 7, -7, 1), (1, 7, -7, 1)),
    )
    assert_result_rows(
        result_df,
        "source first_month last_month n_months max_dpd cured",
        ("card", -7, -7, 1, 1, False),
        ("pos", -9, -8, 2, 40, False),
        ("pos", -6, -6, 1, 3, True),
    )


def test_roll_rates_count_transitions_between_consecutive_months(run_on):
    months = [
        (-6, "0"),
        (-5, "0"),
        (-4, "0"),
        (-3, "0"),
        (-3, "1"),
        (-2, None),
        (-1, "2"),
    ]
    result_df = run_on(
        "status_roll_rates",
        bureau=table("sk_id_bureau credit_type", (1, "Car")),
        bureau_balance=table(
            SNAPSHOT_COLUMNS, *((1, *m) for m in months), (2, -2, "X"), (2, -1, "C")
        ),
    )
    assert_result_rows(
        result_df,
        "credit_type from_status to_status n_moves rate",
        (None, "X", "C", 1, 1),
        ("Car", "0", "0", 2, 2 / 3),
        ("Car", "0", "1", 1, 1 / 3),
    )


def test_arrears_timeline_window_spans_months_not_rows(run_on):
    result_df = run_on(
        "monthly_arrears_timeline",
        bureau=table("sk_id_curr sk_id_bureau", (1, 7)),
        bureau_balance=table(
            SNAPSHOT_COLUMNS, (7, -12, "C"), (7, -10, "1"), (8, -10, "1")
        ),
        pos_cash_balance=table(
            DPD_COLUMNS, (1, 7, -10, 0), (1, 7, -10, 4), (None, 7, -9, 4)
        ),
        credit_card_balance=table(
            DPD_COLUMNS, (1, 7, -10, None), (1, 7, -5, 0), (1, 7, -4, 0)
        ),
    )
    assert_result_rows(
        result_df,
        "months_balance n_accounts n_overdue overdue_6 months_since_overdue",
        (-12, 1, 0, 0, None),
        (-10, 3, 2, 2, 0),
        (-5, 1, 0, 2, 5),
        (-4, 1, 0, 0, 6),
    )


def test_vintage_curves_censor_accounts_after_last_observation(run_on):
    last_snapshots = {1: (-8, 31), 2: (-8, 30), 3: (-6, 90), 4: (-4, 0)}
    rows = [
        (1, loan_id, *month)
        for loan_id, last in last_snapshots.items()
        for month in [(-9, 0), last]
    ]
    assert_result_rows(
        run_on("vintage_curves", pos_cash_balance=table(DPD_COLUMNS, *rows)),
        "months_on_book n_at_risk n_went_bad bad_rate",
        (1, 4, 1, 1 / 4),
        (3, 2, 1, 1 - 3 / 4 * 1 / 2),
        (5, 1, 0, 1 - 3 / 4 * 1 / 2),
    )


def test_debt_exposure_uses_active_accounts_and_current_snapshots(run_on):
    amount_columns = "sk_id_curr amt_credit amt_income_total"
    loan_columns = "sk_id_curr sk_id_prev months_balance"
    result_df = run_on(
        "debt_exposure",
        application_train=table(amount_columns, (1, 10, 99)),
        application_test=table(amount_columns, (2, 10, -1)),
        bureau=table(
            "sk_id_curr credit_active amt_credit_sum_debt",
            *[
                (1, "Active", 100),
                (1, "Active", -10),
                (1, "Active", NAN),
                (1, "active", 7),
            ],
        ),
        credit_card_balance=table(
            f"{loan_columns} amt_balance",
            (1, 5, -3, 20),
            (1, 5, -3, 40),
            (1, 5, -3, NAN),
            (1, 6, -4, 9),
        ),
        pos_cash_balance=table(
            f"{loan_columns} cnt_instalment_future",
            (1, 7, -2, 9),
            (1, 7, -1, 2),
            (1, 8, -1, 5),
        ),
        previous_application=table("sk_id_prev amt_annuity", (7, 30)),
    )
    assert_result_rows(
        result_df,
        "sk_id_curr bureau_debt card_debt loan_debt total_debt debt_income_ratio",
        (1, 90, 40, 60, 190, 2),
        (2, 0, 0, 0, 0, None),
    )


def test_inactive_account_without_end_date_is_not_currently_open(run_on):
    accounts = table(
        "sk_id_curr credit_active days_credit days_enddate_fact days_credit_update",
        *[(1, "Closed", -90, None, -40), (1, "Written off", -60, NAN, None)],
        *[(1, "Handed over", -40, None, 5), (1, "Active", 3, None, 3)],
        *[
            (2, "Closed", -50, -20, -1),
            (2, "Active", -20, None, -10),
            (2, None, None, None, -1),
        ],
    )
    result_df = run_on("open_account_peaks", bureau=accounts)
    assert_result_rows(
        result_df,
        "sk_id_curr n_open_now peak_open peak_day",
        (1, 0, 2, -40),
        (2, 1, 1, -20),
    )


def test_utilization_is_aggregated_per_month_across_cards(run_on):
    cards = table(
        "sk_id_curr months_balance amt_balance amt_credit_limit_actual",
        *[
            (1, -13, 50, 99),
            (1, -3, 100, 50),
            (1, -3, 50, 49),
            (1, -3, NAN, 9),
            (1, -2, 5, -1),
        ],
    )
    assert_result_rows(
        run_on("card_utilization_trend", credit_card_balance=cards),
        "period n_months utilization_mean utilization_max n_over_limit slope",
        ("all", 2, 1.0, 1.5, 1, 0.1),
        ("last_12", 1, 1.5, 1.5, 1, None),
        ("last_3", 1, 1.5, 1.5, 1, None),
    )


def test_refusal_streak_extends_beyond_latest_five_applications(run_on):
    previous_applications = table(
        "sk_id_curr sk_id_prev days_decision name_contract_status amt_credit amt_application",
        *((1, loan_id, -5, "Refused", 0, -1) for loan_id in range(2, 8)),
        *[
            (1, 1, -5, "Approved", 1, 1),
            (1, 8, None, "Refused", 1, 1),
            (None, 9, -1, None, 1, 1),
        ],
        *[
            (2, 10, -1, None, 30, 9),
            (2, 11, -2, "Refused", 10, 9),
            (2, 12, -3, "approved", NAN, 1),
        ],
    )
    assert_result_rows(
        run_on(
            "recent_application_outcomes", previous_application=previous_applications
        ),
        "sk_id_curr last_sk_id_prev last_status n_recent n_approved n_refused granted_ratio_mean "
        "refusal_run days_last_approved",
        (1, 7, "Refused", 5, 0, 5, None, 6, -5),
        (2, 10, None, 3, 0, 1, 2.0, 0, None),
    )


def test_peer_rank_uses_midrank_for_ties_and_groups_null_keys(run_on):
    columns = "sk_id_curr name_income_type amt_income_total amt_credit"
    result_df = run_on(
        "peer_rank_features",
        application_train=table(
            columns, (1, None, -1, 5), (2, None, 9, 20), (3, None, 19, 20)
        ),
        application_test=table(
            columns, (4, None, 19, None), (5, None, NAN, 1), (6, "x", None, 1)
        ),
    )
    assert_result_rows(
        result_df,
        "sk_id_curr n_peers income_rank burden_rank peer_income_median",
        (1, 5, 0.5 / 4, None, 14),
        (2, 5, 1.5 / 4, 1.5 / 2, 14),
        (3, 5, 3 / 4, 0.5 / 2, 14),
        (4, 5, 3 / 4, None, 14),
        (5, 5, None, None, 14),
        (6, 1, None, None, None),
    )


def test_missed_payment_is_excluded_from_lateness_and_shortfall(run_on):
    amount_columns = "sk_id_curr amt_credit amt_annuity amt_income_total"
    result_df = run_on(
        "payment_burden",
        application_train=table(
            amount_columns, (1, 300, 50, 99), (2, 300, 50, -1), (3, NAN, 0, 0)
        ),
        installments_payments=table(
            PAYMENT_COLUMNS,
            *[
                (1, -10, -4, 9, 7),
                (1, -10, -4, 9, 7),
                (1, -20, -25, 9, 10),
                (1, -1, None, 9, None),
            ],
            *[(2, -1, NAN, 9, NAN), (None, -9, 0, 1, 0), (9, -9, 0, 1, 0)],
        ),
    )
    assert_result_rows(
        result_df,
        "sk_id_curr credit_income_ratio annuity_income_ratio n_payments days_late_mean "
        "days_late_max late_share shortfall_sum",
        (1, 3, 0.5, 4, 4, 6, 2 / 3, 3),
        (2, None, None, 1, None, None, None, 0),
        (3, None, 0, None, None, None, None, None),
    )


def test_recent_payment_stats_include_ties_at_rank_cutoff(run_on):
    payments = table(
        PAYMENT_COLUMNS,
        *[(1, -1, -1, 9, 9), (1, -2, None, -1, 0), (1, -3, 0, 9, 3), (1, -3, 0, 9, 3)],
        *[(1, -40, 0, 9, 1), (1, NAN, 0, 9, 0)],
    )
    assert_result_rows(
        run_on("recent_payment_stats", installments_payments=payments),
        "last_n n_payments days_late_mean days_late_max shortfall_sum payment_ratio_mean "
        "payment_ratio_min",
        (3, 4, 2, 3, 11, 0.5, 0.3),
        (10, 5, 11.5, 40, 19, 0.4, 0.1),
        (30, 5, 11.5, 40, 19, 0.4, 0.1),
    )


def test_payment_weight_halves_every_half_life(run_on):
    payments = table(
        PAYMENT_COLUMNS, (1, 30, 30, 5, 5), (1, -90, -84, 5, 2), (1, -180, NAN, 5, None)
    )
    result_df = run_on("time_decayed_payments", installments_payments=payments).where(
        "half_life = 90"
    )
    assert_result_rows(
        result_df,
        "weight_sum days_late_mean late_share shortfall_mean",
        (1.75, 2, 1 / 3, 1),
    )


def test_each_payment_belongs_to_one_timing_segment(run_on):
    payments = table(
        PAYMENT_COLUMNS,
        *[
            (1, -9, -7, 5, 1),
            (1, -9, -3, 5, 3),
            (1, -9, -10, 5, 5),
            (1, -9, -9, 5, NAN),
        ],
        (1, -9, NAN, 5, 6),
    )
    assert_result_rows(
        run_on("payment_timing_segments", installments_payments=payments),
        "segment n_payments share gap_mean gap_sum gap_var amt_payment_max shortfall_min",
        ("early", 1, 0.2, 1, 1, None, 5, 0),
        ("late", 2, 0.4, 4, 8, 8, 3, 2),
        ("on_time", 1, 0.2, 0, 0, None, None, None),
        ("undated", 1, 0.2, None, 0, None, 6, -1),
    )


def test_partial_payments_do_not_double_count_amount_owed(run_on):
    result_df = run_on(
        "loan_repayment_rollup",
        previous_application=table("sk_id_prev sk_id_curr amt_credit", (7, 1, 27)),
        installments_payments=table(
            f"sk_id_prev num_instalment_number {PAYMENT_COLUMNS}",
            *[
                (7, 1, 1, -30, -31, 10, 4),
                (7, 1, 1, -30, -31, 10, 4),
                (7, 1, 1, -30, -28, 10, 6),
            ],
            *[(7, None, 1, -5, None, 10, 4), (7, None, 1, -5, NAN, 10, 4)],
            (8, 1, 1, -5, -8, 10, 9.996),
        ),
    )
    assert_result_rows(
        result_df,
        "sk_id_prev sk_id_curr n_instalments n_short n_late owed paid max_delay paid_credit_ratio",
        (7, 1, 2, 1, 1, 20, 14, 2, 0.5),
        (8, None, 1, 0, 0, 10, 9.996, -3, None),
    )
