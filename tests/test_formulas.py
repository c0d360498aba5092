"""Check every derived feature against expected values for a hard-coded input row."""

import pytest

from riskloom.plans.features.profiles import FULL_PROFILE, LIGHT_PROFILE

ROW = {
    "amt_credit": 199,
    "amt_income_total": 99,
    "amt_annuity": 20,
    "amt_goods_price": 150,
    "cnt_children": 2,
    "cnt_fam_members": 3,
    "days_birth": -1001,
    "days_employed": -100,
    "days_registration": -200,
    "days_id_publish": -300,
    "ext_source_1": 0.2,
    "ext_source_2": 0.5,
    "ext_source_3": 0.8,
    "amt_credit_sum": 49,
    "amt_credit_sum_debt": 10,
    "amt_credit_sum_overdue": 5,
    "days_credit": -400,
    "days_credit_enddate": -30,
    "days_enddate_fact": -45,
    "amt_application": 399,
    "amt_down_payment": 30,
    "cnt_instalment": 11,
    "cnt_instalment_future": 3,
    "amt_instalment": 79,
    "amt_payment": 60,
    "days_instalment": -20,
    "days_entry_payment": -13,
    "amt_credit_limit_actual": 499,
    "amt_balance": 100,
    "amt_drawings_current": 25,
    "amt_payment_current": 36,
    "amt_inst_min_regularity": 8,
}

EXPECTED = {
    "app_credit_income_ratio": 1.99,
    "app_annuity_income_ratio": 0.2,
    "app_goods_credit_ratio": 0.75,
    "app_annuity_credit_ratio": 0.1,
    "app_income_per_child": 33,
    "app_income_per_person": 24.75,
    "app_credit_per_person": 49.75,
    "app_employed_birth_ratio": 0.1,
    "app_registration_birth_ratio": 0.2,
    "app_id_birth_ratio": 0.3,
    "app_ext_source_mean": 0.5,
    "app_ext_source_std": 0.3,
    "app_ext_source_prod": 0.08,
    "buro_credit_debt_ratio": 0.2,
    "buro_credit_overdue_ratio": 0.1,
    "buro_credit_duration": 370,
    "buro_enddate_fact_diff": -15,
    "buro_debt_credit_ratio": 0.2,
    "buro_overdue_credit_ratio": 0.1,
    "buro_duration": 370,
    "prev_credit_application_ratio": 0.4975,
    "prev_annuity_credit_ratio": 0.1,
    "prev_down_payment_ratio": 0.15,
    "prev_goods_credit_ratio": 0.75,
    "pos_remaining_ratio": 0.25,
    "ins_payment_ratio": 0.75,
    "ins_payment_diff": 19,
    "ins_dpd": 7,
    "ins_dbd": 0,
    "cc_balance_limit_ratio": 0.2,
    "cc_drawing_limit_ratio": 0.05,
    "cc_payment_min_ratio": 4,
}


def test_derived_features_in_full_and_light_profiles(spark):
    blocks = (*FULL_PROFILE.blocks, *LIGHT_PROFILE.blocks)
    feature_exprs = {
        name: formula.column()
        for block in blocks
        for name, formula in block.derived.items()
    }
    early_payment_row = ROW | {"days_entry_payment": -24}
    result_df = (
        spark.createDataFrame([ROW, early_payment_row])
        .withColumns(feature_exprs)
        .select(*feature_exprs)
    )
    expected = [EXPECTED, EXPECTED | {"ins_dpd": 0, "ins_dbd": 4}]
    assert [row.asDict() for row in result_df.collect()] == list(
        map(pytest.approx, expected)
    )
