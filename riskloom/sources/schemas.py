"""Schemas, key columns and sentinel values of the source tables."""

from __future__ import annotations

# Union of the train and test application tables, distinguished by a ``split`` column.
APPLICATION = "application"

APPLICANT_ID = "sk_id_curr"
ACCOUNT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
ID_COLUMNS = (APPLICANT_ID, ACCOUNT_ID, LOAN_ID)
LABEL_COL = "target"

# Applicant credit ratings from external agencies; higher means lower risk.
RATING_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")

# Monthly status codes for a bureau account that is one to five months past due.
ARREARS_STATUSES = ("1", "2", "3", "4", "5")

# Sentinel values that the source systems use for "no date" and "unknown", by column.
DATE_SENTINEL = 365243
EMPLOYMENT_SENTINEL = {"days_employed": DATE_SENTINEL}
APPLICATION_SENTINELS = {"days_employed": DATE_SENTINEL, "code_gender": "XNA"}
PREVIOUS_SENTINELS = {
    "days_first_drawing": DATE_SENTINEL,
    "days_first_due": DATE_SENTINEL,
    "days_last_due_1st_version": DATE_SENTINEL,
    "days_last_due": DATE_SENTINEL,
    "days_termination": DATE_SENTINEL,
}


def _parse_schema_ddl(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


_APPLICATION_FIELDS = """
    name_contract_type string, code_gender string, flag_own_car string, name_income_type string,
    name_education_type string, occupation_type string, organization_type string,
    cnt_children int, cnt_fam_members double, amt_income_total double, amt_credit double,
    amt_annuity double, amt_goods_price double, days_birth int, days_employed int,
    days_registration double, days_id_publish int, own_car_age double, region_rating int,
    living_area double, building_age double, cnt_bureau_inquiries double,
    ext_source_1 double, ext_source_2 double, ext_source_3 double,
    flag_document_2 int, flag_document_3 int, flag_document_4 int, flag_document_5 int,
    flag_document_6 int, flag_document_7 int
"""

# Mapping of column name to data type, in file order, for each of the eight source tables.
SOURCE_SCHEMAS = {
    "application_train": _parse_schema_ddl(
        f"sk_id_curr bigint, target int, {_APPLICATION_FIELDS}"
    ),
    "application_test": _parse_schema_ddl(f"sk_id_curr bigint, {_APPLICATION_FIELDS}"),
    "bureau": _parse_schema_ddl("""
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_type string,
        days_credit int, days_credit_enddate double, days_enddate_fact double,
        days_credit_update int, credit_day_overdue int, cnt_credit_prolong int,
        amt_credit_sum double, amt_credit_sum_debt double, amt_credit_sum_overdue double,
        amt_credit_sum_limit double, amt_credit_max_overdue double, amt_annuity double
    """),
    "bureau_balance": _parse_schema_ddl(
        "sk_id_bureau bigint, months_balance int, status string"
    ),
    "previous_application": _parse_schema_ddl("""
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string,
        name_contract_status string, channel_type string, amt_application double,
        amt_credit double, amt_annuity double, amt_down_payment double, amt_goods_price double,
        rate_down_payment double, hour_appr_process_start int, nflag_last_appl_in_day int,
        cnt_payment double, days_decision int, days_first_drawing double, days_first_due double,
        days_last_due_1st_version double, days_last_due double, days_termination double
    """),
    "pos_cash_balance": _parse_schema_ddl("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment double,
        cnt_instalment_future double, name_contract_status string, sk_dpd int, sk_dpd_def int
    """),
    "installments_payments": _parse_schema_ddl("""
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double,
        num_instalment_number int, days_instalment double, days_entry_payment double,
        amt_instalment double, amt_payment double
    """),
    "credit_card_balance": _parse_schema_ddl("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
        amt_credit_limit_actual double, amt_drawings_current double, amt_payment_current double,
        amt_inst_min_regularity double, name_contract_status string, sk_dpd int
    """),
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# History tables that contain the applicant ID column.
APPLICANT_HISTORY_TABLES = (
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)

# Schemas of the source tables, plus the raw lines of application files sent by branches.
SCHEMAS = SOURCE_SCHEMAS | {
    "application_lines": _parse_schema_ddl(
        "line_id bigint, file_name string, sent_at timestamp_ntz, line string"
    ),
}


def schema_ddl(table_name: str) -> str:
    """Return a table's declared schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table_name].items()
    )
