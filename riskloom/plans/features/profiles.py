"""Declarative definitions of the full and light feature profiles.

The full profile computes five statistics for every column, overall and by status. The light
profile computes four statistics for selected columns plus category counts, so it is much narrower.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column

from riskloom.functions.rowwise import row_mean, row_product, row_std
from riskloom.functions.scalar import (
    clipped_difference,
    column_difference,
    smoothed_ratio,
)
from riskloom.operators.aggregates import FULL_STATISTICS, LIGHT_STATISTICS
from riskloom.sources.schemas import (
    ACCOUNT_ID,
    APPLICATION,
    APPLICATION_SENTINELS,
    EMPLOYMENT_SENTINEL,
    PREVIOUS_SENTINELS,
    RATING_COLUMNS,
)


@dataclass(frozen=True)
class Formula:
    """A derived column, defined by a function and its input columns."""

    function: Callable[..., Column]
    inputs: tuple[str, ...]

    def column(self) -> Column:
        """Return the formula as a Spark column expression."""
        return self.function(*self.inputs)


def ratio(numerator: str, denominator: str) -> Formula:
    """Return a formula for ``numerator / (denominator + 1)``."""
    return Formula(smoothed_ratio, (numerator, denominator))


def difference(left: str, right: str) -> Formula:
    """Return a formula for ``left - right``."""
    return Formula(column_difference, (left, right))


def positive_difference(left: str, right: str) -> Formula:
    """Return a formula for ``left - right``, clipped to a minimum of 0."""
    return Formula(clipped_difference, (left, right))


@dataclass(frozen=True)
class ApplicationBlock:
    """Configuration for the features built from the application table.

    ``count_missing_label`` counts a null label as a missing value, so ``app_missing_count`` is
    one higher for unlabelled rows than for equivalent training rows.
    """

    sentinels: Mapping[str, object]
    derived: Mapping[str, Formula]
    document_prefix: str = "flag_document_"
    count_missing_label: bool = True
    table: ClassVar[str] = APPLICATION


@dataclass(frozen=True)
class SnapshotRollup:
    """A child table that is aggregated by ``key`` and joined to its parent history table."""

    table: str
    key: str
    prefix: str


@dataclass(frozen=True)
class HistoryBlock:
    """Configuration for aggregating a history table to one row per applicant.

    ``columns`` lists the numeric inputs; None selects all of them. ``encodes_text`` one-hot
    encodes every string column and computes the same statistics for the indicators.
    ``counted`` maps a name to a categorical column whose levels are counted. ``segments`` maps an
    additional prefix to a ``(column, value)`` equality filter; all aggregations are repeated for
    the matching rows. ``has_few_rows`` hints that most applicants' input rows are smaller than
    their aggregates, which affects what is shuffled but not the result.
    """

    name: str
    table: str
    prefix: str
    statistics: tuple[str, ...]
    derived: Mapping[str, Formula]
    columns: tuple[str, ...] | None = None
    sentinels: Mapping[str, object] = field(default_factory=dict)
    encodes_text: bool = False
    counted: Mapping[str, str] = field(default_factory=dict)
    segments: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    snapshots: SnapshotRollup | None = None
    has_few_rows: bool = False

    @property
    def tables(self) -> tuple[str, ...]:
        """The source tables that the block reads."""
        return (self.table, self.snapshots.table) if self.snapshots else (self.table,)

    @property
    def prefixes(self) -> tuple[str, ...]:
        """The block's own prefix, followed by the segment prefixes."""
        return (self.prefix, *self.segments)


@dataclass(frozen=True)
class Profile:
    """A feature table definition: the application block and the history blocks joined to it."""

    name: str
    description: str
    application: ApplicationBlock
    history: tuple[HistoryBlock, ...]
    max_name_length: int

    @property
    def blocks(self) -> tuple[ApplicationBlock | HistoryBlock, ...]:
        """All blocks, in feature order."""
        return (self.application, *self.history)

    @property
    def history_tables(self) -> tuple[str, ...]:
        """The source tables that the history blocks read."""
        return tuple(table for block in self.history for table in block.tables)

    def block(self, name: str) -> HistoryBlock:
        """Return the history block with the given name."""
        return {block.name: block for block in self.history}[name]


def _exclude_formulas(
    formulas: Mapping[str, Formula], *excluded_names: str
) -> dict[str, Formula]:
    return {
        name: formula
        for name, formula in formulas.items()
        if name not in excluded_names
    }


# Derived features for each table, keyed by output column name.
APPLICATION_FORMULAS = {
    "app_credit_income_ratio": ratio("amt_credit", "amt_income_total"),
    "app_annuity_income_ratio": ratio("amt_annuity", "amt_income_total"),
    "app_goods_credit_ratio": ratio("amt_goods_price", "amt_credit"),
    "app_annuity_credit_ratio": ratio("amt_annuity", "amt_credit"),
    "app_income_per_child": ratio("amt_income_total", "cnt_children"),
    "app_income_per_person": ratio("amt_income_total", "cnt_fam_members"),
    "app_credit_per_person": ratio("amt_credit", "cnt_fam_members"),
    "app_employed_birth_ratio": ratio("days_employed", "days_birth"),
    "app_registration_birth_ratio": ratio("days_registration", "days_birth"),
    "app_id_birth_ratio": ratio("days_id_publish", "days_birth"),
    "app_ext_source_mean": Formula(row_mean, RATING_COLUMNS),
    "app_ext_source_std": Formula(row_std, RATING_COLUMNS),
    "app_ext_source_prod": Formula(row_product, RATING_COLUMNS),
}
BUREAU_FORMULAS = {
    "buro_credit_debt_ratio": ratio("amt_credit_sum_debt", "amt_credit_sum"),
    "buro_credit_overdue_ratio": ratio("amt_credit_sum_overdue", "amt_credit_sum"),
    "buro_credit_duration": difference("days_credit_enddate", "days_credit"),
    "buro_enddate_fact_diff": difference("days_enddate_fact", "days_credit_enddate"),
}
LIGHT_BUREAU_FORMULAS = {
    "buro_debt_credit_ratio": BUREAU_FORMULAS["buro_credit_debt_ratio"],
    "buro_overdue_credit_ratio": BUREAU_FORMULAS["buro_credit_overdue_ratio"],
    "buro_duration": BUREAU_FORMULAS["buro_credit_duration"],
}
PREVIOUS_FORMULAS = {
    "prev_credit_application_ratio": ratio("amt_credit", "amt_application"),
    "prev_annuity_credit_ratio": ratio("amt_annuity", "amt_credit"),
    "prev_down_payment_ratio": ratio("amt_down_payment", "amt_credit"),
    "prev_goods_credit_ratio": ratio("amt_goods_price", "amt_credit"),
}
POS_FORMULAS = {"pos_remaining_ratio": ratio("cnt_instalment_future", "cnt_instalment")}
PAYMENT_FORMULAS = {
    "ins_payment_ratio": ratio("amt_payment", "amt_instalment"),
    "ins_payment_diff": difference("amt_instalment", "amt_payment"),
    "ins_dpd": positive_difference("days_entry_payment", "days_instalment"),
    "ins_dbd": positive_difference("days_instalment", "days_entry_payment"),
}
CARD_FORMULAS = {
    "cc_balance_limit_ratio": ratio("amt_balance", "amt_credit_limit_actual"),
    "cc_drawing_limit_ratio": ratio("amt_drawings_current", "amt_credit_limit_actual"),
    "cc_payment_min_ratio": ratio("amt_payment_current", "amt_inst_min_regularity"),
}

# Input columns aggregated by the light profile. Its credit card block uses all numeric columns.
LIGHT_BUREAU_COLUMNS = (
    "days_credit",
    "credit_day_overdue",
    "days_credit_enddate",
    "days_enddate_fact",
    "amt_credit_max_overdue",
    "cnt_credit_prolong",
    "amt_credit_sum",
    "amt_credit_sum_debt",
    "amt_credit_sum_limit",
    "amt_credit_sum_overdue",
    "days_credit_update",
    "amt_annuity",
)
LIGHT_PREVIOUS_COLUMNS = (
    "amt_annuity",
    "amt_application",
    "amt_credit",
    "amt_down_payment",
    "amt_goods_price",
    "hour_appr_process_start",
    "nflag_last_appl_in_day",
    "rate_down_payment",
    "days_decision",
    "cnt_payment",
)
LIGHT_POS_COLUMNS = (
    "months_balance",
    "cnt_instalment",
    "cnt_instalment_future",
    "sk_dpd",
    "sk_dpd_def",
)
LIGHT_PAYMENT_COLUMNS = (
    "num_instalment_version",
    "num_instalment_number",
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
)

FULL_PROFILE = Profile(
    name="full",
    description=(
        "Application ratios and five statistics of every history column, "
        "overall and by account or decision status"
    ),
    application=ApplicationBlock(APPLICATION_SENTINELS, APPLICATION_FORMULAS),
    history=(
        HistoryBlock(
            name="bureau",
            table="bureau",
            prefix="buro",
            statistics=FULL_STATISTICS,
            derived=BUREAU_FORMULAS,
            encodes_text=True,
            segments={
                "active": ("credit_active", "Active"),
                "closed": ("credit_active", "Closed"),
            },
            snapshots=SnapshotRollup("bureau_balance", ACCOUNT_ID, "bb"),
            has_few_rows=True,
        ),
        HistoryBlock(
            name="previous",
            table="previous_application",
            prefix="prev",
            statistics=FULL_STATISTICS,
            derived=PREVIOUS_FORMULAS,
            sentinels=PREVIOUS_SENTINELS,
            encodes_text=True,
            segments={
                "prev_approved": ("name_contract_status", "Approved"),
                "prev_refused": ("name_contract_status", "Refused"),
            },
            has_few_rows=True,
        ),
        HistoryBlock(
            name="pos",
            table="pos_cash_balance",
            prefix="pos",
            statistics=FULL_STATISTICS,
            derived=POS_FORMULAS,
            encodes_text=True,
        ),
        HistoryBlock(
            name="installments",
            table="installments_payments",
            prefix="ins",
            statistics=FULL_STATISTICS,
            derived=PAYMENT_FORMULAS,
        ),
        HistoryBlock(
            name="credit_card",
            table="credit_card_balance",
            prefix="cc",
            statistics=FULL_STATISTICS,
            derived=CARD_FORMULAS,
            encodes_text=True,
        ),
    ),
    max_name_length=180,
)

LIGHT_PROFILE = Profile(
    name="light",
    description=(
        "Application ratios, four statistics of chosen history columns and counts by category"
    ),
    application=ApplicationBlock(
        EMPLOYMENT_SENTINEL,
        _exclude_formulas(
            APPLICATION_FORMULAS,
            "app_income_per_child",
            "app_registration_birth_ratio",
            "app_id_birth_ratio",
        ),
    ),
    history=(
        HistoryBlock(
            name="bureau",
            table="bureau",
            prefix="buro",
            statistics=LIGHT_STATISTICS,
            derived=LIGHT_BUREAU_FORMULAS,
            columns=LIGHT_BUREAU_COLUMNS,
            counted={"active": "credit_active", "type": "credit_type"},
        ),
        HistoryBlock(
            name="previous",
            table="previous_application",
            prefix="prev",
            statistics=LIGHT_STATISTICS,
            derived=_exclude_formulas(PREVIOUS_FORMULAS, "prev_goods_credit_ratio"),
            columns=LIGHT_PREVIOUS_COLUMNS,
            counted={"status": "name_contract_status"},
        ),
        HistoryBlock(
            name="pos",
            table="pos_cash_balance",
            prefix="pos",
            statistics=LIGHT_STATISTICS,
            derived=POS_FORMULAS,
            columns=LIGHT_POS_COLUMNS,
            counted={"status": "name_contract_status"},
        ),
        HistoryBlock(
            name="installments",
            table="installments_payments",
            prefix="ins",
            statistics=LIGHT_STATISTICS,
            derived=PAYMENT_FORMULAS,
            columns=LIGHT_PAYMENT_COLUMNS,
        ),
        HistoryBlock(
            name="credit_card",
            table="credit_card_balance",
            prefix="cc",
            statistics=LIGHT_STATISTICS,
            derived=CARD_FORMULAS,
            counted={"status": "name_contract_status"},
        ),
    ),
    max_name_length=160,
)

PROFILES = {profile.name: profile for profile in (FULL_PROFILE, LIGHT_PROFILE)}
