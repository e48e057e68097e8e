"""Climate types, weights and amounts derived from a ledger row's two policy markers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, isnotnull, when

from climatally.policy import (
    ADAPTATION,
    CROSS_CUTTING,
    MAIN_OBJECTIVE,
    MITIGATION,
    NO_OBJECTIVE,
    SECONDARY_OBJECTIVE,
    UNMARKED,
    Policy,
)

MARKERS = {"adaptation": "adaptation_marker", "mitigation": "mitigation_marker"}
NOK_PER_MNOK = 1e6


class Weights:
    """The fractions of a row's amount attributed to adaptation, mitigation and climate overall.

    A main objective has weight 1 and a secondary objective has `secondary_weight`. Any other
    marker value, including null, has weight 0.
    """

    def __init__(self, secondary_weight: float | Column) -> None:
        self.adaptation = self._of("adaptation_marker", secondary_weight)
        self.mitigation = self._of("mitigation_marker", secondary_weight)
        # Use the larger weight to avoid double-counting rows with both objectives.
        self.climate = greatest(self.adaptation, self.mitigation)

    @staticmethod
    def _of(marker: str, secondary_weight: float | Column) -> Column:
        value = col(marker)
        return (
            when(value == MAIN_OBJECTIVE, 1.0)
            .when(value == SECONDARY_OBJECTIVE, secondary_weight)
            .otherwise(0.0)
        )


def has_objective(marker: str) -> Column:
    """Return whether the marker indicates a main or secondary objective. Never null."""
    return col(marker).isin(SECONDARY_OBJECTIVE, MAIN_OBJECTIVE) & isnotnull(marker)


def is_screened(marker: str) -> Column:
    """Return whether the marker has a valid value, including `NO_OBJECTIVE`. Never null."""
    return col(marker).between(NO_OBJECTIVE, MAIN_OBJECTIVE) & isnotnull(marker)


def marker_level(marker: str) -> Column:
    """Return the marker value, defaulting null and unknown values to `NO_OBJECTIVE`."""
    return when(has_objective(marker), col(marker)).otherwise(NO_OBJECTIVE)


def is_marked() -> Column:
    """Return whether the row has at least one climate objective. Never null."""
    return has_objective("adaptation_marker") | has_objective("mitigation_marker")


def climate_type() -> Column:
    """Classify the row into exactly one climate type."""
    is_adaptation = has_objective("adaptation_marker")
    is_mitigation = has_objective("mitigation_marker")
    return (
        when(is_adaptation & is_mitigation, CROSS_CUTTING)
        .when(is_adaptation, ADAPTATION)
        .when(is_mitigation, MITIGATION)
        .otherwise(UNMARKED)
    )


def net_mnok() -> Column:
    """Return the net amount in millions of NOK. Repayments and sales are negative."""
    return col("disbursed_mill_nok")


def gross_thousands() -> Column:
    """Return the gross amount in thousands of NOK. Repayments count as 0; nulls are preserved."""
    extended = col("amounts_extended_1000_nok")
    return when(extended < 0, 0.0).otherwise(extended)


def gross_mnok() -> Column:
    """Return the gross amount in millions of NOK."""
    return gross_thousands() / 1000


def climate_aid_mnok(policy: Policy) -> Column:
    """Return the row's climate aid: its net amount times its climate weight."""
    return net_mnok() * Weights(policy.secondary_weight).climate


def climate_finance_mnok(policy: Policy) -> Column:
    """Return the row's climate finance: its gross amount times its climate weight."""
    return gross_mnok() * Weights(policy.secondary_weight).climate
