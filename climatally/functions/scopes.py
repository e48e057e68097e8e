"""Filters that select the ledger rows for each measure.

A *predicate* is a single row condition, and a *scope* combines several predicates with AND. Calling
either with a policy returns a boolean column.

Strings are compared exactly. A row with a null in a tested column does not match, and the predicate
evaluates to null rather than false, so take care when negating it.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

from climatally.policy import (
    ADMINISTRATION,
    CORE_ASSISTANCE,
    EARMARKED_ASSISTANCE,
    ODA,
    OOF,
    Policy,
)

ScopePredicate = Callable[[Policy], Column]


class Scope:
    """A filter that matches rows satisfying all of `predicates`."""

    def __init__(self, *predicates: ScopePredicate) -> None:
        self.traits = predicates

    def __call__(self, policy: Policy) -> Column:
        return reduce(and_, (predicate(policy) for predicate in self.traits))

    def narrowed(self, *predicates: ScopePredicate) -> "Scope":
        """Return a new scope that also requires `predicates`."""
        return Scope(*self.traits, *predicates)


def in_period(policy: Policy) -> Column:
    """Match rows from the first reporting year onwards."""
    return col("year") >= policy.first_year


def not_framework(policy: Policy) -> Column:
    """Match rows with a non-null agreement type other than the framework type."""
    return col("type_of_agreement") != policy.framework_type


def not_climate_capital(policy: Policy) -> Column:
    """Match rows with a non-null agreement that does not capitalize the fund's climate portfolio."""
    agreement_number = col("agreement_number")
    return agreement_number.isNotNull() & ~agreement_number.isin(
        *policy.climate_capital_agreements
    )


def oda_flow(_: Policy) -> Column:
    """Match official development assistance (ODA) from any extending agency."""
    return col("type_of_flow") == ODA


def fund_flow(policy: Policy) -> Column:
    """Match the fund's disbursements, which are booked as other official flows (OOF)."""
    return (col("type_of_flow") == OOF) & (col("extending_agency") == policy.fund)


def oda_or_fund_flow(policy: Policy) -> Column:
    """Match either of the two flows that make up climate finance."""
    return oda_flow(policy) | fund_flow(policy)


def fund_is_partner(policy: Policy) -> Column:
    """Match payments to the fund."""
    return col("agreement_partner") == policy.fund


def earmarked_assistance(_: Policy) -> Column:
    """Match earmarked assistance, as opposed to core support and administration."""
    return col("type_of_assistance").isin(*EARMARKED_ASSISTANCE)


def core_assistance(_: Policy) -> Column:
    """Match core contributions to multilateral organizations."""
    return col("type_of_assistance") == CORE_ASSISTANCE


def not_administration(_: Policy) -> Column:
    """Match rows with a non-null assistance type other than administration."""
    return col("type_of_assistance") != ADMINISTRATION


# Official aid scopes, with no year filter.
official_aid = Scope(not_framework, oda_flow)
core_payment = official_aid.narrowed(core_assistance)
paid_to_fund = Scope(oda_flow, fund_is_partner)

# Climate aid scopes. The list of capital agreements determines which fund capital is ordinary.
aid = official_aid.narrowed(in_period)
earmarked_aid = aid.narrowed(earmarked_assistance)
core_aid = aid.narrowed(core_assistance)
fund_capital = aid.narrowed(fund_is_partner)

# Scope for the fund's mitigation share, the only measure that includes framework agreements.
fund_investment = Scope(in_period, fund_flow, not_administration)

# Climate finance scopes: by type, and for the earmarked and fund channels.
aid_and_fund_flows = Scope(in_period, not_framework, oda_or_fund_flow)
finance = aid_and_fund_flows.narrowed(not_climate_capital)
aid_finance = aid.narrowed(not_climate_capital)
fund_finance = fund_investment.narrowed(not_framework)
