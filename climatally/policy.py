"""Ledger constants and the accounting rules that a donor can configure."""

from collections.abc import Sequence
from dataclasses import dataclass

# Flow and assistance types, as they appear in the ledger.
ODA = "ODA"
OOF = "OOF"
KNOWN_FLOWS = (ODA, OOF, "Private flows", "Export credits")
EARMARKED_ASSISTANCE = (
    "Bilateral",
    "Earmarked to multilaterals",
    "Triangular co-operation",
)
CORE_ASSISTANCE = "Core contributions to multilat"
ADMINISTRATION = "Administration"

# Values of the two policy markers.
MAIN_OBJECTIVE = 2
SECONDARY_OBJECTIVE = 1
NO_OBJECTIVE = 0

# Mutually exclusive climate types for ledger entries.
ADAPTATION = "Adaptation"
MITIGATION = "Mitigation"
CROSS_CUTTING = "Cross-cutting"
UNMARKED = "None"
CLIMATE_TYPES = (ADAPTATION, MITIGATION, CROSS_CUTTING)

# Display labels for the climate types in the report and the open-data file.
PUBLISHED_LABELS = {
    ADAPTATION: "Tilpasning",
    MITIGATION: "Utslippsreduksjon",
    CROSS_CUTTING: "Begge",
}


@dataclass(frozen=True)
class Policy:
    """Accounting rules and reporting period for climate aid and climate finance.

    Attributes:
        fund: Name of the state's investment fund, as both extending agency and agreement partner.
        framework_type: Agreement type of framework agreements. Their amounts are counted when
            disbursed through sub-agreements.
        climate_capital_agreements: Agreements that pay capital into the fund's climate portfolio.
            Climate finance counts the investments made with that capital instead.
        secondary_weight: Weight applied to a payment when climate is a secondary objective.
        first_year: First year of the tables. The report starts a year later, because the fund's
            two-year share has no prior-year data in the first year.
        last_year: Last year column of the tables that have a fixed set of columns.
        climate_portfolio_from: Year from which the listed investments form the climate portfolio.
        tenths_as_stored: Whether the report and the open data round to one decimal using a number's
            binary value, as statistical software does, rather than its decimal representation.
    """

    fund: str = "Fund"
    framework_type: str = "Rammeavtale"
    climate_capital_agreements: Sequence[str] = ("CAP-22/00000099",)
    secondary_weight: float = 0.4
    first_year: int = 2014
    last_year: int = 2025
    climate_portfolio_from: int = 2022
    tenths_as_stored: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.secondary_weight <= 1:
            raise ValueError(
                f"secondary_weight must be from 0 to 1, not {self.secondary_weight}"
            )
        if isinstance(self.climate_capital_agreements, str):
            raise ValueError(
                "climate_capital_agreements must be a list of agreement numbers"
            )
        if self.last_year <= self.first_year:
            raise ValueError("last_year must come after first_year")

    @property
    def table_years(self) -> range:
        """The reporting period."""
        return range(self.first_year, self.last_year + 1)

    @property
    def report_years(self) -> range:
        """The years shown in the report: the reporting period excluding its first year."""
        return self.table_years[1:]


STANDARD_POLICY = Policy()
