"""Business settings for a retail chain."""

from __future__ import annotations

import json
import tomllib
from dataclasses import asdict, dataclass
from datetime import date

from tillmart.functions.fiscal import FiscalCalendar
from tillmart.functions.money import Money


@dataclass(frozen=True)
class Settings:
    """Chain-specific configuration.

    Attributes:
        vat_pct: VAT rate included in POS prices and discounts, as an integer percentage.
        first_day: First day of the first fiscal year. Every fiscal year starts in this month.
        fiscal_years: Number of years in the calendar. Reports ignore facts dated outside it.
        test_cashier: Cashier name that identifies POS test transactions.
        ebitda_group: Group in the chart of accounts that is included in EBITDA.
        labour_account: Ledger account code for wages.
        drinks_category: Product category used to calculate the drink attach rate.
        budget_sales_measure: Label for sales in the budget sheet.
        budget_gp_measure: Label for gross profit in the budget sheet.
        discount_limit_pct: Alert threshold for discounts, as a percentage of gross sales.
        labour_limit_pct: Alert threshold for wages, as a percentage of sales.
        signed_pnl_year: Fiscal year whose branch P&L is exported for finance.
    """

    vat_pct: int = 15
    first_day: date = date(2024, 3, 1)
    fiscal_years: int = 3
    test_cashier: str = "TEST"
    ebitda_group: str = "Operating expenses"
    labour_account: str = "6000"
    drinks_category: str = "Drinks"
    budget_sales_measure: str = "Sales excl VAT"
    budget_gp_measure: str = "Gross profit"
    discount_limit_pct: int = 2
    labour_limit_pct: int = 25
    signed_pnl_year: str = "FY26"

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from a TOML document whose keys are the attribute names."""
        return cls(**tomllib.loads(text))

    def to_toml(self) -> str:
        """Serialize the settings to a TOML document that ``from_toml`` can parse."""
        return "".join(
            f"{name} = {value if isinstance(value, date) else json.dumps(value, ensure_ascii=False)}\n"
            for name, value in asdict(self).items()
        )

    @property
    def calendar(self) -> FiscalCalendar:
        return FiscalCalendar(self.first_day, self.fiscal_years)

    @property
    def money(self) -> Money:
        return Money(self.vat_pct)
