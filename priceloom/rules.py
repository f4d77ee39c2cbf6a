"""Configurable cleaning rules, which can also be used to reprocess historical data."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class CleaningRules:
    """Price bucket lower bounds and rules for standardizing free-text conditions.

    `conditions` holds (keyword, label) pairs. Keywords are matched case-insensitively in order,
    and the first match wins: "Newly refurbished" maps to New by default.
    """

    mid_from: Decimal = Decimal(20)
    high_from: Decimal = Decimal(100)
    conditions: tuple[tuple[str, str], ...] = (
        ("new", "New"),
        ("refurb", "Refurbished"),
        ("used", "Used"),
    )

    def __post_init__(self) -> None:
        if self.mid_from > self.high_from:
            raise ValueError("the Mid bracket cannot begin above the High bracket")
        if not all(keyword and label for keyword, label in self.conditions):
            raise ValueError("every condition rule needs a keyword and a label")


CURRENT_RULES = CleaningRules()
