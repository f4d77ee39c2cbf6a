"""Column expressions that parse and normalize raw string fields. None raise on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceloom.rules import CURRENT_RULES, CleaningRules
from priceloom.schemas import MONEY, TEXT

# Spark's casts are too permissive for feed data, so validate the format before casting.
_MANTISSA_PATTERN = r"(\d+(\.\d*)?|\.\d+)"
_AMOUNT_PATTERN = rf"\A *[+-]?{_MANTISSA_PATTERN}([eE][+-]?0*\d{{1,4}})? *\z"
# Amounts that round to zero but whose exponent is out of range for the cast.
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A *[+-]?((0+(\.0*)?|\.0+)[eE]\+?\d+|{_MANTISSA_PATTERN}[eE]-0*[1-9]\d{{4,}}) *\z"

_HOUR_PATTERN = r"([01]\d|2[0-3])"
_TIME_PATTERN = (
    rf"{_HOUR_PATTERN}(:[0-5]\d(:[0-5]\d(\.\d+)?)?)?(Z|[+-]{_HOUR_PATTERN}:[0-5]\d)?"
)
_ISO_DATE_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d([T ]{_TIME_PATTERN})?\z"


def is_missing(text: Column) -> Column:
    """Return true for null or empty strings. Whitespace-only strings are not missing."""
    return text.isNull() | (text == "")


def amount(text: Column) -> Column:
    """Parse a decimal string as money, rounded to cents half away from zero; null if invalid.

    The value is never converted to a binary float. Amounts of 1e15 or more become null, so
    adding any two amounts cannot overflow.
    """
    return F.coalesce(
        F.when(text.rlike(_AMOUNT_PATTERN), F.trim(text).try_cast("decimal(17,2)")),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), 0),
    ).cast(MONEY)


def shipping_cost_or_zero(shipping_cost: Column) -> Column:
    """Replace a null shipping cost with zero, treating unknown as free."""
    return F.coalesce(shipping_cost, F.lit(0).cast(MONEY))


def iso_date(text: Column) -> Column:
    """Parse the date part of an ISO date or timestamp, ignoring its offset; null if invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def price_bucket(price: Column, rules: CleaningRules = CURRENT_RULES) -> Column:
    """Bucket a price as Low, Mid or High; null for a null price."""
    return (
        F.when(price < rules.mid_from, "Low")
        .when(price < rules.high_from, "Mid")
        .when(price.isNotNull(), "High")
    )


def normalize_condition(text: Column, rules: CleaningRules = CURRENT_RULES) -> Column:
    """Return the first matching rule's label; Unknown if missing, null if no rule matches."""
    normalized = F.when(is_missing(text), "Unknown")
    for keyword, label in rules.conditions:
        normalized = normalized.when(F.lower(text).contains(keyword.lower()), label)
    return normalized


def standard_condition(text: Column, rules: CleaningRules = CURRENT_RULES) -> Column:
    """Return the standard condition label, falling back to the seller's original text."""
    return F.coalesce(normalize_condition(text, rules), text)


def normalize_currency(text: Column) -> Column:
    """Trim and uppercase a currency code; null if the result is empty."""
    return F.nullif(F.upper(F.trim(text)), F.lit("").cast(TEXT))
