"""Edge case tests for the cleaning expressions. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from priceloom.functions import cleaning
from priceloom.functions.documents import parse_envelope, unwrap_object
from priceloom.functions.text import title_words
from priceloom.rules import CleaningRules
from priceloom.schemas import TEXT, struct_of
from tests.builders import create_df_from_tuples


@pytest.fixture
def applied(spark):
    """Return a helper that applies a column function and maps each input string to its result."""

    def apply(column_fn, texts):
        df = create_df_from_tuples(
            spark, "text string", [(text,) for text in texts]
        ).repartition(1)
        return dict(df.select("text", column_fn(F.col("text"))).collect())

    return apply


def test_amount_rounds_from_exact_decimal_value(applied):
    expected = {
        "9.99": "9.99",
        " 14.5 ": "14.50",
        "+8": "8",
        ".75": "0.75",
        "6.": "6",
        "2e2": "200",
        "25E-1": "2.50",
        "-1": "-1",
        "2.675": "2.68",
        "1.005": "1.01",
        "-0.005": "-0.01",
        "0.00499999999999999999999999999999999999999999": "0",
        "999999999999999.994": "999999999999999.99",
        "0" * 50 + "7": "7",
        "1e-400": "0",
        "1e-99999999999": "0",
        "0e99999999999": "0",
    }
    assert applied(cleaning.amount, expected) == {
        k: Decimal(v) for k, v in expected.items()
    }


def test_amount_returns_null_for_invalid_input(applied):
    texts = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "--1",
        "1 0",
        "1,299.00",
        "$15",
        "7d",
        "7f",
        "0x1p4",
    ]
    texts += [
        "NaN",
        "Infinity",
        "1_000",
        "\t5",
        "5\n",
        "٥",
        "1e15",
        "-999999999999999.995",
    ]
    texts += ["1e99999999999", "1000000000000000000e-1"]
    assert set(applied(cleaning.amount, texts).values()) == {None}


def test_price_bucket_uses_rounded_price(applied):
    expected = {
        "-1": "Low",
        "19.99": "Low",
        "19.995": "Mid",
        "99.99": "Mid",
        "99.995": "High",
    }
    actual = applied(
        lambda text: cleaning.price_bucket(cleaning.amount(text)), [*expected, None]
    )
    assert actual == {**expected, None: None}


def test_iso_date_ignores_time_and_utc_offset(applied):
    times = [
        "",
        "T10",
        " 10:00",
        "T23:30:00.000Z",
        "T23:30:00-08:00",
        "T00:10+05:30",
        "T07Z",
    ]
    actual = applied(cleaning.iso_date, [f"2026-01-05{time}" for time in times])
    assert set(actual.values()) == {date(2026, 1, 5)}


def test_iso_date_returns_null_for_invalid_input(applied):
    texts = [
        None,
        "",
        "2026",
        "2025-11",
        "2025-3-7",
        "20250307",
        "2025-02-29",
        "0000-01-01",
    ]
    suffixes = [
        "T",
        " ",
        "\n",
        "T24:00",
        "T10:60",
        "T10:00:00.",
        "T10:00.5",
        "Z",
        "Tlate",
        "t10",
    ]
    texts += [
        " 2026-01-05",
        "2026-W01-1",
        *(f"2026-01-05{suffix}" for suffix in suffixes),
    ]
    assert set(applied(cleaning.iso_date, texts).values()) == {None}


def test_first_matching_condition_rule_takes_precedence(applied):
    expected = {
        None: "Unknown",
        "": "Unknown",
        " ": " ",
        "Renewed": "New",
        "Newly Refurbished": "New",
        "Used - Like NEW": "New",
        "Used, then refurbished": "Refurbished",
        "Unused": "Used",
        "Open box": "Open box",
    }
    assert applied(cleaning.standard_condition, expected) == expected


def test_condition_rules_are_configurable(applied):
    rules = CleaningRules(conditions=(("REFURB", "Refurbished"), ("100%", "Mint")))
    expected = {
        "Newly refurbished": "Refurbished",
        "100% new": "Mint",
        "1000 new": "1000 new",
    }
    assert (
        applied(lambda text: cleaning.standard_condition(text, rules), expected)
        == expected
    )


@pytest.mark.parametrize(
    "fields", [{"mid_from": Decimal(101)}, {"conditions": (("", "New"),)}]
)
def test_invalid_rules_raise_value_error(fields):
    with pytest.raises(ValueError):
        CleaningRules(**fields)


def test_parses_only_a_single_well_formed_json_object(applied):
    def extract_field(text):
        return unwrap_object(parse_envelope(text, struct_of(a=TEXT)))["a"]

    valid_cases = {
        ' {"a": "x"}\n': "x",
        '{"a": 19.995}': "19.995",
        '{"b": [{}], "a": "\\u00e9"}': "é",
    }
    invalid_inputs = [
        '{"a": "x"',
        '{"a": "x"} tail',
        '{"a": "x"}, {}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
    ]
    invalid_inputs += ['{"a": "x", "b": NaN}', '{"a": "x"}]}', '{"A": "x"}', "", None]
    assert applied(
        extract_field, [*valid_cases, *invalid_inputs]
    ) == valid_cases | dict.fromkeys(invalid_inputs)


def test_title_words_splits_on_ascii_whitespace_only(applied):
    expected = {
        None: [],
        " \t": [],
        "Red\nRED  Café,": ["red", "café,"],
        "a b": ["a b"],
    }
    assert applied(title_words, expected) == expected
