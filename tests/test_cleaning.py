import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import inf, nan

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.tables import evaluate_expression
from tillmart.functions.cleaning import (
    clean_code,
    clean_id,
    clean_number,
    clean_text,
    match_key,
    parse_number,
)
from tillmart.functions.sql import literal

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def assert_cases(spark, function, cases, data_type="string"):
    results = evaluate_expression(spark, function("x"), f"x {data_type}", list(cases))
    assert dict(zip(cases, results, strict=True)) == cases


def test_clean_id_normalizes_integer_ids(spark):
    sevens = [
        "7",
        "007",
        "7.0",
        "+7",
        "0.7e1",
        "7.",
        "70E-1",
        " 7\t",
        "\xa07",
        "7." + "0" * 60,
    ]
    zeros = ["0", "-0", "0.00", ".0", "0e99999999999"]
    others = {
        "-07": "-7",
        "1e17": "1" + "0" * 17,
        "0091000000000013771.0": "91000000000013771",
    }
    assert_cases(
        spark, clean_id, dict.fromkeys(sevens, "7") | dict.fromkeys(zeros, "0") | others
    )


def test_clean_id_strips_only_one_trailing_dot_zero_from_other_ids(spark):
    unchanged = [
        "12.5",
        "12D",
        "kit-07",
        "1e18",
        "1e-30",
        "1e-999999999",
        "٧",
        "7 7",
        "Infinity",
    ]
    near_integer = "7." + "0" * 50 + "1"
    cases = {text: text for text in [*unchanged, near_integer, "0" + "9" * 19]}
    assert_cases(
        spark,
        clean_id,
        cases | {"AB.0": "AB", "AB.0.0": "AB.0", "nan.0": "nan", "A .0": "A "},
    )


def test_missing_value_markers_become_null(spark):
    missing = dict.fromkeys([None, "", " \u3000", "nan", "NaN", " None ", "<NA>\n"])
    assert_cases(spark, clean_id, missing)
    assert_cases(
        spark,
        clean_code,
        missing | {"\t": None, "\xa0": None, "1": "1", " 1": "1", "ñ": "ñ"},
    )
    assert_cases(
        spark,
        clean_text,
        missing | {"NAN": "NAN", "\u2003Café  solo\x85": "Café  solo"},
    )


@batch_settings
@given(st.lists(st.text("0019.+-eE D", max_size=6), min_size=150, max_size=150))
def test_clean_id_matches_reference_implementation(spark, raw_ids):
    def expected_id(text):
        text = text.strip()
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
            number = Fraction(Decimal(text))
            if number.denominator == 1 and abs(number) < 10**18:
                return str(number)
        return text.removesuffix(".0") or None

    assert_cases(spark, clean_id, {text: expected_id(text) for text in raw_ids})


def test_clean_number_rounds_half_away_from_zero(spark):
    cases = {
        1.00005: 1.0001,
        -1.00005: -1.0001,
        1.000049: 1.0,
        1e15: 1e15,
        7.216666666: 7.2167,
    }
    assert_cases(
        spark, clean_number, cases | dict.fromkeys([nan, inf, -inf, None]), "double"
    )


@batch_settings
@given(st.lists(st.integers(-(10**14), 10**14), min_size=150, max_size=150))
def test_clean_number_matches_decimal_rounding(spark, multipliers):
    numbers = [Decimal(multiplier * 5).scaleb(-5) for multiplier in multipliers]
    cases = {
        float(n): float(n.quantize(Decimal("0.0001"), ROUND_HALF_UP)) for n in numbers
    }
    assert_cases(spark, clean_number, cases, "double")


def test_parse_number_accepts_only_decimal_numbers(spark):
    rejected = dict.fromkeys(["1,5", "12D", "2x500", "NaN", "inf", "0x1p3", "", None])
    assert_cases(
        spark, parse_number, rejected | {" 2.27\xa0": 2.27, "1e3": 1000.0, "-.5": -0.5}
    )


def test_match_key_normalizes_case_commas_and_whitespace(spark):
    cases = {
        " Acme,  sl ": "ACME SL",
        "peña\xa0,\tSA": "PEÑA SA",
        "Acme,": "ACME ",
        None: None,
    }
    assert_cases(spark, match_key, cases)


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ 'test'\n"
    assert evaluate_expression(spark, literal(text), "x int", [1]) == [text]
