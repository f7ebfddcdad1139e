"""Example- and property-based tests for column expressions. Phone numbers are synthetic."""

import csv
import io
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.functions import contacts, dates, numbers, text, weeks
from rollbook.functions.codes import FELLOW_ID, IdFormat
from rollbook.functions.fields import cast_or_null
from rollbook.sources import csv_text
from tests.builders import fid

# Each example is a full column of values, so a few examples give enough coverage.
hypothesis_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def column_strategy(values: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(values, min_size=60, max_size=120)


def apply(spark, column_fn, values) -> list:
    """Apply a column function to the values and collect the results."""
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def assert_function_outputs(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


PHONE_CASES = {
    "2348031234567": (1, "2348031234567"),
    "2341234567890": (1, "2341234567890"),
    "+234 803-123-4567": (2, "2348031234567"),
    "002348031234567": (3, "2348031234567"),
    "008031234567": (4, "2348031234567"),
    "0803\N{NO-BREAK SPACE}123\t4567\n": (5, "2348031234567"),
    "8031234567": (6, "2348031234567"),
    **dict.fromkeys(["06031234567", "(0803) 1234567", "+23408031234567"], (7, "")),
    **dict.fromkeys(["8031234567.0", "８031234567", "", None], (7, "")),
}


def test_phone_rules(spark):
    assert_function_outputs(
        spark,
        contacts.phone_rule,
        {raw: rule for raw, (rule, _) in PHONE_CASES.items()},
    )
    assert_function_outputs(
        spark,
        contacts.standard_phone,
        {raw: phone for raw, (_, phone) in PHONE_CASES.items()},
    )


def test_legacy_phone_shortens_only_double_zero_numbers(spark):
    def to_legacy_phone(raw):
        return contacts.legacy_phone(
            contacts.standard_phone(raw), contacts.phone_rule(raw)
        )

    assert_function_outputs(
        spark,
        to_legacy_phone,
        {"008031234567": "234031234567", "08031234567": "2348031234567"},
    )


@hypothesis_settings
@given(
    column_strategy(
        st.from_regex(r"(\+|00?)?(234)?[ \t-]?[6-9][0-9]{8,10}\n?", fullmatch=True)
    )
)
def test_standard_phone_is_blank_or_valid_and_idempotent(spark, phones):
    standardised = apply(spark, contacts.standard_phone, phones)
    assert all(re.fullmatch("(234[0-9]{10})?", phone) for phone in standardised)
    assert apply(spark, contacts.standard_phone, standardised) == standardised


@hypothesis_settings
@given(column_strategy(st.text("abAB éỌ.-'2\t\n\N{NO-BREAK SPACE}", max_size=8)))
def test_normalise_label_strips_and_title_cases(spark, labels):
    expected = [label.strip().title() for label in labels]
    assert apply(spark, text.normalise_label, labels + expected) == expected * 2


def test_normalise_label_is_idempotent_for_all_cased_letters(spark):
    assert apply(spark, text.normalise_label, ["KİLİS", "İZMİR"]) == ["Kilis", "İzmir"]
    letters = filter(str.isalpha, map(chr, range(0x1F000)))
    cased_letters = [letter for letter in letters if letter.lower() != letter.upper()]
    normalised = apply(
        spark, text.normalise_label, [f"{letter}a{letter}a" for letter in cased_letters]
    )
    assert apply(spark, text.normalise_label, normalised) == normalised


def test_id_validation_and_repair(spark):
    cases = {
        fid(7): (None, fid(7)),
        None: ("missing", None),
        " \t": ("missing", None),
        f"{fid(7)}\n": ("padded", fid(7)),
        f" {fid(7).lower()}": ("wrong_case", fid(7)),
        "PRG-F7": ("wrong_length", None),
        "prg-f7": ("malformed", None),
        "PRG-F０００００００７": ("malformed", None),
    }
    assert_function_outputs(
        spark, FELLOW_ID.fault, {raw: error for raw, (error, _) in cases.items()}
    )
    assert_function_outputs(
        spark, FELLOW_ID.repair, {raw: repaired for raw, (_, repaired) in cases.items()}
    )


def test_custom_id_format(spark):
    assert_function_outputs(
        spark,
        IdFormat("A.B", 2).is_valid,
        {"A.B12": True, "AxB12": False, "A.B123": False},
    )


def test_iso_date_requires_strict_format_and_valid_date(spark):
    valid_cases = {"2024-02-29": date(2024, 2, 29), "1500-06-01": date(1500, 6, 1)}
    invalid_inputs = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "soon",
        None,
    ]
    assert_function_outputs(
        spark, dates.iso_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        ("int", {"-07": -7, "+7": None, " 7": None, "7.0": None, "1234567890": None}),
        ("double", {"7": 7.0, "-7.50": -7.5, "7.": None, "1e3": None, "NaN": None}),
        ("string", {"NA": None, "": None, "na": "na", " NA": " NA", "007": "007"}),
    ],
)
def test_cast_or_null(spark, kind, cases):
    assert_function_outputs(spark, lambda field: cast_or_null(field, kind), cases)


def test_ratios_round_exact_halves_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-45, 46)
        for denominator in (-40, -8, 3, 8, 40, 200)
    ]
    expected = [
        float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for numerator, denominator in pairs
    ]
    ratios = apply(
        spark, lambda pair: numbers.ratio(pair[0], pair[1]), [*pairs, (5, 0)]
    )
    assert ratios == [*expected, None]


@pytest.mark.parametrize(
    ("scores", "mean"),
    [
        ([1.0, 1.01, float("nan"), float("inf"), None], 1.01),
        ([-0.1, -0.7, -0.1, 0.0], -0.23),
        ([1e9, 0.5, 0.0, 0.0], 250_000_000.13),
        ([2000.01, 2000.02], 2000.02),
        ([-123456789.01, -123456789.02], -123456789.02),
        ([0.004999999999], 0.0),
        ([1e300, -1e300, 3.015], 1.01),
        ([1e300, 1e300], 1e300),
        ([float("nan")], None),
    ],
)
def test_mean_is_exact_and_ignores_non_finite_values(spark, scores, mean):
    assert apply(
        spark, lambda score: numbers.exact_mean(numbers.finite_or_null(score)), scores
    ) == [mean]


def test_week_functions_on_all_non_empty_masks(spark):
    def summarise_mask(mask):
        gap = weeks.longest_gap(mask, F.lit(9))
        return F.concat_ws(
            " ", weeks.format_week_mask(mask), weeks.get_last_week(mask), gap
        )

    patterns = [f"{mask:012b}"[::-1] for mask in range(1, 4096)]
    assert apply(spark, summarise_mask, range(1, 4096)) == [
        f"{pattern} {pattern.rindex('1') + 1} {max(map(len, pattern[:9].split('1')))}"
        for pattern in patterns
    ]


@hypothesis_settings
@given(
    column_strategy(
        st.lists(st.text('a,"\\ \r\né', max_size=5), min_size=2, max_size=4)
    )
)
def test_csv_text_round_trips_stdlib_csv_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)

    def parse(content):
        return F.transform(csv_text.split_records(content), csv_text.split_fields)

    assert apply(spark, parse, [buffer.getvalue()]) == [rows]


def test_long_quoted_field_is_not_truncated(spark):
    note = 'say "hi",\n' * 50_000
    record = '1,"' + note.replace('"', '""') + '"'
    assert apply(spark, csv_text.split_fields, [record]) == [["1", note]]
    assert apply(spark, csv_text.has_open_quote, [record, record[:-1]]) == [False, True]
