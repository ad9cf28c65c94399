import sys
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from musterbook.functions import dates, numbers, text
from musterbook.functions.spelling import RULE_VERSIONS
from tests.odd_data import BOM, NBSP, WIDE_SPACE

TODAY = date(2026, 2, 3)


def apply_column_function(spark, function, cases: dict) -> dict:
    df = spark.createDataFrame([(raw_value,) for raw_value in cases], "given STRING")
    return dict(df.select("given", function(F.col("given"))).collect())


def test_whitespace_matches_unicode_separators_and_controls():
    separators = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code))[0] == "Z"
    }
    assert set(text.WHITESPACE) == separators | set(f"\t\n\v\f\r{BOM}")


def test_clean_text(spark):
    cases = {
        " a  b ": "a  b",
        f"\ta{NBSP}": "a",
        f"{BOM}é{WIDE_SPACE}\n": "é",
        "  ": None,
        "": None,
        None: None,
    }
    assert apply_column_function(spark, text.clean_text, cases) == cases


def test_has_text(spark):
    cases = {
        "a": True,
        "~~": True,
        " é": True,
        "\x01": True,
        f" {NBSP}": False,
        "": False,
        None: None,
    }
    assert apply_column_function(spark, text.has_text, cases) == cases


def test_is_present_trims_only_ascii_spaces(spark):
    cases = {"\t": True, NBSP: True, " a": True, "  ": False, "": False, None: False}
    assert apply_column_function(spark, text.is_present, cases) == cases


def test_case_folding_uses_full_unicode(spark):
    assert apply_column_function(
        spark, lambda col: text.fold_case(col, "upper"), [" straße"]
    ) == {" straße": "STRASSE"}
    assert apply_column_function(
        spark, lambda col: text.fold_case(col, "lower"), ["ΟΔΟΣ "]
    ) == {"ΟΔΟΣ ": "οδος"}


def test_first_segment(spark):
    cases = {
        "Hanoi / Ha Noi": "HANOI",
        "a/b/c": "A",
        "/x": None,
        f"{NBSP}/x": None,
        None: None,
    }
    assert apply_column_function(spark, text.first_segment, cases) == cases


def test_normalize_header(spark):
    cases = {"% Female\nWorkers": "femaleworkers", "Región_2": "regin2", "%": ""}
    assert apply_column_function(spark, text.normalize_header, cases) == cases


def test_parse_int_lenient(spark):
    cases = {
        "1,234": 1234,
        "12.9": 12,
        "-3.7": -3,
        "+7": 7,
        "501-1000": 501,
        "1e3": 1,
        "1 234": 1,
        ", 5": 5,
    }
    cases |= {"-2147483648": -(2**31), "0" * 40 + "9": 9}
    cases |= dict.fromkeys(["<100", "n/a", "２", "2147483648", "- 1", "", None])
    assert apply_column_function(spark, numbers.parse_int_lenient, cases) == cases


def test_parse_percent(spark):
    cases = {
        "45%": "45",
        "45,5": "455",
        "0.45": "0.45",
        ".5": "0.5",
        "5.": "5",
        "1e2": "100",
        "12abc": "12",
    }
    cases |= {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "999.994": "999.99",
        "1e": "1",
        "0e400": "0",
        "1e-999999999": "0",
    }
    cases = {raw_value: Decimal(expected) for raw_value, expected in cases.items()}
    cases |= dict.fromkeys(
        ["<5%", "1000", "-999.995", "1e99999999999", ".", "Infinity", None]
    )
    assert apply_column_function(spark, numbers.parse_percent, cases) == cases


@pytest.mark.parametrize("null_as_zero, unknown", [(True, 0), (False, None)])
def test_headcounts_round_half_away_from_zero(spark, null_as_zero, unknown):
    rows = [
        (5, Decimal(50)),
        (-5, Decimal(50)),
        (2**31 - 1, Decimal("999.99")),
        (None, Decimal(1)),
        (1, None),
    ]
    df = spark.createDataFrame(rows, "total INT, percent DECIMAL(5,2)")
    headcount = numbers.round_headcount(
        numbers.pct_to_headcount(df.total, df.percent, null_as_zero)
    )
    assert [row[0] for row in df.select(headcount).collect()] == [
        3,
        -3,
        21474621722,
        unknown,
        unknown,
    ]


def test_report_date_from_banner(spark):
    cases = {
        "Data As Of December 2025": date(2025, 12, 1),
        f"x DATA  as\nof{NBSP}sept 2024 y": date(2024, 9, 1),
        "Data As Of Marketing 2025": date(2025, 3, 1),
        "Data As Of Dec 20251": date(2025, 12, 1),
    }
    invalid_banners = [
        "Data As Of Dec. 2025",
        "Data As Of December 1, 2025",
        "Data As Of Foo 2025 Data As Of May 2025",
    ]
    cases |= dict.fromkeys(
        [*invalid_banners, "Data As Of Ma 2025", "Data As Of May 0000", None]
    )
    assert apply_column_function(spark, dates.report_date_from_banner, cases) == cases


def test_validate_snapshot_date(spark):
    cases = {
        " 2025-03-15 ": (date(2025, 3, 15), None),
        "2024-02-29": (date(2024, 2, 29), None),
    }
    cases |= dict.fromkeys(["", NBSP, None], (TODAY, None))
    cases |= dict.fromkeys(
        ["2025-3-5", "today", "2025-03-15T00:00:00Z"], (None, "bad_format")
    )
    cases |= dict.fromkeys(
        ["2025-13-01", "2025-02-30", "0000-01-01"], (None, "bad_date")
    )
    assert (
        apply_column_function(
            spark, lambda col: dates.validate_snapshot_date(col, lit(TODAY)), cases
        )
        == cases
    )


def test_calendar_attributes(spark):
    attributes = (
        spark.range(1)
        .withColumns(dates.build_calendar_attributes(lit(date(2024, 9, 30))))
        .drop("id")
    )
    assert attributes.first().asDict() == {
        "month": 9,
        "month_name": "September",
        "quarter": 3,
        "year": 2024,
    }


@pytest.mark.parametrize(
    "version, expected",
    [
        (1, ("Acme", "Port / Old", "East", "k4B", None)),
        (2, ("ACME", "Port / Old", "East", "k4B", None)),
        (3, ("ACME", "PORT", "East", "k4B", None)),
        (4, ("ACME", "PORT", "EAST", "k4B", None)),
    ],
)
def test_normalization_rule_versions(spark, version, expected):
    columns = ["factory_name", "city", "region", "postal_code", "brand"]
    df = spark.createDataFrame(
        [(" Acme ", "Port / Old ", " East", "k4B ", "  ")], columns
    )
    assert (
        df.withColumns(RULE_VERSIONS[version].spell_all(*columns)).first() == expected
    )
