"""Test the data quality checks for misparsed values against hand-computed results."""

from musterbook.model import LOCATION
from musterbook.operators.aliases import DEFAULT_ALIASES
from musterbook.quality.misreadings import (
    find_fractional_percentages,
    find_lost_leading_zeros,
    find_conflicting_columns,
)
from tests.support import to_multiset, frame, make_report_row, reports


def test_detects_fractional_percentages_in_dirty_data_and_rescales_before_rounding(
    spark,
):
    rows_by_upload = {
        1: [
            make_report_row(total=10, pct_female=value)
            for value in ["0.5"] * 214 + ["50", "50%"]
        ],
        2: [make_report_row(total=10_000, pct_female="0.456")],
        3: [make_report_row(total=1000, pct_migrant=value) for value in ("0", "1")],
        4: [
            make_report_row(total=1000, pct_migrant=value)
            for value in ("0.5", "0.5%", "12", "1e-999999999")
        ],
    }
    assert to_multiset(
        find_fractional_percentages(
            reports(spark, rows_by_upload).rows, DEFAULT_ALIASES
        )
    ) == to_multiset(
        [
            (1, "pct_female", 216, 214 / 216, 21, 1080),
            (2, "pct_female", 1, 1.0, 46, 4560),
        ]
    )


def test_detects_lost_leading_zeros_when_full_postal_code_is_only_in_dimension(spark):
    rows = reports(
        spark, {1: [make_report_row(postal_code=code) for code in (1234, 1234, 234)]}
    ).rows
    locations = frame(
        spark,
        LOCATION.table,
        [(1, "1 Mill Road ", "Porton/East", "north", "01234", "Arden", "EAST")],
    )
    assert to_multiset(
        find_lost_leading_zeros(rows, locations, DEFAULT_ALIASES)
    ) == to_multiset([("1 mill road", "PORTON", "ARDEN", "1234", "01234", 2, 0)])


def test_detects_duplicate_column_conflicts_using_parsed_values(spark):
    pairs = [("1,234", "1234"), ("5", "6"), ("7", "n/a"), ("8", " ")]
    duplicate_column_rows = [
        {"Total": left, "Total_1": right, "City_1": "x"} for left, right in pairs
    ]
    rows_by_upload = {1: duplicate_column_rows, 2: [{"Total_1": "1", "City": "x"}]}
    header_aliases = frame(
        spark, "header_aliases", [(1, "total_workers", "Total"), (2, "city", "City")]
    )
    assert to_multiset(
        find_conflicting_columns(reports(spark, rows_by_upload).rows, header_aliases)
    ) == to_multiset([(1, "total_workers", 2, 3, 2)])
