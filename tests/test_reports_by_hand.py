"""Test each report on a small star schema against manually calculated results."""

from datetime import date

import pytest

from musterbook.model import FACTORY, FACT_TABLE, LOCATION, PRODUCT, TIME
from musterbook.queries.catalog import QUERIES
from tests.support import NOON, SITE, assert_same_rows, write_dataset

JAN, FEB, MAR, APR, MAY, JUN, JUL = (date(2025, month, 1) for month in range(1, 8))

# Acme starts at 100 workers and adds 10 per month, with a 50% female share. February uses a variant spelling.
# Beta reports only twice: 300 workers in January and 70 in April.
STAR_SCHEMA_ROWS = {
    TIME.table: [
        (month, date(2025, month, 1), month, "", (month + 2) // 3, 2025)
        for month in range(1, 7)
    ],
    LOCATION.table: [(1, *SITE.values())],
    PRODUCT.table: [(1, "socks, hats")],
    FACTORY.table: [
        (1, "ACME", None, "North", "X", None, NOON),
        (2, "acme ", None, "NORTH", "X", None, NOON),
        (3, "BETA", None, "South", "x, y", None, NOON),
    ],
    FACT_TABLE: [
        *(
            (
                month,
                month,
                1,
                1 + (month == 2),
                1,
                90 + 10 * month,
                None,
                45 + 5 * month,
                0,
            )
            for month in range(1, 7)
        ),
        (7, 1, 1, 3, 1, 300, 200, 50, 40),
        (8, 4, 1, 3, 1, 70, None, None, None),
    ],
}

# Maps each query name to a filter on its result and the expected rows after filtering.
CASES = {
    "workforce_by_geography": (
        "date = '2025-01-01' AND level = 'region'",
        [(JAN, "region", "EAST", None, 2, 400, 200, 100, 40, 0.25, 0.1)],
    ),
    "workforce_by_product_brand": (
        "date = '2025-01-01' AND product = 'hats'",
        [(JAN, "hats", "X", 2, 400, 200), (JAN, "hats", "Y", 1, 300, 200)],
    ),
    "quarterly_headcount": (
        "true",
        [
            ("ARDEN", 2025, 1, 3, 210.0, 400, MAR, 120),
            ("ARDEN", 2025, 2, 3, 490 / 3, 200, JUN, 150),
        ],
    ),
    "top_factories_by_country": (
        "date = '2025-01-01'",
        [(JAN, "ARDEN", 1, "BETA", 300, 0.75), (JAN, "ARDEN", 2, "ACME", 100, 0.25)],
    ),
    "supplier_concentration": (
        "date = '2025-01-01'",
        [(JAN, "ARDEN", 400, 2, "SOUTH", 0.75, 0.625)],
    ),
    "factory_headcount_change": (
        "date = '2025-04-01'",
        [("ACME", APR, 130, 10, None), ("BETA", APR, 70, None, None)],
    ),
    "forecast_factory_headcount": ("true", [("ACME", 6, JUL, 160.0)]),
    "factory_roster_churn": (
        "month(month_start) IN (1, 2, 4)",
        [(JAN, 2, 2, 0, 0, 0), (FEB, 1, 0, 1, 0, 1), (APR, 2, 0, 1, 1, 0)],
    ),
    "factory_reporting_spells": (
        "true",
        [
            ("ACME", JAN, JUN, 6, True),
            ("BETA", JAN, JAN, 1, False),
            ("BETA", APR, APR, 1, False),
        ],
    ),
    "monthly_headcount_panel": (
        "month(month_start) IN (2, 5)",
        [
            (1, 1, 1, FEB, FEB, 0, 110, 0, 55, 0),
            (1, 1, 1, MAY, MAY, 0, 140, 0, 70, 0),
            (1, 3, 1, FEB, JAN, 1, 300, 200, 50, 40),
        ],
    ),
}


@pytest.fixture(scope="module")
def star_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("star"), STAR_SCHEMA_ROWS)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(spark, star_dir, name):
    predicate, expected = CASES[name]
    assert_same_rows(QUERIES[name](spark, star_dir).filter(predicate), expected)
