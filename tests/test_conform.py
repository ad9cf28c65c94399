from musterbook.operators import aliases
from musterbook.operators.conform import conform_rows
from musterbook.operators.reports import find_limit_violations
from tests.support import as_cells, to_multiset, frame, make_report_row

# Each case is (cells in column order, expected factory_name, expected total_workers).
COLUMN_PRECEDENCE_CASES = {
    "alias order beats column order": (
        [("Factory", "B"), ("Factory Name", "A")],
        "A",
        None,
    ),
    "a blank falls through": ([("Factory Name", " \t"), ("Factory", "B")], "B", None),
    "exact beats normalized": ([("FACTORY NAME", "A"), ("Factory", "B")], "B", None),
    "the rightmost normalized header counts even if blank": (
        [("FACTORY NAME", "A"), ("factory-name", "")],
        None,
        None,
    ),
    "the rightmost exact header counts": (
        [("Factory", "A"), ("Factory", "B")],
        "B",
        None,
    ),
    "the cell is chosen before it is parsed": (
        [("Total Workers", "n/a"), ("Workers Total", "9")],
        None,
        None,
    ),
    "null headers and cells match nothing": (
        [(None, "A"), None, ("TOTAL\nWORKERS", "9")],
        None,
        9,
    ),
    "no cells": ([], None, None),
}


def make_report_rows_df(spark, *cell_lists):
    return frame(
        spark,
        "report_rows",
        [(1, row_no, cells) for row_no, cells in enumerate(cell_lists)],
    )


def test_column_precedence(spark):
    conformed = conform_rows(
        make_report_rows_df(
            spark, *(case[0] for case in COLUMN_PRECEDENCE_CASES.values())
        )
    )
    actual = (
        conformed.orderBy("row_no").select("factory_name", "total_workers").collect()
    )
    assert dict(zip(COLUMN_PRECEDENCE_CASES, actual)) == {
        name: case[1:] for name, case in COLUMN_PRECEDENCE_CASES.items()
    }


def test_aliases_allow_special_characters_and_unmapped_fields_are_null(spark):
    header = "it's \\ `${odd}` 山"
    row = conform_rows(
        make_report_rows_df(spark, [(header, "Acme"), ("City", "x")]),
        {"factory_name": [header]},
    ).first()
    assert (row.factory_name, row.city) == ("Acme", None)


def test_trace_is_empty_without_aliases(spark):
    assert (
        aliases.trace_aliases(make_report_rows_df(spark, [("City", "x")]), {}).collect()
        == []
    )


def test_conforms_wide_table(spark):
    headers = ["n", "FACTORY", "Buyer, Inc. Brand(s)", "Zip", "Female"]
    wide_df = spark.createDataFrame([(7, " Acme", "x", 1200, "45%")], headers)
    row = conform_rows(aliases.columns_to_cells(wide_df, keep=["n"])).first()
    assert (row.n, row.factory_name, row.brand, row.postal_code, row.pct_female) == (
        7,
        "Acme",
        "X",
        "1200",
        45,
    )


def test_thousands_of_aliases_are_tried_in_order(spark):
    alias_rows = [
        (id_, ("city", "state", "brand")[id_ % 3], f"Name's {id_}")
        for id_ in range(6000)
    ]
    cells = [
        ("Name's 5997", "late"),
        ("Name's 3000", " "),
        ("Name's 4500", "first"),
        ("NAMES-3", "normalized"),
    ]
    cells += [("names 5998", "far"), ("NAMES 1000", "near")]
    row = conform_rows(
        make_report_rows_df(spark, cells),
        aliases.load_aliases(frame(spark, "header_aliases", alias_rows)),
    ).first()
    assert (row.city, row.state, row.brand) == ("FIRST", "near", None)


def test_finds_column_limit_violations(spark):
    rows = [
        make_report_row("A", 2**31 - 1),
        make_report_row("a", 1, pct_migrant="1000"),
        make_report_row("B", 2**31, city="c" * 101),
        make_report_row("C", city="c" * 101, state=None),
        make_report_row(
            "D" * 500, -5, city="c" * 100 + "/more", product_type="𠮟" * 100
        ),
    ]
    assert to_multiset(
        find_limit_violations(
            make_report_rows_df(spark, *map(as_cells, rows)), aliases.DEFAULT_ALIASES
        )
    ) == to_multiset(
        [
            (1, 0, "total_workers", "sum_overflow"),
            (1, 1, "pct_migrant", "out_of_range"),
            (1, 2, "total_workers", "out_of_range"),
            (1, 2, "city", "too_long"),
        ]
    )
