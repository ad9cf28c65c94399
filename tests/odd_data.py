"""Generate a small edge-case dataset: nulls, blanks, conflicting headers, duplicate keys and orphaned rows.

All data, including the corrupt files and malformed JSON bodies, is synthetic test data.
"""

import base64
import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from musterbook.model import INT_MAX, STAGING_LOCATION_KEY
from musterbook.operators.aliases import DEFAULT_ALIASES
from tests.spreadsheets import make_workbook
from tests.support import NOON, make_report_row

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

FACTORIES = [
    "ACME",
    "ACMÉ",
    "ACME 2",
    "ACM",
    "BETA KNIT",
    "BETA-KNIT",
    "ЗАВОД",
    "山𠮟 MILL",
    "山 MILL",
    "A",
    "NEW ONE",
]
PRODUCTS = [
    "apparel",
    "footwear",
    "apparel, socks",
    "socks,",
    "apparel,apparel",
    "piqué",
]
SITES = [
    ("1 mill road", "PORTON", "north", "01234", "ARDEN", "EAST"),
    ("1 mill road", "PORTON", "north", "01234-1", "ARDEN", "EAST"),
    ("2 dock lane", "ÉBURN", "south", "K4b 2zp", "BORIA", "EAST"),
    ("3 hill street", "", "west", "9", "CÔTIA", "WEST"),
    ("1 mill road", "PORTON", "north", "1234", "ARDEN", "EAST"),
]
ATTRIBUTES = {
    "factory_type": ["Goods", "GOODS ", "Parts", "", None],
    "supplier_group": ["One", " one", "Two", "Élan", " ", None],
    "brand": ["X", "x, Y", "Y,,y ", ",", None],
    "event": ["Cup", "cup", None, None],
}
COUNTS = [
    "1,005",
    "5",
    "12.9",
    "501-1000",
    "n/a",
    "-3",
    "+7",
    f"{NBSP}40",
    "１２",
    "0",
    ", 8",
    "",
    None,
]
PERCENTS = [
    "50",
    "45%",
    "0.45",
    "45,5",
    ".5",
    "1e2",
    "1.005",
    "-2.345",
    "<5%",
    "% 7",
    "999.994",
    " ",
    None,
]
EXTREME_VALUES = [
    {"total_workers": "2147483648", "pct_female": "999.995"},
    {"total_workers": "2147483647", "pct_female": "200", "pct_migrant": "1e3"},
    {"city": "c" * 101, "region": "r" * 51},
    {"city": "c" * 101, "state": None},
    {"product_type": "𠮟" * 101},
    {"product_type": "𠮟" * 100, "factory_name": "F" * 400},
]
BANNERS = [
    "Site list - Data As Of December 2025",
    "Site list - Data As Of December 2025",
    f"metaDATA  as\nof{NBSP}novem 20251",
    "Data As Of Foo 2025 Data As Of May 2025",
    "Data As Of March 2026",
    "Data As Of May 0000",
    "Site list",
    None,
]
REQUESTED_DATES = [
    None,
    None,
    "",
    f" {NBSP}",
    f"{BOM}2025-12-01\t",
    "2024-02-29",
    "2025-02-30",
    "2025-3-5",
    "0000-01-01",
]


def url_safe_unpadded(content: bytes) -> bytes:
    return base64.urlsafe_b64encode(content).rstrip(b"=")


class EdgeCaseGenerator:
    """Generate random rows from small value pools so that key collisions are frequent."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def ids(self, count: int) -> list[int]:
        return self.random.sample([*range(-2, 3 * count), 2**40], count)

    def respell(self, text: str) -> str:
        return self.pick(
            [text] * 8
            + [text.title(), text.lower(), text.upper(), f" {text} ", f"{text} "]
        )

    def damage(self, text: str) -> str | None:
        if self.chance(0.04):
            return self.pick([None, "", "  ", f"\t{text}", f"{text}{WIDE_SPACE}", NBSP])
        return self.respell(text)

    def site(self) -> list[str]:
        address, city, *rest = self.pick(SITES)
        return [
            address,
            f"{city} / Old Town" if not city or self.chance(0.15) else city,
            *rest,
        ]

    def attributes(self) -> dict:
        return {name: self.pick(values) for name, values in ATTRIBUTES.items()}

    def text_fields(self) -> dict:
        keys = {
            "factory_name": self.pick(FACTORIES),
            "product_type": self.pick(PRODUCTS[:2] * 3 + PRODUCTS),
        }
        keys |= dict(zip(STAGING_LOCATION_KEY, self.site()))
        return {
            name: self.damage(value) for name, value in keys.items()
        } | self.attributes()

    def staging(self) -> list[dict]:
        counts = [None, 0, -5, 5, 1005, 77]
        percents = [None, *map(Decimal, ["50", "0.45", "-10", "916", "12.5"])]
        rows = [
            self.text_fields()
            | {"total_workers": self.pick(counts), "line_workers": self.pick(counts)}
            | {"pct_female": self.pick(percents), "pct_migrant": self.pick(percents)}
            for _ in range(250)
        ]
        rows += [
            *rows[:10],
            *rows[:3],
            {},
            {},
            rows[0] | {"address": "a" * 256, "region": None},
        ]
        return [
            row | {"staging_id": id_} for id_, row in zip(self.ids(len(rows)), rows)
        ]

    def star(self) -> dict[str, list]:
        days = [
            date(2024, 11, 1),
            date(2024, 12, 1),
            date(2025, 5, 9),
            date(2025, 12, 1),
        ]
        days += [date(2025, month, 1) for month in (1, 2, 3, 5, 6, 10, 11, 12)]
        factory_names = [self.respell(self.pick(FACTORIES[:-1])) for _ in range(22)] + [
            "",
            " ",
            "ALONE",
        ]
        product_types = [self.respell(self.pick(PRODUCTS[:-1])) for _ in range(8)] + [
            "apparel",
            "Apparel",
            None,
            None,
            "",
            " ",
        ]
        dimension_rows = {
            "dim_time": [
                (day, day.month, f"{day:%B}", (day.month + 2) // 3, day.year)
                for day in days
            ],
            "dim_location": [tuple(map(self.respell, self.site())) for _ in range(12)]
            + [*SITES[:3], ("a" * 256,) * 6],
            "dim_factory": [
                (name, *self.attributes().values(), NOON) for name in factory_names
            ],
            "dim_product": [(name,) for name in product_types],
        }
        dimensions = {
            name: [(id_, *row) for id_, row in zip(self.ids(len(rows)), rows)]
            for name, rows in dimension_rows.items()
        }
        key_pools = [
            [row[0] for row in rows] + [None, 2**41] for rows in dimensions.values()
        ]
        key_pools[2].remove(dimensions["dim_factory"][-1][0])
        facts = []
        for _ in range(260):
            foreign_keys = [self.pick(ids) for ids in key_pools]
            for _ in range(self.pick([1, 2, 4, 12])):
                key_index = self.pick([0, 0, 0, 1, 2, 3])
                foreign_keys[key_index] = self.pick(key_pools[key_index])
                facts.append(
                    (
                        *foreign_keys,
                        *(
                            self.pick([None, 0, -4, 20, 90, 100, 100, 110, 500])
                            for _ in range(4)
                        ),
                    )
                )
        facts += [(*fact[:4], INT_MAX, INT_MAX, None, 1) for fact in facts[:12] * 2]
        return dimensions | {
            "fact_labor_metrics": [
                (id_, *fact) for id_, fact in zip(self.ids(len(facts)), facts)
            ]
        }

    def layout(self) -> list[tuple[str | None, str | None]]:
        """Generate the columns of one report as (header, field) pairs."""
        columns = [
            (self.pick(headers), field)
            for field, headers in DEFAULT_ALIASES.items()
            if self.chance(0.985)
        ]
        columns += [
            (self.pick(DEFAULT_ALIASES[field]), field)
            for _, field in self.random.sample(columns, 3)
        ]
        columns = [
            (self.pick([name, name, name.upper(), f"{name}\n*"]), field)
            for name, field in columns
        ]
        columns += self.random.sample(
            [("Notes", "brand"), (None, "city"), ("Región", "region"), ("%", None)], 2
        )
        return self.random.sample(columns, len(columns))

    def line(self) -> dict:
        worker_counts = {
            name: self.pick(COUNTS) for name in ("total_workers", "line_workers")
        }
        return (
            self.text_fields()
            | worker_counts
            | {name: self.pick(PERCENTS) for name in ("pct_female", "pct_migrant")}
        )

    def sheet(self) -> dict:
        columns, rows = self.layout(), []
        for _ in range(self.pick([0, 1, 8, 25, 40])):
            record, conflicting_record = self.line(), self.line()
            rows.append(
                [
                    (conflicting_record if self.chance(0.04) else record).get(field)
                    for _, field in columns
                ]
            )
        headers = [header for header, _ in columns]
        return {
            "banner": self.pick(BANNERS),
            "time_date": self.pick(REQUESTED_DATES),
            "headers": headers,
            "rows": rows,
        }

    def sheet_at_limit(self, boundary_values: dict) -> dict:
        """Build an otherwise valid report with one row containing boundary values."""
        records = [
            make_report_row("Acme", "5"),
            make_report_row("ACME", "7") | boundary_values,
        ]
        rows = [[record.get(field) for field in DEFAULT_ALIASES] for record in records]
        return {
            "banner": BANNERS[0],
            "time_date": None,
            "headers": list(DEFAULT_ALIASES),
            "rows": rows,
        }

    def sheets(self) -> list[dict]:
        sheets = [
            *map(self.sheet_at_limit, EXTREME_VALUES),
            *(self.sheet() for _ in range(24)),
        ]
        sheets += sheets[-6:] + [
            sheet | {"rows": sheet["rows"][::-1]} for sheet in sheets[-6:]
        ]
        timestamps = [
            NOON + timedelta(days=20 * step, minutes=step % 2)
            for step in (-1, 0, 0, 1, 2)
        ]
        ids = self.ids(len(sheets))
        return [
            sheet | {"id": id_, "received_at": self.pick(timestamps)}
            for id_, sheet in zip(ids, sheets)
        ]

    def decoded_reports(self) -> dict[str, list]:
        sheets, rows = self.sheets(), []
        for sheet in sheets:
            row_numbers = sorted(
                self.random.sample(
                    range(3, self.pick([60, 500_000])), len(sheet["rows"])
                )
            )
            rows += [
                (sheet["id"], row_no, list(zip(sheet["headers"], row)))
                for row_no, row in zip(row_numbers, sheet["rows"])
            ]
        rows += [
            (sheets[7]["id"], 2**33, []),
            (sheets[8]["id"], 2**33, [None, ("Factory", "Late")]),
        ]
        uploads = [sheet | {"upload_id": sheet["id"]} for sheet in sheets]
        return {
            "report_rows": [*rows, (9_999, 3, [("Factory", "No upload")])],
            "report_uploads": uploads,
        }

    def content(self, sheet: dict) -> bytes | None:
        workbook = make_workbook(
            [
                [sheet["banner"]],
                sheet["headers"],
                *sheet["rows"][:1],
                [],
                *sheet["rows"][1:],
            ]
        )
        return (
            self.pick([None, b"", workbook[:300], b"a,b\n1,2"])
            if self.chance(0.15)
            else workbook
        )

    def body(self, sheet: dict) -> str | None:
        encode = self.pick([base64.b64encode, base64.encodebytes, url_safe_unpadded])
        content = self.content(sheet)
        data = None if content is None else encode(content).decode()
        body = json.dumps(
            {
                "filename": " é.xlsx",
                "size": "big",
                "data": data,
                "timeDate": sheet["time_date"],
                "x": {},
            }
        )
        return (
            self.pick([None, "", body[:-1], f"[{body}]", f"{body} x", "null", "{}"])
            if self.chance(0.2)
            else body
        )


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    generator = EdgeCaseGenerator(seed)
    aliases = [
        (field, header)
        for field, headers in DEFAULT_ALIASES.items()
        for header in headers
    ]
    aliases.append(("event", "NOTES"))
    return {
        **generator.star(),
        **generator.decoded_reports(),
        "staging_rows": generator.staging(),
        "header_aliases": [
            (id_, *alias) for id_, alias in zip(generator.ids(len(aliases)), aliases)
        ],
        "workbook_files": [
            sheet | {"file_id": sheet["id"], "content": generator.content(sheet)}
            for sheet in generator.sheets()
        ],
        "upload_payloads": [
            (sheet["id"], sheet["received_at"], generator.body(sheet))
            for sheet in generator.sheets()
        ],
    }
