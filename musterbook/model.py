"""The data model: one staging table, four dimensions and a snapshot fact table of headcounts."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
MOMENT = TimestampNTZType()
PERCENT_TYPE = DecimalType(5, 2)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension, defined by its natural key and descriptive attributes."""

    name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        return f"{self.name}_id"


TIME = Dimension("time", ("date",), ("month", "month_name", "quarter", "year"))
LOCATION = Dimension(
    "location", ("address", "city", "state", "postal_code", "country", "region")
)
FACTORY = Dimension(
    "factory", ("factory_name",), ("factory_type", "supplier_group", "brand", "event")
)
PRODUCT = Dimension("product", ("product_type",))
DIMENSIONS = (TIME, LOCATION, FACTORY, PRODUCT)
TEXT_DIMENSIONS = (LOCATION, FACTORY, PRODUCT)

STAGING_TABLE = "staging_rows"
FACT_TABLE = "fact_labor_metrics"
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE)
WAREHOUSE_TABLES = (STAGING_TABLE, *STAR_TABLES)

# A fact is identified by four surrogate keys in the star schema, and by its date and eight natural keys elsewhere.
FACT_GRAIN = tuple(dimension.id for dimension in DIMENSIONS)
NATURAL_KEYS = (*FACTORY.key, *PRODUCT.key, *LOCATION.key)
MEASURES = (
    "total_workers",
    "line_workers",
    "female_workers_count",
    "migrant_workers_count",
)

# Reports are applied in this order. ``origin`` is the ingestion route, plus the path for a file that has no id.
ARRIVAL_COLUMNS = ("received_at", "origin", "upload_id")
# Lineage: the arrival columns of the report that set a fact's measures. Null for facts from other sources.
SOURCE_COLUMNS = ("source_time", "source_origin", "source_id")

TEXT_FIELDS = (
    "factory_name",
    "factory_type",
    "product_type",
    "brand",
    "event",
    "supplier_group",
    "address",
    "city",
    "state",
    "postal_code",
    "country_region",
    "region",
)
COUNT_FIELDS = ("total_workers", "line_workers")
PERCENT_FIELDS = ("pct_female", "pct_migrant")
STAGING_FIELDS = (*TEXT_FIELDS, *COUNT_FIELDS, *PERCENT_FIELDS)

# The staging column country_region maps to country in the star schema.
STAGING_LOCATION_KEY = (
    "address",
    "city",
    "state",
    "postal_code",
    "country_region",
    "region",
)
STAGING_KEYS = (*FACTORY.key, *PRODUCT.key, *STAGING_LOCATION_KEY)

# Maximum string lengths in the star schema, in code points. Factory columns have no limit.
MAX_LENGTH = {
    "address": 255,
    "city": 100,
    "state": 100,
    "postal_code": 50,
    "country": 100,
    "region": 50,
    "product_type": 100,
    "month_name": 20,
}

CELLS_TYPE = ArrayType(build_schema(header=TEXT, value=TEXT))

SCHEMAS = {
    "workbook_files": build_schema(
        file_id=ID,
        received_at=MOMENT,
        filename=TEXT,
        time_date=TEXT,
        content=BinaryType(),
    ),
    "upload_payloads": build_schema(payload_id=ID, received_at=MOMENT, body=TEXT),
    "report_uploads": build_schema(
        upload_id=ID, received_at=MOMENT, filename=TEXT, time_date=TEXT, banner=TEXT
    ),
    "report_rows": build_schema(upload_id=ID, row_no=ID, cells=CELLS_TYPE),
    "header_aliases": build_schema(alias_id=ID, field_name=TEXT, header=TEXT),
    STAGING_TABLE: build_schema(
        staging_id=ID,
        **dict.fromkeys(TEXT_FIELDS, TEXT),
        **dict.fromkeys(COUNT_FIELDS, INT),
        **dict.fromkeys(PERCENT_FIELDS, PERCENT_TYPE),
    ),
    TIME.table: build_schema(
        time_id=ID, date=DATE, month=INT, month_name=TEXT, quarter=INT, year=INT
    ),
    LOCATION.table: build_schema(location_id=ID, **dict.fromkeys(LOCATION.key, TEXT)),
    FACTORY.table: build_schema(
        factory_id=ID,
        factory_name=TEXT,
        **dict.fromkeys(FACTORY.attributes, TEXT),
        created_at=MOMENT,
    ),
    PRODUCT.table: build_schema(product_id=ID, product_type=TEXT),
    FACT_TABLE: build_schema(
        fact_id=ID, **dict.fromkeys(FACT_GRAIN, ID), **dict.fromkeys(MEASURES, INT)
    ),
}

# Manually entered locations and headcounts, stored alongside the star schema and mapped to the tables they mirror.
MANUAL_TABLES = {"manual_locations": LOCATION.table, "manual_facts": FACT_TABLE}

# The fact schema with 64-bit columns, for jobs that must preserve values that overflow 32 bits.
WIDE_FACT_SCHEMA = build_schema(**dict.fromkeys(SCHEMAS[FACT_TABLE].names, ID))
