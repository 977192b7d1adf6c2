"""File paths and schemas of the six source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Field:
    """A CSV field definition. Text fields declare a maximum length in code points."""

    name: str
    data_type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Feed:
    """A source system's CSV file and its target table."""

    table: str
    path: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


Layer = Mapping[Feed, DataFrame]
"""DataFrames keyed by feed for one medallion layer, such as bronze or silver."""


def _integer_field(name: str) -> Field:
    return Field(name, LongType())


def _date_field(name: str) -> Field:
    return Field(name, DateType())


def _text_field(name: str, max_length: int) -> Field:
    return Field(name, StringType(), max_length)


# File names and schemas match the CRM and ERP exports.
CUSTOMERS = Feed(
    "crm_cust_info",
    "CRM/cust_info.csv",
    (
        _integer_field("cst_id"),
        _text_field("cst_key", 25),
        _text_field("cst_firstname", 30),
        _text_field("cst_lastname", 30),
        _text_field("cst_marital_status", 30),
        _text_field("cst_gndr", 30),
        _date_field("cst_create_date"),
    ),
)
PRODUCTS = Feed(
    "crm_prd_info",
    "CRM/prd_info.csv",
    (
        _integer_field("prd_id"),
        _text_field("prd_key", 50),
        _text_field("prd_nm", 50),
        _integer_field("prd_cost"),
        _text_field("prd_line", 50),
        _date_field("prd_start_dt"),
        _date_field("prd_end_dt"),
    ),
)
SALES = Feed(
    "crm_sales_details",
    "CRM/sales_details.csv",
    (
        _text_field("sls_ord_num", 25),
        _text_field("sls_prd_key", 25),
        _integer_field("sls_cust_id"),
        _integer_field("sls_order_dt"),
        _integer_field("sls_ship_dt"),
        _integer_field("sls_due_dt"),
        _integer_field("sls_sales"),
        _integer_field("sls_quantity"),
        _integer_field("sls_price"),
    ),
)
CATEGORIES = Feed(
    "erp_cat_g1v2",
    "ERP/PX_CAT_G1V2.csv",
    (
        _text_field("id", 50),
        _text_field("cat", 50),
        _text_field("subcat", 50),
        _text_field("maintenance", 50),
    ),
)
DEMOGRAPHICS = Feed(
    "erp_cust_az12",
    "ERP/CUST_AZ12.csv",
    (_text_field("cid", 50), _date_field("bdate"), _text_field("gen", 20)),
)
LOCATIONS = Feed(
    "erp_loc_a101",
    "ERP/LOC_A101.csv",
    (_text_field("cid", 50), _text_field("cntry", 20)),
)

# Listed in daily load order.
FEEDS = (CUSTOMERS, PRODUCTS, SALES, CATEGORIES, DEMOGRAPHICS, LOCATIONS)

SOURCE_SYSTEMS = ("CRM", "ERP")
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
