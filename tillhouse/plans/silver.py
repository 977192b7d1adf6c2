"""The cleaning rules that transform each bronze table into its silver table."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, trim, when, zeroifnull

from tillhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    Feed,
    Layer,
)
from tillhouse.functions import codes
from tillhouse.functions.dates import int_to_date, is_impossible_date, null_if_after
from tillhouse.functions.measures import repaired_amount, repaired_price
from tillhouse.operators.history import first_per_key, with_end_dates
from tillhouse.operators.ordering import nulls_last
from tillhouse.plans.gold import DIMENSIONS, Dimension
from tillhouse.plans.warehouse import SILVER, Warehouse, silver_schema
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import VersionedTable, commit_atomically

# Mappings from source system codes to labels, by column.
CODE_LABELS = {
    "cst_marital_status": {"S": "Single", "M": "Married"},
    "cst_gndr": {"F": "Female", "M": "Male"},
    "prd_line": {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"},
    "gen": {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"},
}
# Country abbreviations in the ERP, and the prefix it adds to some customer numbers.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
ERP_ID_PREFIX = "NAS"

# Sort order for customer records, latest first. A null date ranks as the latest. The raw values break
# ties, so the result is deterministic regardless of input order.
LATEST_RECORD_ORDER = (
    "-unix_date(cst_create_date)",
    *nulls_last(
        "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"
    ),
)
# Tiebreakers for product versions with the same start date.
VERSION_TIEBREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line")
# Feeds with only row-level transformations, so cleaning them needs no shuffle.
ROW_LEVEL_FEEDS = (SALES, CATEGORIES, DEMOGRAPHICS, LOCATIONS)


class InvalidDatesError(ValueError):
    """Raised when a strict refresh finds order lines with invalid dates, such as 30 February."""

    def __init__(self, lines: int, lowest_value: int) -> None:
        super().__init__(
            f"{lines} order lines have an impossible date, such as {lowest_value}"
        )
        self.lines = lines
        self.lowest_value = lowest_value


def map_code_to_label(column: str) -> Column:
    """Map a column's source codes to standardised labels."""
    if column == "cntry":
        return codes.standardise(col(column), COUNTRY_ALIASES)
    return codes.decode(col(column), CODE_LABELS[column])


def get_latest_records(records: DataFrame, *keys: str) -> DataFrame:
    """Return the latest raw customer record for each value of ``keys``, including null."""
    return first_per_key(
        records, keys, [expr(sort_expr) for sort_expr in LATEST_RECORD_ORDER]
    )


def deduplicate_customers(records: DataFrame) -> DataFrame:
    """Keep the latest raw record for each customer id. Records with a null id are dropped."""
    return get_latest_records(records.filter("cst_id IS NOT NULL"), "cst_id")


def standardise_customers(records: DataFrame) -> DataFrame:
    """Trim names and map codes to labels, row by row."""
    trimmed_names = {
        column: trim(column) for column in ("cst_firstname", "cst_lastname")
    }
    labels = {
        column: map_code_to_label(column)
        for column in ("cst_marital_status", "cst_gndr")
    }
    return records.withColumns(trimmed_names | labels)


def clean_customers(records: DataFrame) -> DataFrame:
    """Return one standardised row per customer id, from its latest record."""
    return standardise_customers(deduplicate_customers(records))


def derive_version_end_dates(versions: DataFrame) -> DataFrame:
    """Replace the source's unreliable end dates with ones derived from the next version's start date."""
    return with_end_dates(
        versions, "prd_key", "prd_start_dt", VERSION_TIEBREAKERS, "prd_end_dt"
    )


def standardise_products(versions: DataFrame) -> DataFrame:
    """Split the composite key, default null costs to 0 and map product line codes to labels, row by row."""
    return versions.withColumns(
        {
            "cat_id": codes.category_id(col("prd_key")),
            "prd_key": codes.product_number(col("prd_key")),
            "prd_cost": zeroifnull("prd_cost"),
            "prd_line": map_code_to_label("prd_line"),
        }
    )


def clean_products(versions: DataFrame) -> DataFrame:
    """Derive end dates per raw composite key, then standardise every product version."""
    return standardise_products(derive_version_end_dates(versions)).select(
        *silver_schema(PRODUCTS).names
    )


def sales_measures() -> tuple[Column, Column, Column]:
    """Return the amount, quantity and price columns of an order line."""
    return col("sls_sales"), col("sls_quantity"), col("sls_price")


def clean_sales(lines: DataFrame) -> DataFrame:
    """Parse the dates and repair the amount and price of every order line. Both repairs use the raw values."""
    parsed_dates = {column: int_to_date(column) for column in SALES_DATES}
    repaired_measures = {
        "sls_sales": repaired_amount(*sales_measures()),
        "sls_price": repaired_price(*sales_measures()),
    }
    return lines.withColumns(parsed_dates | repaired_measures)


def clean_demographics(rows: DataFrame, as_of: date | None = None) -> DataFrame:
    """Strip the id prefix, standardise gender, and null out birthdates after ``as_of`` (default: today)."""
    return rows.withColumns(
        {
            "cid": codes.strip_prefix(col("cid"), ERP_ID_PREFIX),
            "bdate": null_if_after(col("bdate"), as_of),
            "gen": map_code_to_label("gen"),
        }
    )


def clean_locations(rows: DataFrame) -> DataFrame:
    """Remove hyphens from ids to match CRM customer numbers, and standardise countries."""
    return rows.withColumns(
        {
            "cid": codes.remove_separator(col("cid"), "-"),
            "cntry": map_code_to_label("cntry"),
        }
    )


def clean_feed(feed: Feed, rows: DataFrame, as_of: date | None = None) -> DataFrame:
    """Apply a feed's cleaning rules and return its silver rows."""
    transforms = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: clean_sales,
        CATEGORIES: lambda df: df,
        DEMOGRAPHICS: partial(clean_demographics, as_of=as_of),
        LOCATIONS: clean_locations,
    }
    return transforms[feed](rows)


def clean_feeds(bronze: Layer, as_of: date | None = None) -> Layer:
    """Return the silver rows of each of the given feeds."""
    return {feed: clean_feed(feed, df, as_of) for feed, df in bronze.items()}


def has_invalid_date() -> Column:
    """Return a predicate that is true if a raw order line has any invalid calendar date. Never null."""
    return reduce(or_, map(is_impossible_date, SALES_DATES))


def require_valid_dates(lines: DataFrame) -> None:
    """Raise :class:`InvalidDatesError` if a raw order line has an invalid calendar date. Reads only date columns."""
    row_min = least(
        *(when(is_impossible_date(column), col(column)) for column in SALES_DATES)
    )
    invalid_count, lowest_value = (
        lines.select(row_min.alias("value")).agg(count("value"), F.min("value")).first()
    )
    if invalid_count:
        raise InvalidDatesError(invalid_count, lowest_value)


def refresh_silver(
    warehouse: Warehouse,
    bronze: Layer,
    as_of: date | None = None,
    *,
    strict: bool = False,
) -> None:
    """Overwrite the silver tables of the given feeds, and the keyed tables of dependent published dimensions.

    All tables are committed atomically, so an error or a crash leaves silver unchanged.
    With ``strict``, an invalid calendar date in sales raises an error instead of becoming null.
    """
    if strict and SALES in bronze:
        require_valid_dates(bronze[SALES])

    def stage_feed(feed: Feed) -> tuple[VersionedTable, Folder]:
        return warehouse.silver(feed), warehouse.silver(feed).stage(
            clean_feed(feed, bronze[feed], as_of)
        )

    def stage_tables(dimension: Dimension | None) -> dict[VersionedTable, Folder]:
        """Stage one dimension's tables or, given ``None``, the order lines, which no dimension depends on."""
        feeds = [
            feed
            for feed in (dimension.feeds if dimension else [SALES])
            if feed in bronze
        ]
        staged = dict(map_concurrently(warehouse.spark, stage_feed, feeds))
        if staged and dimension and warehouse.has_table(SILVER, dimension.keyed_name):
            staged[dimension.keyed_table(warehouse)] = dimension.stage(
                warehouse, staged
            )
        return staged

    if bronze:
        commit_atomically(
            reduce(
                or_,
                map_concurrently(warehouse.spark, stage_tables, [*DIMENSIONS, None]),
            )
        )
