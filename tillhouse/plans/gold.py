"""The gold star schema: a sales fact with customer and product dimensions.

Assigning surrogate keys requires a global sort of the dimension. This runs once per silver refresh, and the
keyed rows are committed atomically with silver. The views read those rows, so they reflect every refresh,
and Spark knows the size of both dimensions when it plans the fact joins.

The queries are Spark SQL, as only a SQL-defined view reflects changes to its underlying tables. Names in
braces are table placeholders, so the same queries also run on DataFrames that were never stored.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
)
from tillhouse.functions.dates import month_label
from tillhouse.operators.ordering import nulls_last, explode_with_row_numbers
from tillhouse.operators.sizing import choose_join_hint
from tillhouse.plans.gold_columns import COLUMN_COMMENTS, DIMENSION_SCHEMAS
from tillhouse.plans.warehouse import GOLD, SILVER, Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import (
    PartitionedTable,
    VersionedTable,
    commit_atomically,
    sql_string_literal,
)

# Join each CRM customer to all matching ERP rows. The CRM gender takes precedence when known.
#
# ERP rows are pre-aggregated before the joins, so heavily duplicated rows do not overload a single task.
# The second join uses a different expression for the join key: Spark splits a skewed key only
# in a join that has its own shuffle.
DIM_CUSTOMERS_SQL = """
    WITH births AS (SELECT cid, bdate, gen, count(*) AS copies FROM {erp_cust_az12} GROUP BY ALL),
         homes AS (SELECT cid, cntry, count(*) AS copies FROM {erp_loc_a101} GROUP BY ALL)
    SELECT cst_id AS customer_id, cst_key AS customer_number,
           cst_firstname AS first_name, cst_lastname AS last_name,
           cntry AS country, cst_marital_status AS marital_status,
           coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender,
           bdate AS birthdate, cst_create_date AS create_date,
           coalesce(births.copies, 1) * coalesce(homes.copies, 1) AS copies
    FROM {crm_cust_info}
    LEFT JOIN births ON births.cid = cst_key
    LEFT JOIN homes ON homes.cid = coalesce(births.cid, cst_key)"""

# The current product versions with their categories.
DIM_PRODUCTS_SQL = """
    SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
           cat_id AS category_id, cat AS category, subcat AS subcategory, maintenance,
           prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date, count(*) AS copies
    FROM {crm_prd_info} LEFT JOIN {erp_cat_g1v2} ON cat_id = id
    WHERE prd_end_dt IS NULL
    GROUP BY ALL"""

# Left joins keep every order line, and multiple matches fan out. Either dimension may be too large to
# broadcast, so the query has no join hints and leaves skew from best sellers and large accounts to Spark.
FACT_SALES_SQL = """
    SELECT sls_ord_num AS order_number, product_key, customer_key,
           sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
           sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
    FROM {lines}
    LEFT JOIN {products} ON sls_prd_key = product_number
    LEFT JOIN {customers} ON sls_cust_id = customer_id"""


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension built from the silver tables of its ``feeds``.

    ``query`` returns its rows, each with a duplicate count in ``copies``. The surrogate ``key`` numbers every
    copy from 1, sorted by the ``key_order`` columns; rows that tie on all of those are identical.
    With ``prefer_broadcast``, its view is broadcast in joins to the fact as long as it fits in memory.
    """

    name: str
    key: str
    natural_key: str
    feeds: tuple[Feed, ...]
    query: str
    key_order: tuple[str, ...]
    prefer_broadcast: bool = False

    @property
    def keyed_name(self) -> str:
        """The name of the silver-layer table that stores the rows with their surrogate keys."""
        return f"keyed_{self.name}"

    def keyed_table(self, warehouse: Warehouse) -> VersionedTable:
        return warehouse.table(
            VersionedTable, SILVER, self.keyed_name, DIMENSION_SCHEMAS[self.name]
        )

    def keyed_rows(self, silver: Layer) -> DataFrame:
        """Build the dimension rows with surrogate keys assigned."""
        return explode_with_row_numbers(
            self.counted_rows(silver), self.key, nulls_last(*self.key_order)
        )

    def counted_rows(self, silver: Layer) -> DataFrame:
        """Return the rows with their ``copies`` count, avoiding the cost of assigning surrogate keys."""
        return silver[self.feeds[0]].sparkSession.sql(
            self.query, **{feed.table: silver[feed] for feed in self.feeds}
        )

    def stage(
        self, warehouse: Warehouse, staged: Mapping[VersionedTable, Folder]
    ) -> Folder:
        """Stage the keyed rows, using ``staged`` silver data where available and committed data otherwise."""

        def read_table(table: VersionedTable) -> DataFrame:
            return table.read_folder(staged[table]) if table in staged else table.read()

        silver = {feed: read_table(warehouse.silver(feed)) for feed in self.feeds}
        return self.keyed_table(warehouse).stage(self.keyed_rows(silver))


DIM_CUSTOMERS = Dimension(
    name="dim_customers",
    key="customer_key",
    natural_key="customer_id",
    feeds=(CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
    query=DIM_CUSTOMERS_SQL,
    key_order=("customer_id", "country", "gender", "birthdate"),
)
DIM_PRODUCTS = Dimension(
    name="dim_products",
    key="product_key",
    natural_key="product_number",
    feeds=(PRODUCTS, CATEGORIES),
    query=DIM_PRODUCTS_SQL,
    key_order=(
        "start_date",
        "product_number",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ),
    # There are far fewer products than customers, and shuffling by product costs more: it scatters an
    # order's lines across partitions, and they compress well only when co-located.
    prefer_broadcast=True,
)
DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS)
FACT_SALES = "fact_sales"
STORED_FACT = f"{FACT_SALES}_stored"


def build_fact_rows(
    lines_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Replace the natural keys in silver order lines with the surrogate keys of the two dimensions."""
    return lines_df.sparkSession.sql(
        FACT_SALES_SQL, lines=lines_df, customers=customers_df, products=products_df
    )


def _publish(warehouse: Warehouse, view: str, query: str) -> str:
    """Create or replace a view. Replacing briefly drops it, so an unchanged definition is skipped."""
    qualified_name = f"{warehouse.schema(GOLD)}.{view}"
    catalog = warehouse.spark.catalog
    columns = ", ".join(
        f"{name} COMMENT {sql_string_literal(text)}"
        for name, text in COLUMN_COMMENTS[view].items()
    )
    fingerprint = f"Definition {sha256((columns + query).encode()).hexdigest()[:12]}"
    if (
        not catalog.tableExists(qualified_name)
        or catalog.getTable(qualified_name).description != fingerprint
    ):
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} ({columns}) COMMENT '{fingerprint}' AS {query}"
        )
    return qualified_name


def publish_dimension(warehouse: Warehouse, dimension: Dimension) -> str:
    """Create or replace a dimension's view, and return its qualified name. Later silver refreshes keep it current."""
    table = dimension.keyed_table(warehouse)
    if not table.version().number and any(
        warehouse.silver(feed).version().number for feed in dimension.feeds
    ):
        table.commit(dimension.stage(warehouse, {}))
    return _publish(warehouse, dimension.name, f"SELECT * FROM {table.name}")


def _dimension_join_sql(
    warehouse: Warehouse, dimension: Dimension, required_columns: Collection[str]
) -> str:
    """Return SQL for joining a dimension's view, hinted by the size of its key and ``required_columns``."""
    view = f"{warehouse.schema(GOLD)}.{dimension.name}"
    table = dimension.keyed_table(warehouse)
    columns = [
        name
        for name in table.schema.names
        if name in (dimension.key, *map(str.lower, required_columns))
    ]
    hint = choose_join_hint(
        table.read().select(*columns),
        table.size(),
        prefer_broadcast=dimension.prefer_broadcast,
    )
    return f"(SELECT /*+ {hint}(joined) */ * FROM {view} AS joined)" if hint else view


def publish_views(warehouse: Warehouse) -> dict[str, str]:
    """Create or replace the three gold views over silver, and return their qualified names.

    Surrogate keys are reassigned on every refresh, so they may change when silver does. The fact's
    join hints are based on the current dimension sizes; republish to update them.
    """
    customers_view, products_view = map_concurrently(
        warehouse.spark, partial(publish_dimension, warehouse), DIMENSIONS
    )
    fact_sql = FACT_SALES_SQL.format(
        lines=warehouse.silver(SALES).name,
        customers=_dimension_join_sql(
            warehouse, DIM_CUSTOMERS, [DIM_CUSTOMERS.natural_key]
        ),
        products=_dimension_join_sql(
            warehouse, DIM_PRODUCTS, [DIM_PRODUCTS.natural_key]
        ),
    )
    return {
        DIM_CUSTOMERS.name: customers_view,
        DIM_PRODUCTS.name: products_view,
        FACT_SALES: _publish(warehouse, FACT_SALES, fact_sql),
    }


def read_published_sales(warehouse: Warehouse, attributes: Iterable[str]) -> DataFrame:
    """Read the fact view, joining in the given dimension attributes by surrogate key."""
    attributes = list(attributes)
    sales_df = fact_df = warehouse.read(GOLD, FACT_SALES)
    for dimension in DIMENSIONS:
        dimension_df = warehouse.spark.sql(
            f"SELECT * FROM {_dimension_join_sql(warehouse, dimension, attributes)}"
        )
        sales_df = sales_df.join(dimension_df, dimension.key, "left")
    return sales_df.select(*fact_df.columns, *attributes)


def store_star(warehouse: Warehouse, silver: Layer) -> PartitionedTable:
    """Overwrite the three ``*_stored`` gold tables, and return the fact table, partitioned by ``ship_month``.

    The fact looks up its keys in the staged dimension files, and all three tables are committed atomically.
    """

    def stage_dimension(dimension: Dimension) -> tuple[VersionedTable, Folder]:
        table = warehouse.table(
            VersionedTable,
            GOLD,
            f"{dimension.name}_stored",
            DIMENSION_SCHEMAS[dimension.name],
        )
        return table, table.stage(dimension.keyed_rows(silver))

    staged = dict(map_concurrently(warehouse.spark, stage_dimension, DIMENSIONS))
    customers_df, products_df = (
        table.read_folder(folder) for table, folder in staged.items()
    )
    sales_df = build_fact_rows(silver[SALES], customers_df, products_df).withColumn(
        "ship_month", month_label(col("shipping_date"))
    )
    fact_table = warehouse.table(PartitionedTable, GOLD, STORED_FACT, sales_df.schema)
    commit_atomically(
        {
            **staged,
            fact_table: fact_table.stage(sales_df.hint("rebalance", "ship_month")),
        }
    )
    return fact_table


def refresh_stored_star(warehouse: Warehouse) -> None:
    """Rebuild the ``*_stored`` tables from silver, if they exist."""
    if warehouse.has_table(GOLD, STORED_FACT):
        store_star(warehouse, warehouse.read_silver())
