"""A star schema for reporting, built directly from silver with only the data each report needs.

The fact table repeats an order line for every dimension row it matches. Reports only sum those
duplicates, so this module keeps one row per line and multiplies its measures by the match count.
The totals equal those of the fact table without generating surrogate keys, and a heavily duplicated
key costs no more than a unique one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.feeds import SALES, Layer
from tillhouse.operators.sizing import (
    materialise_lookup_table,
    repartition_by_row_count,
    weighted_count,
)
from tillhouse.plans.gold import DIMENSIONS, Dimension, build_fact_rows
from tillhouse.session import map_concurrently

MEASURES = ("lines", "revenue", "units")
# Include customer and date so that null or placeholder order numbers do not all land in one partition.
ORDER_KEYS = ("order_number", "customer_id", "order_date")


@dataclass(frozen=True)
class StarSchema:
    """A star schema over ``silver`` DataFrames, whether stored or computed on demand.

    Dimension lookups are materialised before joining, so Spark knows their actual size when it plans
    the join. It broadcasts small lookups and shuffles the order lines only for large ones.
    """

    silver: Layer

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.silver.values())).sparkSession

    def fact_sales(self) -> DataFrame:
        """Build the full sales fact table, including rows duplicated by join fan-out."""
        customers_df, products_df = map_concurrently(
            self.spark, lambda dimension: dimension.keyed_rows(self.silver), DIMENSIONS
        )
        return build_fact_rows(self.silver[SALES], customers_df, products_df)

    def sales_with(
        self, *attributes: str, through: Sequence[Dimension] = DIMENSIONS
    ) -> DataFrame:
        """Return the order lines with their natural keys, dates and the requested dimension attributes.

        Each row represents ``lines`` fact rows with the same ``quantity`` and ``price``, whose amounts and
        quantities sum to ``revenue`` and ``units``.

        A report that groups by a natural key should omit that dimension from ``through`` and join it
        after aggregating. Otherwise Spark reuses the join's partitioning and does not split skewed keys.
        """
        sales_df = self.silver[SALES].selectExpr(
            "sls_ord_num AS order_number",
            "sls_prd_key AS product_number",
            "sls_cust_id AS customer_id",
            "sls_order_dt AS order_date",
            "sls_ship_dt AS shipping_date",
            "sls_due_dt AS due_date",
            "sls_quantity AS quantity",
            "sls_price AS price",
            "1L AS lines",
            "sls_sales AS revenue",
            "sls_quantity AS units",
        )
        lookups = map_concurrently(
            self.spark, lambda dimension: self._matches(dimension, attributes), through
        )
        scaled_measures = {
            measure: expr(f"{measure} * coalesce(matches, 1)") for measure in MEASURES
        }
        for dimension, lookup_df in zip(through, lookups):
            sales_df = (
                sales_df.join(lookup_df, dimension.natural_key, "left")
                .withColumns(scaled_measures)
                .drop("matches")
            )
        return sales_df

    def sales_by_order(
        self,
        *attributes: str,
        through: Sequence[Dimension] = DIMENSIONS,
        derived: Mapping[str, Column] | None = None,
        keys: Sequence[str] = ORDER_KEYS,
        weight: int = 1,
    ) -> DataFrame:
        """Return :meth:`sales_with` in partitions of bounded size, for reports that keep per-order state.

        The ``derived`` columns are added first, then the rows are repartitioned by ``keys``. Each row
        counts up to ``weight`` times towards the size of its partition.
        """
        sales_df = self.sales_with(*attributes, through=through).withColumns(
            dict(derived or {})
        )
        return repartition_by_row_count(
            sales_df,
            weighted_count(self.spark, self.silver[SALES].count(), weight),
            *keys,
        )

    def _matches(self, dimension: Dimension, attributes: Sequence[str]) -> DataFrame:
        """Count dimension rows by natural key and the requested attributes."""
        counts_df = dimension.counted_rows(self.silver)
        attribute_columns = [name for name in attributes if name in counts_df.columns]
        matches_df = counts_df.groupBy(dimension.natural_key, *attribute_columns).agg(
            F.sum("copies").alias("matches")
        )
        # With no attributes to add, only duplicate keys matter: one match and no match both multiply by 1.
        return materialise_lookup_table(
            matches_df if attribute_columns else matches_df.filter("matches > 1")
        )
