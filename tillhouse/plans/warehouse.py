"""A warehouse stored under one root folder and registered in the session catalog with a schema per layer."""

from __future__ import annotations

import json
import re
from threading import RLock
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillhouse.feeds import FEEDS, PRODUCTS, SALES, SALES_DATES, Feed, Layer
from tillhouse.sources.folders import Folder
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import (
    AppendTable,
    PartitionedTable,
    StoredTable,
    VersionedTable,
    sql_string_literal,
)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"

TABLE_METADATA_FILE = "_table.json"
TABLE_KINDS = {
    kind.__name__: kind
    for kind in (AppendTable, VersionedTable, PartitionedTable, KeyedTable)
}
# Order lines dominate storage, so they use stronger compression. The other feeds do not, because Spark
# estimates table size from file size and could broadcast a large but highly compressed table.
FEED_OPTIONS = {SALES: {"compression": "zstd"}}

Table = TypeVar("Table", bound=StoredTable)
Versioned = TypeVar("Versioned", bound=VersionedTable)


def silver_schema(feed: Feed) -> StructType:
    """Return a feed's silver schema, in which sales dates are ``DateType`` and products have a category id."""
    fields = [
        StructField(f.name, DateType()) if f.name in SALES_DATES else f
        for f in feed.schema
    ]
    if feed == PRODUCTS:
        fields.insert(1, StructField("cat_id", StringType()))
    return StructType(fields)


class Warehouse:
    """Manages warehouse schemas and tables. All state is stored under ``root`` and persists across sessions.

    The schemas are named ``bronze``, ``silver`` and ``gold``, with load records in ``audit``.
    Warehouses that share a catalog each need their own ``prefix`` for these names.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a prefix may hold only letters, digits and underscores, not {prefix!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        self.prefix = prefix
        self._schemas: dict[str, str] = {}
        self._tables: dict[str, StoredTable] = {}
        self._opening = RLock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder, for a one-off run."""
        return cls(spark, scratch_folder(spark).uri, prefix=f"run_{uuid4().hex[:12]}_")

    def schema(self, layer: str) -> str:
        """Return the catalog name of a layer's schema, creating the schema on first use."""
        with self._opening:
            if layer not in self._schemas:
                self._schemas[layer] = self._create_schema(layer)
            return self._schemas[layer]

    def _create_schema(self, layer: str) -> str:
        name = f"{self.prefix}{layer}"
        location = (self.root / layer).uri
        quoted_location = sql_string_literal(location)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} COMMENT {quoted_location} LOCATION {quoted_location}"
        )
        if self.spark.catalog.getDatabase(name).description != location:
            raise ValueError(
                f"schema {name} belongs to another warehouse; choose a prefix"
            )
        return name

    def table(
        self,
        kind: type[Table],
        layer: str,
        name: str,
        schema: StructType | str,
        **options,
    ) -> Table:
        """Open a table, creating an empty one if it does not exist. ``options`` are passed to ``kind``."""
        full_name = f"{self.schema(layer)}.{name}"
        with self._opening:
            if full_name not in self._tables:
                table_schema = (
                    StructType.fromDDL(schema) if isinstance(schema, str) else schema
                )
                table = kind(
                    full_name, self.root / layer / name, table_schema, **options
                )
                if not (table.folder / TABLE_METADATA_FILE).exists():
                    metadata = {
                        "kind": kind.__name__,
                        "schema": table_schema.toDDL(),
                        **options,
                    }
                    table.folder.write_text(TABLE_METADATA_FILE, json.dumps(metadata))
                self._tables[full_name] = table
            return self._tables[full_name]

    def has_table(self, layer: str, name: str) -> bool:
        """Return whether the table was created in this or an earlier session."""
        return (self.root / layer / name / TABLE_METADATA_FILE).exists()

    def table_starting_as(
        self,
        kind: type[Versioned],
        layer: str,
        name: str,
        initial_df: DataFrame,
        **options,
    ) -> Versioned:
        """Open a versioned table, initialising it with ``initial_df`` if it has never been written."""
        table = self.table(kind, layer, name, initial_df.schema, **options)
        if table.version().number == 0:
            table.replace(initial_df)
        return table

    def bronze(self, feed: Feed) -> AppendTable:
        return self.table(
            AppendTable, BRONZE, feed.table, feed.schema, **FEED_OPTIONS.get(feed, {})
        )

    def silver(self, feed: Feed) -> VersionedTable:
        return self.table(
            VersionedTable,
            SILVER,
            feed.table,
            silver_schema(feed),
            **FEED_OPTIONS.get(feed, {}),
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a registered table or view through the catalog, as a SQL query would."""
        return self.spark.table(f"{self.schema(layer)}.{name}")

    def read_bronze(self) -> Layer:
        return {feed: self.bronze(feed).read() for feed in FEEDS}

    def read_silver(self) -> Layer:
        return {feed: self.silver(feed).read() for feed in FEEDS}

    def create_layers(self) -> None:
        """Create the three layers and their twelve tables if they do not exist. Nothing is dropped."""
        self.schema(GOLD)
        for feed in FEEDS:
            self.bronze(feed)
            self.silver(feed)

    def open_tables(self) -> list[StoredTable]:
        """Register all tables stored under the root in the session catalog, and return them."""
        for layer in (BRONZE, SILVER, GOLD, AUDIT):
            for name in (self.root / layer).children():
                if self.has_table(layer, name):
                    metadata = json.loads(
                        (self.root / layer / name).read_text(TABLE_METADATA_FILE)
                    )
                    self.table(
                        TABLE_KINDS[metadata.pop("kind")], layer, name, **metadata
                    )
        return list(self._tables.values())
