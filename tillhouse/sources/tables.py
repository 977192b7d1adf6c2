"""Parquet tables with atomic writes, registered in the session catalog.

Spark's built-in overwrite truncates a Parquet table before writing the new rows, and a retried append
creates duplicates. Here every write goes to a staging folder and is committed with a single rename.
Files are immutable. Tables require atomic folder renames and a single writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.session import map_concurrently
from tillhouse.sources.folders import Folder

log = logging.getLogger(__name__)

BATCH = "batch"
VERSION = "version"
VERSION_FILE = "_version.json"
STAGING_SUFFIX = ".staging"
COMMITS = "_commits"
REWRITTEN = "rewritten"
WITHDRAWN = "_withdrawn"


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class VersionMetadata:
    """Metadata stored alongside a version's data files and committed by the same rename."""

    number: int = 0
    merged: list[str] = field(default_factory=list)
    partitions: dict[str, int] = field(default_factory=dict)
    marker: str | None = None
    """If set, the version is visible only once this commit marker exists; see :func:`commit_atomically`."""


class StoredTable:
    """An external catalog table called ``name``, with a subfolder of ``folder`` for each version.

    ``compression`` sets the Parquet codec and defaults to the session's.
    """

    READER_OPTIONS = ""

    def __init__(
        self,
        name: str,
        folder: Folder,
        schema: StructType,
        compression: str | None = None,
    ) -> None:
        self.spark = folder.spark
        self.name = name
        self.folder = folder.create()
        self.schema = schema.toNullable()
        self._compression = compression
        self._markers = Folder(self.spark, folder.uri.rpartition("/")[0]) / COMMITS
        self._staging = Folder(self.spark, f"{folder.uri}{STAGING_SUFFIX}")
        self._written: list[Folder] = []
        self._point_catalog_at(self.version())

    def version(self) -> VersionMetadata:
        """Return the latest committed version. Version 0 is the initial empty table."""
        for version_number in self._version_numbers():
            version = VersionMetadata(
                **json.loads(
                    self._version_folder(version_number).read_text(VERSION_FILE)
                )
            )
            if version.marker is None or (self._markers / version.marker).exists():
                return version
        return VersionMetadata()

    def batches(self) -> list[str]:
        """Return the names of the input batches that the table has ingested."""
        return self.version().merged

    def holds(self, batch: str) -> bool:
        return batch in self.batches()

    def stage(self, df: DataFrame, *partition_by: str) -> Folder:
        """Write ``df`` to a staging folder hidden from readers, partitioned by ``partition_by``.

        Columns that start with an underscore are kept in the files, but are not part of the table schema.
        """
        staged = self._staging / uuid4().hex
        lineage_columns = [name for name in df.columns if name.startswith("_")]
        columns = dict.fromkeys([*self.schema.names, *lineage_columns, *partition_by])
        df.selectExpr(*columns).write.partitionBy(*partition_by).parquet(
            staged.uri, compression=self._compression
        )
        return staged

    def read_folder(self, folder: Folder) -> DataFrame:
        """Read one of the table's folders, such as a staging folder."""
        return self.spark.read.schema(self.schema).parquet(folder.uri)

    def obsolete_folders(self) -> list[Folder]:
        """List version folders that the current version doesn't reference and folders left by incomplete writes."""
        version = self.version()
        referenced_versions = {version.number, *version.partitions.values()}
        folders = [
            self._version_folder(n)
            for n in sorted({0, *self._version_numbers()} - referenced_versions)
        ]
        folders += [self._staging / name for name in self._staging.children()]
        return [
            folder
            for folder in folders
            if set(folder.children()) - {VERSION_FILE, "_SUCCESS"}
        ]

    def release(self) -> None:
        """Delete the obsolete files written by this instance. Readers of earlier versions will then fail.

        Files from other runs are never deleted and remain listed in :meth:`obsolete_folders`.
        """
        obsolete_prefixes = tuple(
            f"{folder.uri}/" for folder in self.obsolete_folders()
        )
        for folder in self._written:
            if f"{folder.uri}/".startswith(obsolete_prefixes):
                folder.remove()

    def _version_numbers(self) -> list[int]:
        return sorted(
            set(map(int, self.folder.children(f"{VERSION}="))) - {0}, reverse=True
        )

    def _next_number(self) -> int:
        return max(self._version_numbers(), default=0) + 1

    def _version_folder(self, version_number: int) -> Folder:
        return self.folder / f"{VERSION}={version_number}"

    def _move_in(self, staged: Folder, target: Folder) -> None:
        """Commit a write with one atomic rename, creating the staging folder first if no rows were written."""
        staged.create().rename(target)
        log.info("%s: committed %s", self.name, target.uri)

    def _add_version(self, staged: Folder, version: VersionMetadata) -> None:
        staged.write_text(VERSION_FILE, json.dumps(asdict(version)))
        self._move_in(staged, self._version_folder(version.number))

    def _point_catalog_at(self, version: VersionMetadata) -> None:
        location = sql_string_literal(self._version_folder(version.number).create().uri)
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
        else:
            table_ddl = f"({self.schema.toDDL()}) USING parquet {self.READER_OPTIONS}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} {table_ddl} LOCATION {location}"
            )


class AppendTable(StoredTable):
    """A table with atomic, idempotent appends of named batches."""

    READER_OPTIONS = "OPTIONS (recursiveFileLookup 'true')"

    def batches(self) -> list[str]:
        """Return the names of all batches ever appended, including withdrawn ones."""
        version = self.version()
        folder = self._version_folder(version.number)
        names = {
            *version.merged,
            *folder.children(f"{BATCH}="),
            *(folder / WITHDRAWN).children(),
        }
        return sorted(names - {REWRITTEN})

    def append(self, batch: str, df: DataFrame, *partition_by: str) -> None:
        """Append ``df`` as ``batch``, unless a batch with that name was already committed."""
        if not self.holds(batch):
            self.commit(batch, self.stage(df, *partition_by))

    def next_batch(self) -> str:
        """Return an unused sequential batch name, for rows that the caller knows to be new."""
        return f"run-{len(self.batches()) + 1:06d}"

    def append_next(self, df: DataFrame) -> None:
        self.append(self.next_batch(), df)

    def commit(self, batch: str, staged: Folder) -> None:
        """Commit staged files as ``batch``."""
        target = self._current_folder() / f"{BATCH}={batch}"
        self._move_in(staged, target)
        self._written.append(target)
        self.spark.catalog.refreshTable(self.name)

    def read(self, **extra_columns: str) -> DataFrame:
        """Read the current snapshot. Pass ``column=type`` to include ``batch``, a partition or a lineage column."""
        folder = self._current_folder()
        schema = StructType(list(self.schema))
        for name, data_type in {**extra_columns, f"_{BATCH}": "string"}.items():
            schema.add(name, data_type)
        # Rewritten rows share one partition, so their original batch name is stored in a data column.
        columns = (
            f"coalesce(_{BATCH}, {BATCH}) AS {BATCH}" if name == BATCH else name
            for name in schema.names[:-1]
        )
        df = self.spark.read.schema(schema).parquet(folder.uri).selectExpr(*columns)
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins with it.
        return df if folder.children(f"{BATCH}=") else df.limit(0)

    def size(self) -> int:
        """Return the size of the current snapshot in bytes."""
        folder = self._current_folder()
        return sum(
            (folder / f"{BATCH}={batch}").size()
            for batch in folder.children(f"{BATCH}=")
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have a ``batch`` column. The batch history is preserved."""
        version = VersionMetadata(self._next_number(), self.batches())
        staged = self._staging / uuid4().hex
        partition_dir = f"{BATCH}={REWRITTEN}"
        self.stage(df.withColumnRenamed(BATCH, f"_{BATCH}")).rename(
            staged.create() / partition_dir
        )
        self._add_version(staged, version)
        self._written.append(self._version_folder(version.number) / partition_dir)
        self._point_catalog_at(version)

    def withdraw(self, batch: str) -> None:
        """Remove a batch's rows. Its name stays in the batch history, so it cannot be appended again.

        If the batch has its own folder, that is moved to ``_withdrawn``. Otherwise the table is rewritten without it.
        """
        folder = self._current_folder()
        if (folder / f"{BATCH}={batch}").exists():
            (folder / f"{BATCH}={batch}").rename((folder / WITHDRAWN).create() / batch)
            self.spark.catalog.refreshTable(self.name)
            return
        df = self.read(batch="string")
        if (
            batch in self.version().merged
            and not df.filter(col(BATCH) == batch).isEmpty()
        ):
            self.rewrite(df.filter(col(BATCH) != batch))

    def _current_folder(self) -> Folder:
        return self._version_folder(self._next_number() - 1)


class VersionedTable(StoredTable):
    """A table that is fully overwritten by each write. Readers see the latest committed version."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        version_number = self.version().number
        df = self.read_folder(self._version_folder(version_number))
        return df if version_number else df.limit(0)

    def size(self) -> int:
        """Return the number of bytes written by the current version."""
        return self._version_folder(self.version().number).size()

    def replace(self, df: DataFrame, merging: Iterable[str] = ()) -> None:
        """Overwrite the table with ``df`` and record the input batches in ``merging`` as merged."""
        self.commit(self.stage(df), merging)

    def commit(self, staged: Folder, merging: Iterable[str] = ()) -> None:
        """Commit staged files as the table's next version."""
        self._publish(staged, self._next_version(staged, merging))

    def _next_version(
        self, staged: Folder, merging: Iterable[str] = ()
    ) -> VersionMetadata:
        return VersionMetadata(self._next_number(), [*self.batches(), *merging])

    def _add_version(self, staged: Folder, version: VersionMetadata) -> None:
        super()._add_version(staged, version)
        self._written.append(self._version_folder(version.number))

    def _publish(self, staged: Folder, version: VersionMetadata) -> None:
        self._add_version(staged, version)
        self._point_catalog_at(version)


def commit_atomically(staged: Mapping[VersionedTable, Folder]) -> None:
    """Atomically commit new versions of several tables in the same layer.

    Each version folder is renamed separately, but none is visible until the shared commit marker is created.
    """
    first_table = next(iter(staged))
    marker = uuid4().hex

    def add_pending_version(table: VersionedTable) -> VersionMetadata:
        version = replace(table._next_version(staged[table]), marker=marker)
        table._add_version(staged[table], version)
        return version

    if any(table._markers != first_table._markers for table in staged):
        raise ValueError("only tables of one layer can be committed together")
    versions = dict(
        zip(
            staged,
            map_concurrently(first_table.spark, add_pending_version, staged),
            strict=True,
        )
    )
    (first_table._markers / marker).create()
    map_concurrently(
        first_table.spark,
        lambda table: table._point_catalog_at(versions[table]),
        staged,
    )


class PartitionedTable(VersionedTable):
    """A versioned table partitioned by its last column, whose values must be short, path-safe and non-null.

    A version may overwrite only some partitions; the rest stay in the folders of earlier versions.
    """

    @property
    def partition_column(self) -> str:
        return self.schema.names[-1]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``."""
        paths = [
            self._partition_folder(partition, version_number).uri
            for partition, version_number in self.version().partitions.items()
            if partitions is None or partition in partitions
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder.uri)
        df = reader.parquet(*paths).selectExpr(*self.schema.names)
        return df if paths else df.limit(0)

    def stage(self, df: DataFrame, *partition_by: str) -> Folder:
        return super().stage(df, *partition_by, self.partition_column)

    def replace_by_parts(self, partition_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite the table with one DataFrame per partition, avoiding the sort of a dynamic partition write."""
        staged = self._staging / uuid4().hex

        def write_partition(partition: str) -> None:
            folder = staged / f"{self.partition_column}={partition}"
            partition_dfs[partition].select(*self.schema.names[:-1]).write.parquet(
                folder.uri, compression=self._compression
            )

        map_concurrently(self.spark, write_partition, partition_dfs)
        self.commit(staged)

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, merging: Iterable[str] = ()
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may also add new partitions."""
        retained = {
            partition: n
            for partition, n in self.version().partitions.items()
            if partition not in partitions
        }
        staged = self.stage(df)
        version = self._next_version(staged, merging)
        if conflicts := sorted(retained.keys() & version.partitions.keys()):
            raise ValueError(
                f"rows for {self.name} fall in partitions that are kept: {conflicts}"
            )
        self._publish(
            staged, replace(version, partitions=retained | version.partitions)
        )

    def _next_version(
        self, staged: Folder, merging: Iterable[str] = ()
    ) -> VersionMetadata:
        version = super()._next_version(staged, merging)
        return replace(
            version,
            partitions=dict.fromkeys(
                staged.children(f"{self.partition_column}="), version.number
            ),
        )

    def _partition_folder(self, partition: str, version_number: int) -> Folder:
        return (
            self._version_folder(version_number)
            / f"{self.partition_column}={partition}"
        )

    def _query(self, partitions: Collection[str]) -> str:
        """Return the SQL template for reading ``partitions``, with ``{stored}`` as the source table placeholder."""
        return "SELECT * FROM {stored}"

    def _point_catalog_at(self, version: VersionMetadata) -> None:
        """Register the version as its own table and point a view at it, so SQL always sees a complete version."""
        column = self.partition_column
        backing_table = f"{self.name}_v{version.number}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({column}) LOCATION {sql_string_literal(self.folder.uri)}"
        )
        partition_specs = " ".join(
            f"PARTITION ({column} = {sql_string_literal(partition)}) "
            f"LOCATION {sql_string_literal(self._partition_folder(partition, version_number).uri)}"
            for partition, version_number in version.partitions.items()
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {partition_specs}"
            )
        # Unlike CREATE OR REPLACE, ALTER does not temporarily drop the view.
        command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(
            f"{command} VIEW {self.name} AS {self._query(version.partitions).format(stored=backing_table)}"
        )
        if version.number > 1:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}_v{version.number - 2}")
