"""Manage a database of typed Spark catalog tables and track their source files."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.session import concurrently, create_local_dataframe
from starloom.sources.filesystem import qualify_path, join_path, glob, make_folder, move
from starloom.sources.listing import LISTING_SCHEMA
from starloom.sources.parquet import write_table
from starloom.sources.scratch import register_scope_cleanup, new_scratch_folder

_OWNER_PROPERTY = "loaded_by"
_OWNER = "starloom"
# Spark ignores underscore-prefixed subfolders when reading a table.
_SOURCE_FILES_PATH = "_sources/files"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The primary key is checked by ``starloom.quality.keys``, not on load."""

    name: str
    schema: StructType
    primary_key: str | None = None


def quoted(name: str) -> str:
    """Quote a SQL identifier, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A database of Parquet tables under ``location``, created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :location",
            {"location": self.location},
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a temporary database in scratch space, isolating trial runs from production."""
        warehouse = cls(
            spark, f"starloom_{uuid4().hex}", new_scratch_folder(spark, "warehouse")
        )
        register_scope_cleanup(
            lambda: spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
        )
        return warehouse

    def recreate(self) -> None:
        """Drop the warehouse's own tables, resetting their contents and load history.

        The tables are external, so dropping them removes only catalog entries and deletes no
        files. Other tables in the database are left in place.
        """
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        for name in (row.tableName for row in tables if not row.isTemporary):
            if self._properties(name).get(_OWNER_PROPERTY) == _OWNER:
                self.spark.sql(f"DROP TABLE {self._qualified(name)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def loaded_files(self, name: str) -> DataFrame:
        """Return the table's source file manifest, which is empty if the table does not exist."""
        folder = self._folder_of(name)
        manifest_paths = (
            [
                self._first_sources(folder),
                join_path(folder, "load-*", _SOURCE_FILES_PATH),
            ]
            if folder
            else []
        )
        if existing_paths := [
            path for path in manifest_paths if glob(self.spark, path)
        ]:
            return self.spark.read.schema(LISTING_SCHEMA).parquet(*existing_paths)
        return create_local_dataframe(self.spark, [], LISTING_SCHEMA)

    def replace_table(
        self, table: TableSpec, df: DataFrame, source_files: DataFrame | None = None
    ) -> DataFrame:
        """Create or replace the table from ``df``, record its ``source_files``, and return it."""
        folder = join_path(self.location, table.name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table.name)}")
        source_files = (
            create_local_dataframe(self.spark, [], LISTING_SCHEMA)
            if source_files is None
            else source_files
        )
        outputs = {
            folder: _conform_to_schema(df, table),
            self._first_sources(folder): source_files,
        }
        concurrently(self.spark, lambda path: write_table(outputs[path], path), outputs)
        self._declare(table, folder)
        return self.table(table.name)

    def ensure_table(self, table: TableSpec) -> str:
        """Return the table's folder, creating the table if it is not in the catalog.

        A new table gets a unique folder, so it starts empty even if a dropped table with the same
        name left files behind.
        """
        folder = self._folder_of(table.name)
        if folder is None:
            folder = join_path(self.location, f"{table.name}-{uuid4().hex}")
            make_folder(self.spark, folder)
            self._declare(table, folder)
        return folder

    def accepts(self, table: TableSpec) -> bool:
        """Return whether an append is allowed: the table is absent or its schema matches."""
        return (
            not self.spark.catalog.tableExists(self._qualified(table.name))
            or self.table(table.name).schema.simpleString()
            == table.schema.simpleString()
        )

    def append(
        self, table: TableSpec, df: DataFrame, source_files: DataFrame | None = None
    ) -> DataFrame:
        """Append ``df``, record its ``source_files``, and return the table.

        The data and manifest are written to a hidden staging folder and committed together with a
        single rename.
        """
        if not self.accepts(table):
            raise ValueError(
                f"{table.name} has other columns than {table.schema.simpleString()}"
            )
        folder = self.ensure_table(table)
        load_id = f"load-{uuid4().hex}"
        staging_path = join_path(folder, f"_{load_id}")
        write_table(_conform_to_schema(df, table), staging_path)
        if source_files is not None:
            write_table(source_files, join_path(staging_path, _SOURCE_FILES_PATH))
        move(self.spark, staging_path, join_path(folder, load_id))
        self.spark.catalog.refreshTable(self._qualified(table.name))
        return self.table(table.name)

    def _declare(self, table: TableSpec, folder: str) -> None:
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table.name)} ({table.schema.toDDL()}) USING parquet"
            " OPTIONS (recursiveFileLookup true) LOCATION :folder"
            f" TBLPROPERTIES (primary_key = :key, folder = :folder, {_OWNER_PROPERTY} = :owner)",
            {"folder": folder, "key": table.primary_key or "", "owner": _OWNER},
        )

    def _first_sources(self, folder: str) -> str:
        """Return the path of the source file manifest for the table's initial load."""
        return join_path(self.location, _SOURCE_FILES_PATH, folder.rpartition("/")[2])

    def _folder_of(self, name: str) -> str | None:
        exists = self.spark.catalog.tableExists(self._qualified(name))
        return self._properties(name).get("folder") if exists else None

    def _properties(self, name: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)}").collect()
        )

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"


def _conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    return df.toDF(*table.schema.names).to(table.schema.toNullable())
