"""Directory-backed databases whose tables can be queried in SQL as ``database.table``.

Only views and external tables are registered in the Spark catalog, so dropping an entry never deletes data.
"""

import hashlib
import re
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidewell.functions.names import quoted
from tidewell.functions.times import DAY
from tidewell.sources import storage
from tidewell.sources.table import (
    FOLDER_NO_COLUMN,
    PERIOD_COLUMN,
    WRITTEN_COLUMN,
    Table,
)

_DESCRIPTION = "Created by tidewell"
_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name.lower()):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return name.lower()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _unregister(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        entry = spark.catalog.getTable(name)
        if entry.description != _DESCRIPTION:
            raise ValueError(f"the catalog's table {name} belongs to someone else")
        spark.sql(f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}")


def _register_database(spark: SparkSession, database: str) -> None:
    location = _quote_sql_string(storage.work_folder(spark, "database"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(database)} COMMENT '{_DESCRIPTION}' LOCATION {location}"
    )


def _create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_clause: str = "",
) -> None:
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"COMMENT '{_DESCRIPTION}' LOCATION {_quote_sql_string(storage.qualify_path(spark, path))}"
    )


def register_files(
    spark: SparkSession, database: str, table: str, path: str, schema: StructType
) -> str:
    """Register existing Parquet files as an external table and return its qualified name."""
    name = f"{_validate_identifier(database)}.{_validate_identifier(table)}"
    _register_database(spark, database)
    _unregister(spark, name)
    _create_external_table(spark, name, path, schema)
    return name


class Database:
    """The tables stored under ``<root>/<name>``. The file system is the source of truth, so no metastore is required.

    New tables that have a time column are partitioned by ``period``.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, period: timedelta = DAY
    ):
        self.spark = spark
        self.name = _validate_identifier(name)
        self.path = f"{storage.qualify_path(spark, str(root))}/{self.name}"
        self.period = period
        self._open_tables: dict[str, Table] = {}

    @classmethod
    def all(cls, spark: SparkSession, root: str) -> list["Database"]:
        """List the databases under ``root`` that contain at least one table."""
        databases = [
            cls(spark, root, name)
            for name in storage.list_names(spark, str(root))
            if _IDENTIFIER_PATTERN.fullmatch(name)
        ]
        return [database for database in databases if database.table_names()]

    def create(self) -> None:
        """Register the database in the Spark catalog if it is not already registered."""
        _register_database(self.spark, self.name)

    def table(
        self, name: str, time_column: str | None = None, period: timedelta | None = None
    ) -> Table:
        """Return the named table at its latest version. ``time_column`` and ``period`` apply only to new tables."""
        name = _validate_identifier(name)
        if name not in self._open_tables or not self._open_tables[name].exists:
            self._open_tables[name] = Table(
                self.spark, f"{self.path}/{name}", time_column, period or self.period
            )
        self._open_tables[name].refresh()
        return self._open_tables[name]

    def table_names(self) -> list[str]:
        """List the names of existing tables."""
        names = storage.list_names(self.spark, self.path)
        return [
            name for name in names if Table(self.spark, f"{self.path}/{name}").exists
        ]

    def released_folders(self) -> list[str]:
        """Return ``Table.released_folders`` for all tables, including dropped ones."""
        tables = (
            Table(self.spark, f"{self.path}/{name}")
            for name in storage.list_names(self.spark, self.path)
        )
        return [
            folder
            for table in tables
            if table.version
            for folder in table.released_folders()
        ]

    def files_name(self, name: str) -> str:
        """Return the name of the external table backing the current version, which has one partition per folder."""
        table = self.table(name)
        digest = hashlib.sha256(
            repr((table.path, table.folders, table.schema)).encode()
        ).hexdigest()
        return f"{self.name}._{_validate_identifier(name)}_{digest[:16]}"

    def register(self, name: str, periods: Collection[int] | None = None) -> str:
        """Register the table's current snapshot as a view, optionally filtered to ``periods``, and return its name."""
        table = self.table(name)
        view = f"{self.name}.{_validate_identifier(name)}"
        external_table = self.files_name(name)
        if not self.spark.catalog.tableExists(external_table):
            self.create()
            self._unregister(name)
            self._register_folders(table, external_table)
        period_filter = (
            "true"
            if periods is None
            else f"{PERIOD_COLUMN} IN ({', '.join(map(str, periods)) or 'NULL'})"
        )
        source = f"(SELECT * FROM {external_table} WHERE {period_filter}) own"
        if table.revisions:
            # Join the time column with = rather than <=> so that Spark also pushes time predicates down to the revisions.
            join_operators = {
                quoted(key): "=" if key == table.time_column else "<=>"
                for key in table.keys
            }
            join_condition = " AND ".join(
                f"own.{key} {operator} later.{key}"
                for key, operator in join_operators.items()
            )
            source += f""" LEFT ANTI JOIN (SELECT * FROM {external_table} WHERE {period_filter} AND {FOLDER_NO_COLUMN} < 0) later
                           ON {join_condition} AND zeroifnull(own.{WRITTEN_COLUMN}) < later.{WRITTEN_COLUMN}"""
        columns = ", ".join(map(quoted, table.schema.names))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT '{_DESCRIPTION}' AS SELECT {columns} FROM {source}"
        )
        return view

    def drop_table(self, name: str) -> None:
        """Drop the table and its catalog entries, if they exist."""
        self._unregister(name)
        self.table(name).drop()

    def drop_if_empty(self) -> None:
        """Drop the catalog entry registered by ``create`` if the database contains no tables."""
        catalog = self.spark.catalog
        is_owned = (
            catalog.databaseExists(self.name)
            and catalog.getDatabase(self.name).description == _DESCRIPTION
        )
        if (
            is_owned
            and not self.table_names()
            and all(table.isTemporary for table in catalog.listTables(self.name))
        ):
            self.spark.sql(f"DROP DATABASE {self.name} RESTRICT")

    def _register_folders(self, table: Table, external_table: str) -> None:
        """Create an external table with one partition per folder. Negative folder numbers mark revisions."""
        partition_clause = (
            f"PARTITIONED BY ({PERIOD_COLUMN} bigint, {FOLDER_NO_COLUMN} int)"
        )
        _create_external_table(
            self.spark,
            external_table,
            table.path,
            table.schema.add(WRITTEN_COLUMN, "long"),
            partition_clause,
        )
        revisions = set(table.revisions)
        partitions = [
            f"PARTITION ({PERIOD_COLUMN} = {period or 0}, {FOLDER_NO_COLUMN} = {-folder_no if folder in revisions else folder_no}) "
            f"LOCATION {_quote_sql_string(folder)}"
            for folder_no, (folder, period) in enumerate(table.folders.items(), 1)
        ]
        if partitions:
            self.spark.sql(f"ALTER TABLE {external_table} ADD {' '.join(partitions)}")

    def _unregister(self, name: str) -> None:
        if self.spark.catalog.databaseExists(self.name):
            pattern = f"{_validate_identifier(name)}|_{name}_[0-9a-f]{{16}}"
            entries = self.spark.sql(
                f"SHOW TABLES IN {self.name} LIKE '{pattern}'"
            ).collect()
            for entry in sorted(
                (row["tableName"] for row in entries if not row["isTemporary"]),
                reverse=True,
            ):
                _unregister(self.spark, f"{self.name}.{entry}")
