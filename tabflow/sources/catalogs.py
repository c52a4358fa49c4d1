"""Read and write Spark catalog tables through the same interface as a JDBC `Database`."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabflow.functions.columns import quoted
from tabflow.sources.databases import Database
from tabflow.sources.files import Location
from tabflow.sources.frames import as_schema
from tabflow.sources.tables import cast_to_schema
from tabflow.sources.workspace import Workspace


@dataclass(frozen=True)
class Catalog:
    """An existing database in the session catalog, identified by `name`.

    Overwrites go to a new directory in the database before the table's location is switched to it. A failed load
    therefore leaves the existing data intact, and a table can be overwritten by a query that reads from it.
    """

    name: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Catalog:
        """Create a uniquely named scratch database in the application's shared directory."""
        name = f"{prefix}_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE {quoted(name)} LOCATION {Workspace.fresh(spark).root.literal()}"
        )
        return cls(name)

    def full_name(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def exists(self, spark: SparkSession, table: str) -> bool:
        return spark.catalog.tableExists(self.full_name(table))

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read the table. `split_by` is ignored because Spark partitions file scans by size."""
        return spark.table(self.full_name(table))

    def append(self, table: str, rows: DataFrame, unit: str | None = None) -> None:
        """Append rows to an existing table. `unit` is ignored because all rows become visible when the job commits."""
        cast_to_schema(
            rows, self.read(rows.sparkSession, table).schema
        ).write.insertInto(self.full_name(table))

    def reload(self, table: str, rows: DataFrame, schema: StructType | str) -> int:
        """Overwrite the table with `rows`, creating it with `schema` if absent, and return its row count."""
        spark = rows.sparkSession
        if not self.exists(spark, table):
            return self.replace(table, cast_to_schema(rows, as_schema(schema)))
        table_dir = self._written(
            table, cast_to_schema(rows, self.read(spark, table).schema)
        )
        spark.sql(
            f"ALTER TABLE {self.full_name(table)} SET LOCATION {table_dir.literal()}"
        )
        return self.read(spark, table).count()

    def replace(self, table: str, rows: DataFrame) -> int:
        """Drop and recreate the table with the schema and data of `rows`, and return its row count."""
        spark = rows.sparkSession
        table_dir = self._written(table, rows)
        spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")
        return spark.catalog.createTable(
            self.full_name(table), table_dir.qualified(), "parquet", rows.schema
        ).count()

    def _written(self, table: str, rows: DataFrame) -> Location:
        database_dir = Location(
            rows.sparkSession,
            rows.sparkSession.catalog.getDatabase(quoted(self.name)).locationUri,
        )
        table_dir = database_dir / f"{table}-{uuid.uuid4().hex}"
        rows.write.parquet(table_dir.path)
        return table_dir


Warehouse = Catalog | Database
