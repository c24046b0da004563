"""External catalog tables that expose the warehouse to SQL users."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import SparkSession

from framelake.schema import ddl
from framelake.sources.versioned import VersionedTable

PARTITIONS_PER_STATEMENT = 500
_VERSION_PROPERTY = "framelake.version"


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def recreate_external(
    spark: SparkSession, database: str, name: str, definition: str
) -> str:
    """Create or replace an external table, creating the database if it doesn't exist."""
    table = f"{quote_identifier(database)}.{quote_identifier(name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table; dropping it would lose its data"
            )
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} {definition}")
    return table


def _join_in_chunks(clauses: list[str], separator: str) -> Iterator[str]:
    for start in range(0, len(clauses), PARTITIONS_PER_STATEMENT):
        yield separator.join(clauses[start : start + PARTITIONS_PER_STATEMENT])


class CatalogTable(VersionedTable):
    """A versioned table that, once registered, syncs to the catalog on every commit.

    Each part is a partition of an external table, so no data is copied or deleted. The registered
    names are stored in the table's folder, so later writers can discover them.
    """

    def register(self, database: str, name: str) -> str:
        """Register the table for ongoing catalog sync, and return its qualified name."""
        table = f"{quote_identifier(database)}.{quote_identifier(name)}"
        marker = self.location / "_catalog" / hashlib.sha256(table.encode()).hexdigest()
        if not marker.exists():
            marker.create_text(table)
        if not self._is_shown_as(table):
            definition = (
                f"({ddl(self.types)}, part string) USING parquet PARTITIONED BY (part) "
                f"LOCATION {quote_literal(str(self.location))} COMMENT {quote_literal(self._comment())}"
            )
            recreate_external(self.spark, database, name, definition)
        self._catch_up(table)
        return table

    def _commit(self, *args) -> None:
        super()._commit(*args)
        marker_dir = self.location / "_catalog"
        for name in marker_dir.names():
            if self._is_shown_as(table := (marker_dir / name).read_text()):
                self._catch_up(table)

    def _comment(self) -> str:
        return f"framelake table at {self.location}"

    def _is_shown_as(self, table: str) -> bool:
        catalog = self.spark.catalog
        return (
            catalog.tableExists(table)
            and catalog.getTable(table).description == self._comment()
        )

    def _catch_up(self, table: str) -> None:
        """Add and drop the partitions that have changed since ``table`` was last synced."""
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        synced = self.version(int(properties.get(_VERSION_PROPERTY, 0)))
        current = self.version()
        # An interrupted sync may have added partitions from any intermediate version.
        intermediate = map(self.version, range(synced.number + 1, current.number))
        candidate_parts = set(synced.parts).union(
            *(version.parts for version in intermediate)
        )
        add_clauses = [
            f"PARTITION (part = {quote_literal(part)}) LOCATION {quote_literal(f'{self.location}/{part}')}"
            for part in set(current.parts) - set(synced.parts)
        ]
        drop_clauses = [
            f"PARTITION (part = {quote_literal(part)})"
            for part in candidate_parts - set(current.parts)
        ]
        for chunk in _join_in_chunks(add_clauses, " "):
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {chunk}")
        for chunk in _join_in_chunks(drop_clauses, ", "):
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {chunk}")
        version_property = f"'{_VERSION_PROPERTY}' = '{current.number}'"
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({version_property})")
