"""Catalog tables and views, organized into layers under one storage root."""

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from armslength.sources.storage import (
    VersionedFolder,
    export,
    qualify_path,
    temporary_folder,
)


@dataclass(frozen=True)
class Relation:
    """A table or view in a layer."""

    layer: str
    name: str


@dataclass(frozen=True)
class Warehouse:
    """Publishes DataFrames to the catalog so that Spark SQL can query them.

    Each layer is a catalog schema, so any session sharing the catalog can query a table or view as
    ``<prefix>_<layer>.<name>``. Replacing a table writes a new version under ``root`` before
    updating the table location, so a failed run leaves the last good version intact. Views are not
    materialized and reflect their source tables at query time.

    With ``keep``, versions written by this instance are deleted once they are that many behind.
    """

    spark: SparkSession
    root: str
    prefix: str = "outreach"
    keep: int | None = None
    _folders: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.prefix):
            raise ValueError(
                f"The prefix must be a plain SQL identifier, not {self.prefix!r}."
            )
        if self.keep is not None and self.keep < 2:
            raise ValueError(
                "Keep at least two versions: the name moves only after a write."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse with a unique prefix in a ``temporary_folder``."""
        return cls(
            spark,
            temporary_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

    def schema_name(self, relation: Relation) -> str:
        """Return the catalog schema name for ``relation``'s layer."""
        return f"{self.prefix}_{relation.layer}"

    def sql_name(self, relation: Relation) -> str:
        """Return the schema-qualified name of ``relation``."""
        return f"{self.schema_name(relation)}.{relation.name}"

    def read(self, relation: Relation) -> DataFrame:
        """Read a published table or view from the catalog."""
        return self.spark.table(self.sql_name(relation))

    def publish(self, relation: Relation, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and return the published table."""
        return self.link(relation, self._storage(relation).write(df), df.schema)

    def publish_view(self, relation: Relation, query: str) -> None:
        """Create or replace a persistent view from a Spark SQL ``query``."""
        self._create_schema(relation)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(relation)} AS {query}")

    def export(
        self, name: str, df: DataFrame, output_dir: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet export for downstream tools, by default in ``exports/<name>``."""
        return export(df, output_dir or f"{self.root}/exports/{name}")

    def attach(self, relation: Relation) -> DataFrame:
        """Register and read a table written by an earlier session, with or without a metastore."""
        location = self._storage(relation).latest()
        if location is None:
            raise FileNotFoundError(
                f"{self.sql_name(relation)} has not been built in {self.root}."
            )
        return self.link(relation, location, self.spark.read.parquet(location).schema)

    def link(self, relation: Relation, location: str, schema: StructType) -> DataFrame:
        """Point an external table at the Parquet files in ``location``, without copying them.

        The table stays available unless its schema changes, which drops and recreates it.
        """
        table_name = self.sql_name(relation)
        location = qualify_path(self.spark, location)
        existing_schema = (
            self.spark.catalog.tableExists(table_name) and self.read(relation).schema
        )
        if existing_schema and existing_schema.simpleString() == schema.simpleString():
            self.spark.sql(f"ALTER TABLE {table_name} SET LOCATION ?", [location])
            return self.read(relation)
        if existing_schema:
            self.spark.sql(f"DROP TABLE {table_name}")
        self._create_schema(relation)
        return self.spark.catalog.createTable(
            table_name, location, "parquet", schema.toNullable()
        )

    def superseded(self, relation: Relation) -> list[str]:
        """Return the directories of a table's older versions, which its owner may delete."""
        return list(self._storage(relation).versions().values())[:-1]

    def _storage(self, relation: Relation) -> VersionedFolder:
        path = f"{self.root}/{relation.layer}/{relation.name}"
        return self._folders.setdefault(
            relation, VersionedFolder(self.spark, path, self.keep)
        )

    def _create_schema(self, relation: Relation) -> None:
        statement = (
            f"CREATE SCHEMA IF NOT EXISTS {self.schema_name(relation)} LOCATION ?"
        )
        self.spark.sql(
            statement, [qualify_path(self.spark, f"{self.root}/{relation.layer}")]
        )
