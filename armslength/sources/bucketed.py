"""Versioned, bucketed tables that Spark can join on the bucket key without shuffling them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from armslength.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    VersionedFolder,
    qualify_path,
    glob,
)


class BucketedFolder(VersionedFolder):
    """A ``VersionedFolder`` whose versions are Spark tables, bucketed and sorted by ``key``.

    The first write fixes the bucket count at the session's shuffle partition count and records it
    in the path. A version is registered in the catalog only temporarily, so no metastore is needed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        bucket_counts = [
            folder.rpartition("_")[2] for folder in glob(spark, f"{path}/buckets_*")
        ]
        self.buckets = int(
            min(bucket_counts, default=spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._schema, self._key = schema, key
        super().__init__(spark, qualify_path(spark, f"{path}/buckets_{self.buckets}"))

    def read(self, version_path: str) -> DataFrame:
        """Read a version as a table so that the planner can use its bucketing metadata."""
        with self._passing_table() as table_name:
            bucket_clause = f"CLUSTERED BY (`{self._key}`) INTO {self.buckets} BUCKETS"
            table_ddl = (
                f"{table_name} ({self._schema.toDDL()}) USING parquet {bucket_clause}"
            )
            self._spark.sql(f"CREATE TABLE {table_ddl} LOCATION ?", [version_path])
            return self._spark.table(table_name)

    def matching(
        self, version_path: str, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split a version into rows that match ``keys_df`` and rows that do not.

        Only ``keys_df`` is shuffled.
        """
        version_df = self.read(version_path)
        partitioned_keys_df = (
            keys_df.select(self._key).distinct().repartition(self.buckets, self._key)
        )
        return tuple(
            version_df.join(
                partitioned_keys_df.hint("shuffle_hash"), self._key, how
            ).select(*self._schema.names)
            for how in ("left_semi", "left_anti")
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.repartition(self.buckets, self._key).write
        with self._passing_table() as table_name:
            writer = writer.bucketBy(self.buckets, self._key).sortBy(self._key)
            writer.saveAsTable(
                table_name, "parquet", path=folder, **SUCCESS_MARKER_OPTIONS
            )

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a unique external table name and drop the table on exit, preserving its files."""
        table_name = f"armslength_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
