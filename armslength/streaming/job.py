"""Base classes and deduplication helpers for streaming jobs."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from armslength.functions import kernels
from armslength.sources.keyed_table import KeyedTable
from armslength.sources.storage import VersionedFolder, exists, temporary_steps
from armslength.sources.tables import read_folders

# Number of versions to retain for tables that are replaced on every batch.
RETAINED_VERSIONS = 20


def deduplicate_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the batch where it first appears. Requires output mode 'update'.

    ``dropDuplicates`` would send all duplicates of a row to one task; partial aggregation combines
    them before the shuffle. All rows in a batch share its timestamp, even on replay, so a key is
    new as long as its minimum and maximum timestamps are equal.
    """
    value_cols = [name for name in stream_df.columns if name != key]
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(key)
        .agg(
            F.min(struct(*value_cols)).alias("row"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(key, "row.*")
    )


def drop_exact_duplicates(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream where rows sharing a ``key`` are identical. State holds only the keys.

    Map-side deduplication before the shuffle avoids skew from heavily duplicated keys.
    """
    locally_deduped_df = stream_df.mapInArrow(
        partial(kernels.first_of_each, key), stream_df.schema
    )
    return locally_deduped_df.dropDuplicates([key])


class StreamJob(ABC):
    """Base class for jobs that maintain a table in ``job_dir`` without dropping late data.

    Spark replays an unfinished batch from its checkpoint with the same batch ID, and ``store``
    versions its output by that ID. A job restarted on the same directory therefore resumes without
    losing or duplicating rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark, self.folder = spark, job_dir
        self._started = VersionedFolder(spark, f"{job_dir}/started")
        self.keyed_tables: list[KeyedTable] = []

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows passed to ``store`` in each batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of ``changes`` to the stored table. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored table as of the last completed batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's writer for ``stream_df``, ready for a trigger and ``start()``."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        if self._started.versions() and not exists(
            self.spark, f"{checkpoint_dir}/offsets"
        ):
            raise RuntimeError(
                f"{checkpoint_dir} is gone, so new batches would be taken for stored ones. "
                "Restore it, or start the job in a new folder."
            )
        return (
            self.changes(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(self._process)
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, compact the ``keyed_tables``, and return the stored table."""
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        for table in self.keyed_tables:
            table.settle()
        return self.read()

    @temporary_steps()
    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self._started.mark(batch_id)
        self.store(batch_df, batch_id)

    def _replaced_table(self, name: str) -> VersionedFolder:
        """Return storage for a snapshot table, where each version replaces the previous one."""
        return VersionedFolder(self.spark, f"{self.folder}/{name}", RETAINED_VERSIONS)

    def _appended_table(self, name: str) -> VersionedFolder:
        """Return storage for an append-only table, read as the union of all its versions."""
        return VersionedFolder(self.spark, f"{self.folder}/{name}")


class TotalsJob(StreamJob):
    """Base class for jobs that maintain running totals per key."""

    output_mode = "update"

    keys: StructType
    sums: StructType

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._totals = self._replaced_table("totals")

    @abstractmethod
    def entries(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows a batch adds to the totals, with the ``keys`` and ``sums`` columns."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = self._read_totals(before=batch_id).unionByName(
            self.entries(batch_df)
        )
        totals_df = combined_df.groupBy(*self.keys.names).agg(
            *[F.sum(c).alias(c) for c in self.sums.names]
        )
        self._totals.write(totals_df, batch_id)

    def read(self) -> DataFrame:
        return self._read_totals()

    def _read_totals(self, before: float = float("inf")) -> DataFrame:
        schema = StructType([*self.keys, *self.sums])
        return read_folders(self.spark, schema, self._totals.latest(before))
