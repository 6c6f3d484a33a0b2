"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from armslength.operators.dedup import keep_first
from armslength.operators.skew import join_large
from armslength.sources.bucketed import BucketedFolder
from armslength.sources.storage import VersionedFolder, get_total_bytes
from armslength.sources.tables import conform_to_schema, read_folders

# Compact when pending batches reach this fraction of the snapshot size, or this count at any size.
COMPACTED_SHARE = 0.1
MAX_PENDING_BATCHES = 500

# Number of batches of history to retain for slow readers and replayed batches.
KEPT_HISTORY = 16

_INITIAL = -1


class KeyedTable:
    """A merge-on-read table that keeps the first row per key by ``order`` across all merges.

    Each merge writes only its own batch. Precedence depends on ``order`` rather than arrival time,
    so late, duplicate and out-of-order batches all produce the same table. Reads merge pending
    batches with the latest snapshot. Batches are compacted into a new snapshot once there are at
    least ``min_batches`` of them and they are large enough to justify rewriting the table.

    Snapshots are bucketed by the first key, so reads and lookups shuffle only the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[Column | str],
        min_batches: int = 16,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._order = order
        self._min_batches = min_batches
        self._batches = VersionedFolder(spark, f"{folder}/batches")
        self._snapshots = BucketedFolder(spark, f"{folder}/snapshots", schema, keys[0])

    def initialize(self, df: DataFrame) -> None:
        """Write ``df`` (one row per key) as the initial snapshot if no snapshot exists."""
        if not self._snapshots.versions():
            self._snapshots.write(conform_to_schema(df, self._schema), _INITIAL)

    def merge(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Deduplicate ``df`` by key, write it as one atomic batch and return the written rows.

        ``batch_no`` defaults to the next batch number. Explicit numbers must increase from 0 or
        replay an existing batch.
        """
        batch_path = self._batches.write(
            self._best(conform_to_schema(df, self._schema)), batch_no
        )
        if self._is_worth_compacting(self._min_batches):
            self.compact()
        return self._load(batch_path)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_path, batch_paths = self._parts()
        if not batch_paths:
            return self._load(snapshot_path)
        changes_df = self._load(*batch_paths.values())
        if snapshot_path is None:
            return self._best(changes_df)
        matched_df, unmatched_df = self._snapshots.matching(snapshot_path, changes_df)
        return self._best(changes_df.unionByName(matched_df)).unionByName(unmatched_df)

    def lookup(self, lookup_df: DataFrame, before: float = float("inf")) -> DataFrame:
        """Return the rows that match ``lookup_df`` on the first key column.

        Uses the table state immediately preceding batch number ``before``.
        """
        snapshot_path, batch_paths = self._parts(before)
        keys_df = lookup_df.select(self._keys[0]).distinct()
        matched_df = join_large(
            self._load(*batch_paths.values()), keys_df, keys_df.columns, "left_semi"
        )
        if snapshot_path is not None:
            matched_df = matched_df.unionByName(
                self._snapshots.matching(snapshot_path, keys_df)[0]
            )
        return self._best(matched_df).select(*self._schema.names)

    def compact(self) -> None:
        """Compact pending batches into a new snapshot so that reads become a plain scan."""
        batch_paths = self._parts()[1]
        if not batch_paths:
            return
        self._snapshots.write(self.read(), max(batch_paths))
        old_versions = [
            v
            for v in self._snapshots.versions()
            if v <= max(batch_paths) - KEPT_HISTORY
        ]
        if old_versions:
            self._snapshots.expire(before=old_versions[-1])
            self._batches.expire(before=old_versions[-1] + 1)

    def settle(self) -> None:
        """Compact if worthwhile, ignoring ``min_batches``. Call this before pausing merges."""
        if self._is_worth_compacting(min_batches=1):
            self.compact()

    def _is_worth_compacting(self, min_batches: int) -> bool:
        snapshot_path, batch_paths = self._parts()
        if len(batch_paths) < min_batches:
            return False
        if snapshot_path is None or len(batch_paths) >= MAX_PENDING_BATCHES:
            return True
        pending_bytes = get_total_bytes(self._spark, *batch_paths.values())
        return pending_bytes >= COMPACTED_SHARE * get_total_bytes(
            self._spark, snapshot_path
        )

    def _parts(self, before: float = float("inf")) -> tuple[str | None, dict[int, str]]:
        """Return the latest snapshot path and the paths of later batches, keyed by batch number."""
        snapshot_paths = {
            v: path for v, path in self._snapshots.versions().items() if v < before
        }
        snapshot_version = max(snapshot_paths, default=_INITIAL)
        batch_paths = {
            v: path
            for v, path in self._batches.versions().items()
            if snapshot_version < v < before
        }
        return snapshot_paths.get(snapshot_version), batch_paths

    def _best(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self._keys, self._order)

    def _load(self, *folders: str | None) -> DataFrame:
        return read_folders(self._spark, self._schema, *folders)
