"""Utilities for writing to shared storage that all executors can access.

Every write goes to a new directory, so a job that fails midway leaves the last good data intact.
Only directories created by the current process are ever deleted.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_scoped_temp_paths: ContextVar[list[tuple[JavaObject, JavaObject]]] = ContextVar(
    "scoped_steps"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_checkpoint_dir(context)


@functools.cache
def _get_local_checkpoint_dir(context: SparkContext) -> str:
    """Return a fallback checkpoint directory for local mode, deleted when the JVM exits."""
    checkpoint_dir = Path(tempfile.mkdtemp(prefix="armslength-")).as_uri()
    fs, path = resolve_hadoop_path(context, checkpoint_dir)
    fs.deleteOnExit(path)
    return checkpoint_dir


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate data under the checkpoint directory.

    It is deleted when the enclosing ``temporary_steps`` block exits, or at application shutdown if
    there is no such block.
    """
    app_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/armslength-{spark.sparkContext.applicationId}"
    temp_dir = f"{app_dir}/{prefix}-{uuid.uuid4().hex}"
    fs, path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    temp_paths = _scoped_temp_paths.get(None)
    if temp_paths is None:
        fs.deleteOnExit(path)
    else:
        temp_paths.append((fs, path))
    return f"{temp_dir}/data"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in a ``temporary_folder`` and read it back, truncating its lineage.

    The data survives executor loss. Unlike a row-based checkpoint, Parquet also allows downstream
    column pruning and gives the planner accurate size statistics.
    """
    temp_dir = temporary_folder(df.sparkSession, "step")
    df.write.parquet(temp_dir)
    return df.sparkSession.read.schema(df.schema).parquet(temp_dir)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete data materialized in this block on exit. The job's output must not depend on it."""
    temp_paths: list[tuple[JavaObject, JavaObject]] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for fs, path in temp_paths:
            fs.delete(path, True)


class VersionedFolder:
    """Versioned Parquet directories under ``path``, each visible only once committed.

    If a version is written again, such as when a stream replays a batch, the first committed write
    is used. With ``keep``, each write expires versions at least that many numbers behind it.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None) -> None:
        if set(path) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read {path!r} as a pattern, not as a folder."
            )
        self.path = path
        self._spark = spark
        self._keep = keep
        self._own_writes: dict[str, int] = {}

    def versions(self) -> dict[int, str]:
        """Map each committed version to its directory, in ascending version order."""
        committed: dict[int, str] = {}
        for marker in self._glob("v*/_SUCCESS"):
            directory = marker.removesuffix("/_SUCCESS")
            version = directory.rpartition("/v")[2].partition("_")[0]
            committed.setdefault(int(version), directory)
        return dict(sorted(committed.items()))

    def latest(self, before: float = float("inf")) -> str | None:
        """Return the directory of the latest committed version below ``before``, or None."""
        directories = [
            directory
            for version, directory in self.versions().items()
            if version < before
        ]
        return directories[-1] if directories else None

    def write(self, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as ``version`` (default: the next) and return that version's directory."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        directory = self._next_attempt(version)
        self._save(df, directory)
        self._own_writes[directory] = version
        if self._keep is not None:
            self.expire(before=version - self._keep + 1)
        return self.versions()[version]

    def mark(self, version: int) -> None:
        """Mark ``version`` as committed without writing any rows."""
        fs, marker = resolve_hadoop_path(
            self._spark, f"{self._next_attempt(version)}/_SUCCESS"
        )
        fs.create(marker, False).close()

    def expire(self, before: int) -> None:
        """Delete versions below ``before``, but only those written by this instance."""
        for directory in [
            directory
            for directory, version in self._own_writes.items()
            if version < before
        ]:
            fs, path = resolve_hadoop_path(self._spark, directory)
            fs.delete(path, True)
            del self._own_writes[directory]

    def _save(self, df: DataFrame, directory: str) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(directory)

    def _next_attempt(self, version: int) -> str:
        attempts = [
            int(directory.rpartition("_")[2])
            for directory in self._glob(f"v{version}_*")
        ]
        return f"{self.path}/v{version}_{max(attempts, default=-1) + 1:04d}"

    def _glob(self, pattern: str) -> list[str]:
        return glob(self._spark, f"{self.path}/{pattern}")


def export(df: DataFrame, output_dir: str) -> DataFrame:
    """Export ``df`` to ``output_dir`` as plain Parquet files, replacing any previous export.

    The directory is never cleared, so unrelated files are preserved. Rows are written to a staging
    directory, then each part file is renamed to a fixed export name. Leftover export files are
    overwritten with empty Parquet files. Replacement is atomic per file, not across files.
    """
    spark = df.sparkSession
    staging_dir = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    try:
        df.write.parquet(f"{staging_dir}/0")
        parts = [hadoop.Path(part) for part in glob(spark, f"{staging_dir}/0/part-*")]
        if len(parts) < (
            num_existing := len(glob(spark, f"{output_dir}/export-*.parquet"))
        ):
            df.limit(0).write.parquet(f"{staging_dir}/1")
            (empty_part,) = map(hadoop.Path, glob(spark, f"{staging_dir}/1/part-*"))
            while len(parts) < num_existing:
                parts.append(hadoop.Path(f"{staging_dir}/empty-{len(parts)}"))
                hadoop.FileUtil.copy(fs, empty_part, fs, parts[-1], False, hadoop_conf)
        context = hadoop.FileContext.getFileContext(fs.getUri(), hadoop_conf)
        for idx, part in enumerate(parts):
            context.rename(
                part,
                hadoop.Path(f"{output_dir}/export-{idx:05d}.parquet"),
                rename_options,
            )
    finally:
        fs.delete(staging_path, True)
    return spark.read.schema(df.schema).parquet(
        output_dir, pathGlobFilter="export-*.parquet"
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths matching ``pattern``."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def create_folder(spark: SparkSession, location: str) -> str:
    """Create a directory and return its fully qualified path. Fail if the path already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    return qualify_path(spark, location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path including its scheme."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_total_bytes(spark: SparkSession, *directories: str) -> int:
    """Return the total size in bytes of all files in ``directories``."""
    resolved_paths = (
        resolve_hadoop_path(spark, directory) for directory in directories
    )
    return sum(fs.getContentSummary(path).getLength() for fs, path in resolved_paths)


def resolve_hadoop_path(
    spark: SparkSession | SparkContext, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
