"""Read a stored table as a stream, to backfill a streaming job from history."""

import math

from pyspark.sql import DataFrame, SparkSession

from armslength.sources.storage import temporary_folder
from armslength.sources.tables import SCHEMAS, read_table, table_path


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Stream an input table with its declared schema, in roughly ``num_batches`` micro-batches.

    Micro-batches consist of whole files. A table with enough files is streamed in place; otherwise
    it is first rewritten as smaller files in a temporary directory.
    """
    df = read_table(spark, data_dir, name)
    source_path = table_path(data_dir, name)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        source_path = temporary_folder(spark, f"replay-{name}")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(source_path)
        num_files = len(
            spark.read.schema(SCHEMAS[name]).parquet(source_path).inputFiles()
        )
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option(
        "maxFilesPerTrigger", max(1, round(num_files / num_batches))
    ).parquet(source_path)
