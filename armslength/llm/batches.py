"""Helpers for running NumPy code in Spark tasks: per-text UDFs, block mapping and aggregation."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat_ws, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

BLOCK_BYTES = 4 << 20
FAN_IN = 32

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def whole_text(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(concat_ws("", column))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BLOCK_BYTES``, unless the session already configures a size.

    Spark's default is sized for numeric rows. With long texts it inflates both Python worker
    memory and JVM native memory, and neither is released afterwards.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BLOCK_BYTES)


def iter_block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices covering about ``size`` bytes of text each, to bound task memory."""
    lengths = pc.binary_length(texts).to_numpy()
    block_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def apply_text_udf(
    func: Callable[[pa.Array], Iterable], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must yield one ``return_type`` value per text in a block."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_blocks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(list(func(texts[rows])), arrow_type)
            for rows in iter_block_slices(texts)
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer does not repeat the call in every filter on its result.
    return arrow_udf(process_blocks, spark_type).asNondeterministic()(whole_text(text))


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` over blocks sized by the ``text`` column, which must not be null."""
    limit_arrow_batch_size(df.sparkSession)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[rows]
            for batch in batches
            for rows in iter_block_slices(batch["text"])
        )

    return df.mapInArrow(process_blocks, schema)


def sum_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the results of ``summarize`` over all batches of ``df``, which should be materialized.

    Each partition produces one array. These are combined by tree aggregation, so that no process
    receives more than about ``FAN_IN`` of them.
    """

    def sum_partition(
        batch_func: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_func, batches), np.zeros(shape))
        yield pa.record_batch({"total": [total.tobytes()]})

    def merge_totals(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        arrays = (
            np.frombuffer(total.as_py()).reshape(shape) for total in batch["total"]
        )
        return sum(arrays, np.zeros(shape))

    limit_arrow_batch_size(df.sparkSession)
    totals = df.mapInArrow(partial(sum_partition, summarize), "total BINARY")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        totals = totals.repartition(num_partitions).mapInArrow(
            partial(sum_partition, merge_totals), "total BINARY"
        )
    return merge_totals(totals.toArrow())


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class code, using cloudpickle as UDFs do."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of numeric arrays of length ``width`` to a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)
