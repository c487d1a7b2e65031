"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from fairnight.batches import Columns, map_partitions, release_memory
from fairnight.llm.arrays import find_run_starts

# Process text in slices of about this size to keep NumPy's temporary arrays small and cache-friendly.
SLICE_BYTES = 1 << 20

T = TypeVar("T")


def map_slices(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to each slice of about ``max_bytes`` of text."""
    return map_partitions(
        df, lambda batches: map(work, slice_batches(batches, max_bytes)), schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each slice holds at most ``max_bytes`` of text, excluding its last row."""
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = find_run_starts((np.cumsum(row_sizes) - row_sizes) // max_bytes)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def batch_by_size(
    items: Iterable[T], size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items until their total size reaches ``target_size``. The last batch may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


@contextmanager
def broadcasting(spark: SparkSession, value: T) -> Iterator[Broadcast[T]]:
    """Broadcast a value of bounded size for jobs run inside the ``with`` block, and destroy it on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def release_session_memory(spark: SparkSession) -> None:
    """Release unused memory in both this process (see ``release_memory``) and the session's JVM.

    JIT-compiling the planner code for many different queries leaves the JVM's native allocator holding hundreds of
    megabytes of freed memory. JVMs that do not support trimming the native heap are left unchanged.
    """
    gc.collect()
    release_memory()
    java = spark._jvm.java
    arguments = spark.sparkContext._gateway.new_array(java.lang.Object, 4)
    arguments[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is not accessible, so invoke it through the public interface.
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
