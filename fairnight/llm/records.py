"""Shuffle many small records as compressed blocks, at a fraction of the size and cost of one row per record."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairnight.batches import Columns, map_partitions
from fairnight.llm.arrays import find_run_starts

# A structured array of records and the destination bucket id of each record.
BucketedRecords = tuple[np.ndarray, np.ndarray]


def shuffle_records(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[BucketedRecords]],
    reduce_fn: Callable[[np.ndarray], Columns],
    *,
    dtype: np.dtype,
    tasks: int,
    schema: str,
) -> DataFrame:
    """Map each partition to records with ``map_fn``, shuffle them, and reduce each bucket to columns with ``reduce_fn``.

    Buckets are assigned round-robin to ``tasks`` partitions. Each task loads one whole bucket into memory at a time,
    so the caller must keep buckets small.
    """

    def map_and_compress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for records, bucket_ids in map_fn(batches):
            order = np.argsort(bucket_ids, kind="stable")
            starts = find_run_starts(bucket_ids[order])
            blocks = np.split(records[order], starts)[1:]
            payloads = list(map(_compress, blocks))
            yield {
                "bucket": bucket_ids[order[starts]],
                "size": list(map(len, blocks)),
                "content": payloads,
            }

    def decompress_and_reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for _, bucket_blocks in itertools.groupby(
            blocks, lambda block: block["bucket"]
        ):
            buffers = (
                _decompress(block["content"], block["size"], dtype)
                for block in bucket_blocks
            )
            yield reduce_fn(np.frombuffer(b"".join(buffers), dtype))

    blocks = map_partitions(
        df, map_and_compress, "bucket int, size int, content binary"
    )
    return map_partitions(
        blocks.repartitionById(tasks, "bucket").sortWithinPartitions("bucket"),
        decompress_and_reduce,
        schema,
    )


def _compress(records: np.ndarray) -> bytes:
    """Byte-shuffle the records and compress them with zstd. Grouping bytes by position puts similar values together."""
    return pa.compress(
        records.view(np.uint8).reshape(len(records), -1).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress(payload: bytes, size: int, dtype: np.dtype) -> bytes:
    return (
        np.frombuffer(pa.decompress(payload, size * dtype.itemsize, "zstd"), np.uint8)
        .reshape(-1, size)
        .T.tobytes()
    )
