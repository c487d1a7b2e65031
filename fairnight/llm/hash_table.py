"""A distributed lookup table of any size from 64-bit keys to numbers, stored as shards of sorted hash arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from fairnight.batches import Columns, map_partitions, release_memory
from fairnight.execution import checkpoint, row_count, estimate_task_count, union_all
from fairnight.llm.arrays import change_mask, to_list_array, find_run_starts
from fairnight.llm.hashing import mix64
from fairnight.llm.tasks import broadcasting, map_slices

# Maximum number of entries to broadcast per table. Each entry takes 12 bytes.
BROADCAST_ENTRIES = 8_000_000
SHARD_ENTRIES = 250_000
# Bytes of text whose lookups are batched together. Larger blocks deduplicate more keys.
BLOCK_BYTES = 2 << 20
# Each task handles roughly this many blocks' worth of lookup requests.
TASK_BLOCKS = 16

# Takes keys and a default, and returns the value for each key.
Lookup = Callable[[np.ndarray, float], np.ndarray]
KeyExtractor = Callable[[pa.RecordBatch], Iterable[np.ndarray]]
BatchProcessor = Callable[[pa.RecordBatch, Lookup], Columns]


class SortedArrays(NamedTuple):
    """Some or all entries of a table, sorted by hash. Distinct keys never collide."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Self:
        """Flatten the ``hashes`` and ``values`` list columns of any number of rows and sort the entries by hash."""
        hashes, values = (
            pc.list_flatten(rows[name]).to_numpy() for name in cls._fields
        )
        order = np.argsort(hashes, kind="stable")
        return cls(hashes[order], values[order])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hashes that are present, and their values."""
        indices = np.searchsorted(self.hashes, hashes)
        is_present = indices < len(self.hashes)
        is_present[is_present] = self.hashes[indices[is_present]] == hashes[is_present]
        return is_present, self.values[indices[is_present]]

    def lookup(self, keys: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``default`` if missing. Searches in hash order for CPU cache locality."""
        hashes = _compute_hashes(keys)
        order = np.argsort(hashes)
        is_present, values = self.find(hashes[order])
        result = np.full(len(keys), default, np.float64)
        result[order[is_present]] = values
        return result


@dataclass(frozen=True)
class HashTable:
    """A persisted lookup table. Each row of ``shards`` holds the sorted ``hashes`` and ``values`` of one ``shard``.

    ``by_use`` lists the entry indices in descending order of lookup frequency.
    """

    shards: DataFrame
    shard_count: int
    size: int

    @classmethod
    def build(cls, entries: DataFrame, max_entries: int, folder: str) -> Self:
        """Build a table in a new folder from at most ``max_entries`` rows, each with a unique ``key`` and a ``value``.

        An optional ``uses`` column gives the frequency of each key. It affects only lookup performance.
        """
        shard_count = max_entries // SHARD_ENTRIES + 1
        frequency_expr = "uses" if "uses" in entries.columns else "0"
        entries = entries.selectExpr(
            "key", "float(value) AS value", f"float({frequency_expr}) AS uses"
        )
        hashed = map_slices(
            entries, _hash_entries, "hash bigint, value float, uses float"
        )
        partitioned = hashed.withColumn(
            "shard", pmod("hash", lit(shard_count))
        ).repartition("shard")
        schema = (
            "shard bigint, hashes array<bigint>, values array<float>, by_use array<int>"
        )
        shards = map_partitions(
            partitioned.sortWithinPartitions("shard"), _pack_shards, schema
        )
        shards.selectExpr(
            "*", "size(hashes) AS size", f"{shard_count} AS shard_count"
        ).write.parquet(folder)
        return cls.open(entries.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load a previously built table from ``folder``."""
        shards = spark.read.parquet(folder)
        shard_count, size = shards.agg(F.max("shard_count"), F.sum("size")).first()
        return cls(
            shards.select("shard", *SortedArrays._fields, "by_use"),
            shard_count or 1,
            size or 0,
        )

    def apply(
        self, rows: DataFrame, keys: KeyExtractor, work: BatchProcessor, schema: str
    ) -> DataFrame:
        """Eagerly run ``work`` on blocks of ``rows``. It may look up any key that ``keys`` extracts from the block.

        The ``head`` is broadcast for the duration of the call. If it is not the whole table, each block requests its
        remaining keys from the shards and is processed once the responses arrive. Both paths give the same result.
        """
        with broadcasting(rows.sparkSession, self.head()) as head:
            release_memory()
            if self.size <= BROADCAST_ENTRIES:
                return checkpoint(
                    map_slices(
                        rows,
                        lambda block: work(block, head.value.lookup),
                        schema,
                        BLOCK_BYTES,
                    )
                )

            blocks = map_slices(rows, _serialize_block, "content binary", BLOCK_BYTES)
            blocks = checkpoint(
                blocks.withColumn("block", monotonically_increasing_id())
            )
            responses = self.answers(
                blocks, partial(_keys_missing_from_head, keys=keys, head=head)
            )
            partitioned_by_block = union_all([blocks, responses]).repartition(
                estimate_task_count(blocks), "block"
            )
            process_partition = partial(_process_blocks, work=work, head=head)
            return checkpoint(
                map_partitions(
                    partitioned_by_block.sortWithinPartitions("block"),
                    process_partition,
                    schema,
                )
            )

    def head(self) -> SortedArrays:
        """Collect up to ``BROADCAST_ENTRIES`` entries: the whole table if it fits, otherwise each shard's most used."""
        shards = self.shards.select(*SortedArrays._fields)
        if self.size > BROADCAST_ENTRIES:
            indices_expr = f"array_sort(slice(by_use, 1, {max(BROADCAST_ENTRIES // self.shard_count, 0)}))"
            shards = self.shards.selectExpr(
                *(
                    f"transform({indices_expr}, i -> {name}[i]) {name}"
                    for name in shards.columns
                )
            )
        return SortedArrays.of(shards.toArrow())

    def answers(self, blocks: DataFrame, keys: KeyExtractor) -> DataFrame:
        """Fetch the entries requested by each materialized block.

        Blocks are hashed into salt buckets (``lane``), each with its own replica of every shard. The task count
        therefore scales with the corpus, while the number of lookups per task does not.
        """
        replica_count = row_count(blocks) // (TASK_BLOCKS * self.shard_count) + 1
        emit_requests = partial(
            _emit_lookup_requests, keys=keys, shard_count=self.shard_count
        )
        requests = map_partitions(
            blocks, emit_requests, "block bigint, shard bigint, hashes array<bigint>"
        )
        requests = requests.withColumn(
            "lane", pmod(F.hash("block"), lit(replica_count))
        )
        replicas = self.shards.drop("by_use").withColumn(
            "lane", explode(sequence(lit(0), lit(replica_count - 1)))
        )
        partition_id = expr(f"int(shard * {replica_count} + lane)")
        partitioned_by_shard = union_all([replicas, requests]).repartitionById(
            self.shard_count * replica_count, partition_id
        )
        schema = "block bigint, hashes array<bigint>, values array<float>"
        return map_partitions(
            partitioned_by_shard.sortWithinPartitions("shard", "block"),
            _resolve_lookup_requests,
            schema,
        )


def _compute_hashes(keys: np.ndarray) -> np.ndarray:
    return mix64(keys).view(np.int64)


def _hash_entries(entries: pa.RecordBatch) -> Columns:
    return {
        "hash": _compute_hashes(entries["key"].to_numpy()),
        "value": entries["value"],
        "uses": entries["uses"],
    }


def _iter_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Yield each group of consecutive rows with the same value in ``column``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts = find_run_starts(batch[column].to_numpy())
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            if pending and pending[0][column][0] != batch[column][start]:
                yield pa.Table.from_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.Table.from_batches(pending)


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for shard in _iter_groups(batches, "shard"):
        hashes = shard["hash"].to_numpy()
        values = shard["value"].to_numpy()
        order = np.argsort(hashes)
        frequency_order = np.argsort(
            -shard["uses"].to_numpy()[order], kind="stable"
        ).astype(np.int32)
        yield {
            "shard": shard["shard"][:1],
            "hashes": [hashes[order]],
            "values": [values[order]],
            "by_use": [frequency_order],
        }


def _serialize_block(block: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write_batch(block)
    return {"content": [sink.getvalue().to_pybytes()]}


def _deserialize_block(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_buffer()).read_next_batch()


def _keys_missing_from_head(
    block: pa.RecordBatch, keys: KeyExtractor, head: Broadcast[SortedArrays]
) -> Iterator[np.ndarray]:
    return (
        key_array[np.isnan(head.value.lookup(key_array, np.nan))]
        for key_array in keys(block)
    )


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], keys: KeyExtractor, shard_count: int
) -> Iterator[Columns]:
    for batch in batches:
        for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
            hashes = np.sort(
                np.concatenate(
                    [
                        _compute_hashes(key_array)
                        for key_array in keys(_deserialize_block(content))
                    ]
                )
            )
            hashes = hashes[change_mask(hashes)]
            hashes = hashes[np.argsort(hashes % shard_count, kind="stable")]
            starts = find_run_starts(hashes % shard_count)
            hashes_by_shard = to_list_array(hashes, np.append(starts, len(hashes)))
            yield {
                "block": [block_id] * len(starts),
                "shard": hashes[starts] % shard_count,
                "hashes": hashes_by_shard,
            }


def _resolve_lookup_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Resolve lookup requests against the partition's shard.

    The shard's data row has a null ``block``, so it sorts before the requests. An empty shard has no data row.
    """
    shard = SortedArrays(np.empty(0, np.int64), np.empty(0, np.float32))
    for batch in batches:
        responses: dict[str, list] = {"block": [], "hashes": [], "values": []}
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            if block_id is None:
                shard = SortedArrays.of(batch.slice(row_index, 1))
                continue
            requested_hashes = batch["hashes"][row_index].values.to_numpy()
            is_present, values = shard.find(requested_hashes)
            for name, value in zip(
                responses, (block_id, requested_hashes[is_present], values)
            ):
                responses[name].append(value)
        yield responses


def _process_blocks(
    batches: Iterator[pa.RecordBatch],
    work: BatchProcessor,
    head: Broadcast[SortedArrays],
) -> Iterator[Columns]:
    for block_rows in _iter_groups(batches, "block"):
        yield work(
            _deserialize_block(block_rows["content"].drop_null()[0]),
            partial(_lookup_head_and_tail, head.value, SortedArrays.of(block_rows)),
        )


def _lookup_head_and_tail(
    head: SortedArrays, tail: SortedArrays, keys: np.ndarray, default: float
) -> np.ndarray:
    return tail.lookup(keys, head.lookup(keys, default))
