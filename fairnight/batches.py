"""Helpers for running this library's NumPy code on each partition's Arrow batches."""

import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairnight.execution import new_scratch_path
from fairnight.sources import files

_LIBRARY_ARCHIVE = "fairnight-library.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()

Columns = dict[str, object]


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's batches. It must yield dicts of the ``schema`` columns as arrays or lists."""
    with _SHIP_LIBRARY_LOCK:
        _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_batches(columns: Columns) -> list[pa.RecordBatch]:
        return pa.Table.from_pydict(columns, arrow_schema).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from itertools.chain.from_iterable(map(to_batches, work(batches)))
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. This process is long-lived, and the co-located JVM may need the memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once, so it does not have to be installed on them."""
    sc = spark.sparkContext
    if any(path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{new_scratch_path(spark, 'library')}/{_LIBRARY_ARCHIVE}"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(files.get_qualified_uri(spark, path))
