"""Run NumPy code over Arrow batches on the executors, in slices of bounded size."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from climatally.llm.arrays import iter_chunk_ranges
from climatally.sources.files import Folder
from climatally.workspace import resolve_output_folder

Batches = Iterable[pa.RecordBatch]

# A slice's intermediate arrays use tens of times as much memory as its text.
SLICE_BYTES = 1 << 19

# Spark defaults to 64 MB per batch, and the JVM and each Python worker hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

_PACKAGE = Path(__file__).resolve().parents[1]
_INITIALISED_CONTEXTS = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this library available on the executors first."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # The worker is reused and may stay alive through stages in which only the JVM needs memory.
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `column`. Rows are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        for start, end in iter_chunk_ranges(lengths, target_bytes):
            yield batch.slice(start, end - start)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, so they need not install it.

    Also configure a small Arrow batch size, unless the session already sets one.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _INITIALISED_CONTEXTS or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = resolve_output_folder(spark, None)
    archive_name = f"{folder.rpartition('/')[2]}.zip"
    Folder(spark, folder).add_bytes(archive_name, buffer.getvalue())
    sc.addPyFile(f"{folder}/{archive_name}")
    _INITIALISED_CONTEXTS.add(sc)
