"""Intermediate tables written to the shared directory so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from climatally.session import temporary_settings
from climatally.sources.tables import store_table
from climatally.workspace import resolve_output_folder

Store = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ENCLOSING_STORE: ContextVar[Store | None] = ContextVar("enclosing_store", default=None)


def stored(rows: DataFrame) -> DataFrame:
    """Write `rows` to a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    if store := _ENCLOSING_STORE.get():
        return store(rows)
    return _store(rows, resolve_output_folder(rows.sparkSession, None))


def store_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], store: Store = stored
) -> DataFrame:
    """Persist the result of `compute`, then delete the intermediate tables it wrote via `stored`."""
    with scratch_tables(spark) as scratch_store:
        token = _ENCLOSING_STORE.set(scratch_store)
        try:
            result_df = compute()
        finally:
            _ENCLOSING_STORE.reset(token)
        return store(result_df)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted on exit."""
    with scratch_folder(spark) as scratch_dir:
        yield lambda rows: _store(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the shared directory and delete it on exit."""
    scratch_dir = resolve_output_folder(spark, None)
    try:
        yield scratch_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _store(rows: DataFrame, path: str) -> DataFrame:
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return store_table(rows, path)
