"""Exact running sums, persisted across micro-batches without rounding."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from climatally.sources.versions import VersionedTable


class MissingBatchesError(RuntimeError):
    """Raised when the checkpoint is ahead of the stored sums, so continuing would lose rows."""


class RunningSums:
    """A persistent table of exact accumulators that applies each micro-batch exactly once.

    `merge_fn` combines the accumulators of a group (see `climatally.operators.exact_sums`). There
    is no intermediate rounding, so the sums do not depend on batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._path = path
        self._table = VersionedTable(spark, path)
        self._merge = merge_fn

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, meaning it is being replayed."""
        return self._table.includes_batch(batch_id)

    def add(self, accumulators: DataFrame, batch_id: int) -> None:
        """Merge in the next batch's accumulators. Skip replayed batches without evaluating them."""
        if self.includes_batch(batch_id):
            return
        if not self.includes_batch(batch_id - 1):
            raise MissingBatchesError(
                f"the sums at {self._path} lack batches before number {batch_id}"
            )
        if self._table.version:
            accumulators = accumulators.unionByName(self._table.read())
        self._table.replace(self._merge(accumulators), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the merged accumulators of all committed batches."""
        return self._table.read()
