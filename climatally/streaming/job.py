"""Base class for streaming jobs: input table, output directory and checkpoint recovery."""

import threading
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from climatally.session import temporary_settings
from climatally.sources.schemas import SCHEMAS

# Prevents jobs started from different threads from picking up each other's session settings.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A Structured Streaming job that writes to persistent tables.

    The tables and the checkpoint are both stored in `out_dir`. A job restarted on the same
    directory resumes from the checkpoint without losing or duplicating rows.
    """

    # The input table and the columns the job uses. Columns are selected up front because Spark
    # cannot prune columns through a foreachBatch function.
    table: ClassVar[str]
    columns: ClassVar[tuple[str, ...]] = ("*",)

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark = spark
        self.folder = out_dir

    def watch(self, input_dir: str, files_per_batch: int = 1000) -> DataFrame:
        """Read Parquet files arriving in `input_dir` as a stream with the declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df.select(*self.columns)).trigger(**trigger)
        # The query copies the session settings at startup, so they can be restored afterwards.
        with _START_LOCK, temporary_settings(
            stream_df.sparkSession, self._state_settings()
        ):
            return writer.start(checkpointLocation=f"{self.folder}/_checkpoint")

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored result."""

    def _state_settings(self) -> dict[str, str]:
        """Return the state store settings. Spark fixes them when the job first starts."""
        return {}

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer configured with its sink."""
