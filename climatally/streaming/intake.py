"""Stateless streaming jobs that ingest export lines and ledger corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from climatally.plans.intake.exports import (
    LANDING_PARTITION_COLUMNS,
    LandingTables,
    classify_lines,
)
from climatally.plans.revisions.corrections import StoredLedger
from climatally.sources.tables import Source, read_table
from climatally.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Continuously ingest export lines; the result is one load receipt per file.

    Valid rows are appended to the typed table and rejected lines to the quarantine. One file sink
    commits both, so the receipts always reconcile, even when a file spans several micro-batches.
    """

    table = "ledger_export_lines"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.landing = LandingTables(spark, out_dir)

    def result(self) -> DataFrame:
        return self.landing.receipts()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            classify_lines(stream_df)
            .writeStream.format("parquet")
            .partitionBy(*LANDING_PARTITION_COLUMNS)
        )
        return writer.option("path", self.landing.path)


class CorrectionsMerge(StreamJob):
    """Continuously merge corrections into a stored copy of the ledger in `source`.

    Each batch is only appended to a log, which makes it visible to readers (merge-on-read).
    Compaction rewrites whole years and is expensive, so it runs every `fold_every` batches and at
    the end of `catch_up`. The result is each corrected entry's latest correction and its effect.
    """

    table = "ledger_corrections"

    def __init__(
        self, spark: SparkSession, out_dir: str, source: Source, fold_every: int = 100
    ) -> None:
        super().__init__(spark, out_dir)
        self._source = source
        self._fold_every = fold_every
        self.ledger = StoredLedger(spark, out_dir)

    def result(self) -> DataFrame:
        return self.ledger.effects()

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        self.ledger.fold()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self.ledger.create_if_absent(read_table(self.spark, self._source, "aid_ledger"))
        return stream_df.writeStream.foreachBatch(self._store)

    def _store(self, corrections_df: DataFrame, batch_id: int) -> None:
        self.ledger.record(corrections_df, batch_id)
        if (batch_id + 1) % self._fold_every == 0:
            self.ledger.fold()
