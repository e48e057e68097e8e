"""Climate payments and repayments by booking month, from a stream with at-least-once delivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from climatally.functions import scopes
from climatally.functions.markers import climate_aid_mnok, is_marked
from climatally.operators.exact_sums import (
    build_accumulators,
    merge,
    finalize_accumulators,
)
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.schemas import CLIMATE_AID_COLUMNS
from climatally.sources.versions import VersionedTable
from climatally.streaming.job import StreamJob
from climatally.streaming.running_sums import RunningSums

_GROUP_KEY = ("booking_month", "extending_agency")
_MEASURES = ("entry_count", "paid_mnok", "repaid_mnok")
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class MonthlyBookings(StreamJob):
    """Deduplicate entries and aggregate climate aid paid and repaid by agency and booking month.

    Duplicates can arrive arbitrarily late, so the job tracks every marked entry. That state grows
    with the ledger and is stored on disk in RocksDB; the cost of a batch depends only on the batch.
    `state_partitions` cannot change after the first run, so size it for the expected data volume.
    Amounts are summed exactly and rounded once, so they are bit-identical regardless of batching.
    """

    table = "aid_ledger"
    columns = ("entry_id", "booked_at", "extending_agency", *CLIMATE_AID_COLUMNS)

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        policy: Policy = STANDARD_POLICY,
        state_partitions: int = 200,
    ) -> None:
        super().__init__(spark, out_dir)
        self._policy = policy
        self._state_partitions = state_partitions
        self._sums = RunningSums(
            spark, f"{out_dir}/sums", partial(merge, by=_GROUP_KEY)
        )
        self._months = VersionedTable(spark, f"{out_dir}/monthly_bookings")

    def result(self) -> DataFrame:
        return self._months.read()

    def _state_settings(self) -> dict[str, str]:
        return {
            **_ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": str(self._state_partitions),
        }

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        in_scope = (
            scopes.official_aid(self._policy) & is_marked() & isnotnull("booked_at")
        )
        entries_df = stream_df.filter(in_scope).select(
            "entry_id",
            trunc("booked_at", "month").alias("booking_month"),
            "extending_agency",
            climate_aid_mnok(self._policy).alias("aid_mnok"),
        )
        writer = with_occurrence_counts(entries_df, "entry_id").writeStream
        return writer.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sums.includes_batch(batch_id):
            # A replayed batch is already in the sums, but must still run to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        measure_exprs = (
            lit(1),
            greatest("aid_mnok", lit(0.0)),
            least("aid_mnok", lit(0.0)),
        )
        new_df = get_first_occurrences(batch_df, "entry_id")
        self._sums.add(
            build_accumulators(new_df, _GROUP_KEY, dict(zip(_MEASURES, measure_exprs))),
            batch_id,
        )
        monthly_df = finalize_accumulators(self._sums.read(), _GROUP_KEY, _MEASURES)
        result_df = monthly_df.withColumn(
            "entry_count", col("entry_count").cast("long")
        )
        self._months.replace(result_df, batch_id=batch_id)


def with_occurrence_counts(stream_df: DataFrame, key: str) -> DataFrame:
    """Union the stream with one row per key holding its running occurrence count, `sightings`.

    Intended for update output mode. `dropDuplicates` would shuffle all duplicates of a row to one
    task, whereas an aggregation combines them map-side. The state holds one count per key.
    """
    counts_df = stream_df.groupBy(key).agg(count("*").alias("sightings"))
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


def get_first_occurrences(batch_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key first seen in this micro-batch of `with_occurrence_counts`.

    A key is new if all its occurrences are in this batch. Rows with the same key must be identical.
    """
    is_data_row = isnull("sightings")
    row_struct = struct(*(name for name in batch_df.columns if name != "sightings"))
    per_key_df = batch_df.groupBy(key).agg(
        first(when(is_data_row, row_struct), ignorenulls=True).alias("row"),
        (count_if(is_data_row) == F.max("sightings")).alias("is_new"),
    )
    return per_key_df.filter("is_new").select("row.*")
