"""Apply corrections to a stored ledger.

A correction updates, inserts or deletes one entry. Corrections can arrive late, duplicated or out
of order, so the latest by issued_at wins regardless of arrival order. Ties are broken by the
highest correction_id.
"""

import math
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from climatally.functions.labels import first_matching_label
from climatally.operators.joins import find_frequent_values
from climatally.operators.membership import anti_join, semi_join
from climatally.operators.ranking import top_row_per_key
from climatally.sources.buckets import BucketSpec
from climatally.sources.schemas import LEDGER_COLUMNS
from climatally.sources.tables import Source, read_table
from climatally.sources.versions import VersionedTable
from climatally.workspace import run_concurrently, materialise, resolve_output_folder

UPSERT = "upsert"
DELETE = "delete"

ROWS_PER_BUCKET = 500_000

_ENTRY_KEY = ("entry_id",)
_RANK_COLUMNS = ("issued_at", "correction_id")
# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000


def merge_ledger_corrections(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply the corrections to the ledger stored in `out_dir`, and return the merged ledger.

    The first run copies the source ledger there. `correction_id` is null on rows that were never
    corrected. The merge is idempotent: reapplying the same corrections changes no rows.
    """
    stored_ledger = StoredLedger(spark, resolve_output_folder(spark, out_dir))
    run_concurrently(
        spark,
        [
            lambda: stored_ledger.create_if_absent(
                read_table(spark, source, "aid_ledger")
            ),
            lambda: stored_ledger.record(
                read_table(spark, source, "ledger_corrections")
            ),
        ],
    )
    stored_ledger.fold()
    return stored_ledger.read()


class StoredLedger:
    """A merge-on-read ledger, partitioned by year and bucketed by entry ID, with a correction log.

    Recording corrections only appends to the log, and readers see them immediately. Compaction
    (`fold`) rewrites only the affected year partitions and can be deferred until enough corrections
    have accumulated. It reads the log incrementally and shuffles the corrections into the buckets
    without shuffling the stored rows. The latest correction per entry is retained, including
    deletes as tombstones, so a late-arriving older correction cannot overwrite a newer one. If a
    job is interrupted, the ledger remains readable as of the last completed step.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.entries = VersionedTable(spark, f"{folder}/ledger", by_year=True)
        self.log = VersionedTable(spark, f"{folder}/correction_log")
        self.winners = VersionedTable(spark, f"{folder}/winning_corrections")
        self.quarantine = VersionedTable(spark, f"{folder}/correction_quarantine")

    def create_if_absent(self, ledger: DataFrame) -> None:
        """Initialise the stored ledger from `ledger`, unless it already exists.

        This is the only step allowed to shuffle ledger rows. Heavily duplicated entry IDs are
        recorded as hot keys. To avoid skew, their rows are always processed in their input
        partitions rather than by their bucket's task.
        """
        if self.entries.version:
            return
        entries = with_null_correction_id(ledger)
        required_buckets = math.ceil(entries.count() / ROWS_PER_BUCKET) or 1
        bucket_spec = BucketSpec("entry_id", min(required_buckets, _MAX_BUCKETS))
        hot_ids = (
            find_frequent_values(entries, col("entry_id"))
            if bucket_spec.count > 1
            else []
        )
        is_hot_key = _null_safe_isin("entry_id", hot_ids)
        partitioned = bucket_spec.deal(entries.filter(~is_hot_key)).union(
            entries.filter(is_hot_key)
        )
        self.entries.replace(partitioned, bucket_spec, hot_ids=hot_ids, log_version=0)

    def record(self, corrections: DataFrame, batch_id: int | None = None) -> None:
        """Append valid upserts and deletes to the log, and quarantine all other corrections.

        Recording the same corrections again changes neither the ledger nor the quarantine.
        Streaming callers pass `batch_id` so replays are detected without scanning the quarantine.
        """

        def append(table: VersionedTable, df: DataFrame) -> None:
            if batch_id is None:
                table.append(
                    _filter_new_corrections(table, df)
                    if table is self.quarantine
                    else df
                )
            elif not table.includes_batch(batch_id):
                table.append(df, batch_id=batch_id)

        run_concurrently(
            self._spark,
            [
                lambda: append(self.log, corrections.filter(is_valid_correction())),
                lambda: append(
                    self.quarantine, corrections.filter(~is_valid_correction())
                ),
            ],
        )

    def read(self) -> DataFrame:
        """Return the ledger with all recorded corrections applied."""
        if not self._lags(self.entries):
            return self.entries.read()
        pending = materialise(self._ranked().filter(self._is_unfolded()))
        return apply_corrections(self.entries.read(), pending)

    def fold(self) -> None:
        """Compact pending corrections into the ledger by rewriting the affected year partitions."""
        if not self._lags(self.entries):
            return
        bucket_spec = self.entries.buckets
        with self._stored_rows() as (bucketed_rows, hot_key_rows):
            if self._lags(self.winners):
                latest_with_years = _with_stored_years(
                    self._ranked(), bucket_spec, bucketed_rows, hot_key_rows
                )
                self.winners.replace(latest_with_years, log_version=self.log.version)
            pending = self.winners.read().filter(self._is_unfolded())
            upserts = pending.filter(col("change_type") == UPSERT).select(
                *hot_key_rows.columns
            )
            old_years = pending.select(explode("stored_years"))
            years = [
                year
                for (year,) in old_years.union(upserts.select("year"))
                .distinct()
                .collect()
            ]

            in_affected_years = is_in_years(years)
            # There are at most 100 hot keys, which bounds the broadcast size.
            hot_ids = broadcast(pending.filter(self._is_hot()).select(*_ENTRY_KEY))
            merged = (
                bucket_spec.join(
                    bucketed_rows.filter(in_affected_years), pending, "left_anti"
                )
                .union(bucket_spec.deal(upserts))
                .union(
                    hot_key_rows.filter(in_affected_years).join(
                        hot_ids, "entry_id", "left_anti"
                    )
                )
            )
            self.entries.replace_years(merged, years, log_version=self.log.version)

    def effects(self) -> DataFrame:
        """Return the latest correction per entry and its `effect` on the original ledger."""
        latest = self._ranked()
        if self._lags(self.winners):
            with self._stored_rows() as (bucketed_rows, hot_key_rows):
                latest = materialise(
                    _with_stored_years(
                        latest, self.entries.buckets, bucketed_rows, hot_key_rows
                    )
                )
        is_upsert = col("change_type") == UPSERT
        existed = col("existed")
        effect = first_matching_label(
            {"updated": is_upsert & existed, "inserted": is_upsert, "deleted": existed}
        )
        value_cols = ("year", "adaptation_marker", "mitigation_marker", "disbursed_nok")
        return latest.select(
            "entry_id",
            "correction_id",
            effect.otherwise("absent").alias("effect"),
            *(when(is_upsert, col(name)).alias(name) for name in value_cols),
        )

    def _lags(self, table: VersionedTable) -> bool:
        return table.notes.get("log_version", 0) < self.log.version

    def _is_unfolded(self) -> Column:
        return col("log_version") > self.entries.notes["log_version"]

    def _is_hot(self) -> Column:
        return _null_safe_isin("entry_id", self.entries.notes["hot_ids"])

    @contextmanager
    def _stored_rows(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield regular rows (one task per bucket) and hot-key rows (one task per file split)."""
        with self.entries.read_by_bucket() as bucketed_rows:
            yield bucketed_rows.filter(~self._is_hot()), self.entries.read().filter(
                self._is_hot()
            )

    def _ranked(self) -> DataFrame:
        """Return the latest correction per entry across stored and newly logged corrections."""
        if not self._lags(self.winners):
            return self.winners.read()
        logged = self.log.read_with_versions(
            after=self.winners.notes.get("log_version", 0)
        )
        logged = logged.withColumnRenamed("version", "log_version")
        candidates = logged.withColumn("existed", lit(None).cast("boolean"))
        if self.winners.version:
            candidates = candidates.union(
                self.winners.read().select(*candidates.columns)
            )
        # Keep the earliest logged duplicate so a redelivered correction is not compacted again.
        sort_key = struct(*_RANK_COLUMNS, -col("log_version"))
        latest_struct = max_by(
            struct(*logged.drop(*_ENTRY_KEY).columns), sort_key
        ).alias("best")
        latest = candidates.groupBy(*_ENTRY_KEY).agg(
            latest_struct, F.max("existed").alias("existed")
        )
        return latest.select(*_ENTRY_KEY, "best.*", "existed")


def is_valid_correction() -> Column:
    """Return whether a correction is an upsert or delete with a non-null entry ID. Never null."""
    return isnotnull("entry_id") & _null_safe_isin("change_type", [UPSERT, DELETE])


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid upsert or delete for each entry."""
    return top_row_per_key(
        corrections.filter(is_valid_correction()), _ENTRY_KEY, _RANK_COLUMNS
    )


def with_null_correction_id(ledger: DataFrame) -> DataFrame:
    """Select the ledger columns and add a null `correction_id` column."""
    return ledger.select(*LEDGER_COLUMNS, lit(None).cast("long").alias("correction_id"))


def apply_corrections(ledger: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Drop all rows of the corrected entries, and add one row per upsert in `latest_corrections`.

    The bulk of the ledger is unaffected by corrections and is not shuffled.
    """
    unchanged = anti_join(ledger, latest_corrections, _ENTRY_KEY)
    return unchanged.union(
        latest_corrections.filter(col("change_type") == UPSERT).select(*ledger.columns)
    )


def get_affected_years(
    ledger: DataFrame, latest_corrections: DataFrame
) -> list[int | None]:
    """Collect the old and new years of corrected entries, a small list of partition values."""
    old_years = semi_join(
        ledger.select(*_ENTRY_KEY, "year"), latest_corrections, _ENTRY_KEY
    ).select("year")
    new_years = latest_corrections.filter(col("change_type") == UPSERT).select("year")
    return [row.year for row in old_years.union(new_years).distinct().collect()]


def is_in_years(years: Collection[int | None]) -> Column:
    """Return whether a row's year is in `years`, where None matches a null year."""
    return _null_safe_isin("year", years)


def _null_safe_isin(col_name: str, values: Collection[int | str | None]) -> Column:
    """Return an `isin` predicate that is never null, so it and its negation cover all rows."""
    in_values = col(col_name).isin([value for value in values if value is not None])
    return (
        in_values | isnull(col_name)
        if None in values
        else in_values & isnotnull(col_name)
    )


def _filter_new_corrections(table: VersionedTable, corrections: DataFrame) -> DataFrame:
    if not table.version:
        return corrections
    return anti_join(corrections, table.read(), ["correction_id"])


def _with_stored_years(
    latest_corrections: DataFrame,
    bucket_spec: BucketSpec,
    bucketed_rows: DataFrame,
    hot_key_rows: DataFrame,
) -> DataFrame:
    """Add the year partitions that contain each corrected entry, or null if it is not stored.

    On an entry's first correction, this also sets whether it `existed` in the original ledger.
    """

    def aggregate_years(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*_ENTRY_KEY).agg(
            collect_set(struct("year"))["year"].alias(output_col)
        )

    matched_rows = bucket_spec.join(bucketed_rows, latest_corrections, "left_semi")
    return (
        latest_corrections.join(
            aggregate_years(matched_rows, "ordinary").hint("merge"), "entry_id", "left"
        )
        .join(broadcast(aggregate_years(hot_key_rows, "hot")), "entry_id", "left")
        .withColumn("stored_years", coalesce("ordinary", "hot"))
        .withColumn("existed", coalesce("existed", isnotnull("stored_years")))
        .drop("ordinary", "hot")
    )
