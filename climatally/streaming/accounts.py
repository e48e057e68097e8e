"""Streaming jobs that maintain yearly climate aid totals from ledger entries.

Both jobs store only yearly aggregates, so their state does not grow with the ledger. The sums are
stored unrounded, so results are bit-identical regardless of input order or batching.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import DataStreamWriter

from climatally.functions import scopes
from climatally.functions.markers import (
    Weights,
    climate_aid_mnok,
    climate_type,
    net_mnok,
)
from climatally.functions.sums import as_tally, or_zero, settle
from climatally.operators.exact_sums import (
    build_accumulators,
    finalize_subtotals,
    merge_subtotals,
    finalize_accumulators,
)
from climatally.plans.tables import accounts
from climatally.plans.tables.sheets import AID_CHANNELS, unpivot_table, build_wide_table
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.schemas import CLIMATE_AID_COLUMNS
from climatally.sources.tables import Source, with_tables
from climatally.sources.versions import VersionedTable
from climatally.streaming.job import StreamJob
from climatally.streaming.running_sums import RunningSums

_YEAR_AND_TYPE_KEY = ("year", "climate_aid_type")
_CHANNEL_SERIES = accounts.required_series(AID_CHANNELS.terms)
_CHANNEL_AMOUNTS = accounts.required_amounts(_CHANNEL_SERIES)


class ClimateTotals(StreamJob):
    """Earmarked climate aid by year and climate type, with the rows and missing amounts counted."""

    table = "aid_ledger"
    columns = ("year", *CLIMATE_AID_COLUMNS)

    def __init__(
        self, spark: SparkSession, out_dir: str, policy: Policy = STANDARD_POLICY
    ) -> None:
        super().__init__(spark, out_dir)
        self._policy = policy
        self._totals = VersionedTable(spark, f"{out_dir}/climate_totals")

    def result(self) -> DataFrame:
        return self._totals.read()

    def _state_settings(self) -> dict[str, str]:
        # Partial aggregation before the shuffle leaves only a few dozen rows per year to store.
        return {"spark.sql.shuffle.partitions": "2"}

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        aid_df = stream_df.filter(scopes.aid(self._policy)).withColumn(
            "climate_aid_type", climate_type()
        )
        accumulators = build_accumulators(aid_df, _YEAR_AND_TYPE_KEY, self._terms())
        return accumulators.writeStream.outputMode("complete").foreachBatch(self._store)

    def _terms(self) -> dict[str, Column]:
        return {
            "row_count": lit(1),
            "missing_count": when(net_mnok().isNull(), 1),
            "climate_mnok": as_tally(climate_aid_mnok(self._policy)),
        }

    def _store(self, accumulators: DataFrame, batch_id: int) -> None:
        count_cols = {
            name: or_zero(name).cast("long") for name in ("row_count", "missing_count")
        }
        rounded_df = finalize_accumulators(
            accumulators, _YEAR_AND_TYPE_KEY, self._terms()
        )
        totals_df = rounded_df.withColumns(
            count_cols | {"climate_mnok": settle("climate_mnok")}
        )
        self._totals.replace(totals_df, batch_id=batch_id)


class ClimateAidChannels(StreamJob):
    """Maintain the summary table of climate aid by channel, using the lists and shares in `source`.

    Each micro-batch is aggregated like the full ledger and merged into the stored subtotals.
    The fund's two-year share is then recomputed from those sums, so a late-arriving investment
    updates its own year and the next without rereading earlier entries.
    """

    table = "aid_ledger"
    columns = (
        "year",
        *CLIMATE_AID_COLUMNS,
        "type_of_assistance",
        "extending_agency",
        "agreement_partner",
        "agreement_number",
        "disbursed_nok",
        "amounts_extended_1000_nok",
    )

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        source: Source,
        policy: Policy = STANDARD_POLICY,
    ) -> None:
        super().__init__(spark, out_dir)
        self._source = source
        self._policy = policy
        merge_fn = partial(merge_subtotals, names=_CHANNEL_AMOUNTS)
        self._sums = RunningSums(spark, f"{out_dir}/subtotals", merge_fn)
        self._table = VersionedTable(spark, f"{out_dir}/{AID_CHANNELS.name}")

    def result(self) -> DataFrame:
        return unpivot_table(self._table.read(), AID_CHANNELS)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.filter(
            scopes.in_period(self._policy)
        ).writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        source = with_tables(self._source, aid_ledger=batch_df)
        partials_df = accounts.aggregate_ledger_partials(
            batch_df.sparkSession, source, _CHANNEL_SERIES, self._policy
        )
        self._sums.add(partials_df, batch_id)
        subtotals_df = finalize_subtotals(self._sums.read(), _CHANNEL_AMOUNTS)
        weights = Weights(self._policy.secondary_weight)
        yearly_df = accounts.yearly_sums(subtotals_df, _CHANNEL_SERIES, weights)
        wide_df = build_wide_table(
            accounts.with_climate_capital(yearly_df), AID_CHANNELS
        )
        self._table.replace(wide_df, batch_id=batch_id)
