"""Main job: build a complete delivery from the ledger, agreement lists and shares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from climatally.functions.labels import map_label
from climatally.plans.tables.accounts import ALL_ACCOUNTS, yearly_accounts
from climatally.plans.tables.delivery import Delivery
from climatally.plans.tables.intermediates import (
    FUND_TABLE,
    IMPUTED_DETAIL,
    fund_table,
    imputed_detail,
)
from climatally.plans.tables.sheets import SHEETS, Sheet, required_accounts
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.delimited import write_csv
from climatally.sources.tables import Source
from climatally.workspace import run_concurrently, materialise, resolve_output_folder

ACCOUNTS = "yearly_accounts"
OUTPUTS = (ACCOUNTS, FUND_TABLE, IMPUTED_DETAIL, *(sheet.name for sheet in SHEETS))

_ACCOUNTS_SCHEMA = ", ".join(["year int", *(f"{name} double" for name in ALL_ACCOUNTS)])


def build_all_tables(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write the eight climate aid and climate finance tables and their intermediate outputs.

    An existing delivery in `out_dir` is overwritten only after the inputs have been read and
    aggregated, so a rerun on bad input leaves it intact. Returns all cells, read back from storage.
    """
    return build_full_delivery(spark, source, out_dir, policy).all_cells()


def build_full_delivery(
    spark: SparkSession, source: Source, out_dir: str | None, policy: Policy
) -> Delivery:
    """Run the same build as `build_all_tables` and return the `Delivery` for downstream jobs."""
    accounts = materialise(yearly_accounts(spark, source, policy=policy))
    delivery = Delivery(spark, resolve_output_folder(spark, out_dir))
    delivery.start_run(policy, redo=OUTPUTS)
    write_missing_outputs(delivery, source, policy, accounts)
    return delivery


def resume_build(
    spark: SparkSession, source: Source, out_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Resume an interrupted build. The inputs and policy must match the original run.

    Finished outputs are kept, partial outputs are overwritten, and a complete delivery is left
    unchanged. Returns all cells, with `written_in_run` identifying the run that wrote each table.
    """
    delivery = Delivery(spark, out_dir)
    if not delivery.finished.keys() >= set(OUTPUTS):
        delivery.start_run(policy, redo=())
        write_missing_outputs(delivery, source, policy)
    written_in_run = map_label(col("table_name"), delivery.finished)
    return delivery.all_cells().withColumn("written_in_run", written_in_run)


def write_missing_outputs(
    delivery: Delivery,
    source: Source,
    policy: Policy,
    accounts: DataFrame | None = None,
) -> None:
    """Write the missing outputs of an in-progress delivery: intermediates first, then tables.

    Only the yearly accounts and the imputed detail read the ledger. Everything else is derived from
    the stored accounts, so a restart is cheap once those two are finished.
    """
    spark = delivery.spark
    get_path = delivery.intermediate_path

    def read_accounts() -> DataFrame:
        return spark.read.schema(_ACCOUNTS_SCHEMA).parquet(get_path(ACCOUNTS))

    def write_accounts() -> None:
        sums = (
            yearly_accounts(spark, source, policy=policy)
            if accounts is None
            else accounts
        )
        sums.write.mode("overwrite").parquet(get_path(ACCOUNTS))

    def write_fund_table() -> None:
        write_csv(fund_table(read_accounts()), get_path(FUND_TABLE))

    def write_imputed_detail() -> None:
        write_csv(imputed_detail(spark, source, policy), get_path(IMPUTED_DETAIL))

    def produce_aggregates() -> None:
        delivery.produce(ACCOUNTS, write_accounts)
        delivery.produce(FUND_TABLE, write_fund_table)

    def produce_detail() -> None:
        delivery.produce(IMPUTED_DETAIL, write_imputed_detail)

    run_concurrently(spark, [produce_aggregates, produce_detail])
    delivery.produce_tables(read_accounts(), SHEETS)


def deliver_tables(
    spark: SparkSession,
    source: Source,
    sheets: Sequence[Sheet],
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> Delivery:
    """Write the selected tables from a single ledger scan, without intermediate outputs."""
    accounts = materialise(
        yearly_accounts(spark, source, required_accounts(sheets), policy)
    )
    delivery = Delivery(spark, resolve_output_folder(spark, out_dir))
    delivery.start_run(policy, redo=[sheet.name for sheet in sheets])
    delivery.produce_tables(accounts, sheets)
    return delivery
