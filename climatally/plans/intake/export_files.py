"""End-to-end pipeline from a folder of raw export files to a complete delivery."""

from pyspark.sql import DataFrame, SparkSession

from climatally.plans.intake.exports import ingest_ledger_export
from climatally.plans.tables.build import build_all_tables
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, with_tables
from climatally.sources.text_files import export_file_lines
from climatally.workspace import resolve_output_folder


def build_from_exports(
    spark: SparkSession,
    source: Source,
    export_dir: str,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Ingest the CSV files in `export_dir` and build the eight tables from their valid lines.

    `source` supplies the two agreement lists and the shares. Rejected lines are written to the
    landing quarantine table in the same output folder. Returns every delivered cell.
    """
    folder = resolve_output_folder(spark, out_dir)
    with export_file_lines(spark, export_dir) as lines:
        ledger = ingest_ledger_export(spark, {"ledger_export_lines": lines}, folder)
    return build_all_tables(
        spark, with_tables(source, aid_ledger=ledger), folder, policy
    )
