"""The annual update, published as numbered editions.

    editions/<number>-<attempt>/    a delivery and its report; from edition 2, also the ingested
                                    exports, the updated ledger and shares, and quarantine tables
    _published/                     commit log mapping each edition to its folder

Each edition is staged in its own folder and becomes visible only once the commit log references
it. Its tables and report are therefore published atomically, and a failed update has no effect.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from climatally.plans.intake.exports import ingest_ledger_export
from climatally.plans.report.jobs import report_from_delivery
from climatally.plans.revisions.corrections import (
    apply_corrections,
    is_valid_correction,
    get_latest_corrections,
)
from climatally.plans.revisions.share_releases import upsert_share_releases
from climatally.plans.tables.build import build_full_delivery
from climatally.plans.tables.delivery import Delivery
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table, with_tables, write_table
from climatally.sources.versions import CommitLog, VersionedTable
from climatally.workspace import run_concurrently, materialise, resolve_output_folder


def annual_update(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    edition: int = 2,
) -> DataFrame:
    """Ingest new exports, corrections and share releases, and publish them as a new edition.

    Edition 1 uses the unmodified `source` tables and is published first if missing from `out_dir`.
    Each later edition starts from the previous edition's ledger and shares, so rerunning an update
    replaces its edition without appending duplicates. Returns the table cells and chart points of
    both the new and the previous edition.
    """
    editions = Editions(spark, resolve_output_folder(spark, out_dir))
    if not max(editions.current, 2) <= edition <= max(editions.current, 1) + 1:
        raise ValueError(f"edition {edition} cannot follow edition {editions.current}")
    if not editions.current:
        editions.publish(1, lambda folder: source, policy)
    if edition > 2:
        source = _with_stored_inputs(spark, source, editions.folder(edition - 1))
    editions.publish(edition, partial(_ingest_changes, spark, source), policy)
    return editions.figures(edition - 1).union(editions.figures(edition))


class Editions:
    """Publishes and reads the editions in `out_dir`."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark = spark
        self._out_dir = out_dir
        self._published = CommitLog(spark, f"{out_dir}/_published")

    @property
    def current(self) -> int:
        """The latest edition number, or 0 if none has been published."""
        return max(map(int, self._published.latest), default=0)

    def folder(self, edition: int) -> str:
        """Return the path to an edition's folder. Its files are immutable."""
        return f"{self._out_dir}/{self._published.latest[str(edition)]}"

    def publish(
        self, edition: int, prepare_inputs: Callable[[str], Source], policy: Policy
    ) -> None:
        """Build the tables and report from `prepare_inputs` in a new folder, then commit it."""
        relative_path = f"editions/{edition}-{uuid.uuid4().hex}"
        folder = f"{self._out_dir}/{relative_path}"
        inputs = prepare_inputs(folder)
        build_full_delivery(self._spark, inputs, folder, policy)
        report_from_delivery(self._spark, inputs, folder, policy)
        self._published.add({**self._published.latest, str(edition): relative_path})

    def figures(self, edition: int) -> DataFrame:
        """Return table cells and chart points as edition, kind, item, label, year and value."""

        def to_output_schema(df: DataFrame, kind: str, item_col: str) -> DataFrame:
            figures = df.select(
                lit(edition), lit(kind), item_col, "label", "year", "value"
            )
            return figures.toDF("edition", "kind", "item", "label", "year", "value")

        cells = Delivery(self._spark, self.folder(edition)).all_cells()
        points = self._spark.read.parquet(f"{self.folder(edition)}/report/chart_series")
        return to_output_schema(cells, "table", "table_name").union(
            to_output_schema(points, "report", "series")
        )


def _ingest_changes(spark: SparkSession, source: Source, folder: str) -> Source:
    """Write the updated ledger and shares to `folder`, and quarantine invalid records."""
    corrections = read_table(spark, source, "ledger_corrections")
    new_entries, latest_corrections, *_ = run_concurrently(
        spark,
        [
            lambda: ingest_ledger_export(spark, source, folder).drop("line_id"),
            lambda: materialise(get_latest_corrections(corrections)),
            lambda: write_table(
                corrections.filter(~is_valid_correction()),
                f"{folder}/correction_quarantine",
            ),
            lambda: upsert_share_releases(spark, source, folder),
        ],
    )
    ledger = read_table(spark, source, "aid_ledger").unionByName(
        new_entries, allowMissingColumns=True
    )
    write_table(
        apply_corrections(ledger, latest_corrections), f"{folder}/ledger", ["year"]
    )
    return _with_stored_inputs(spark, source, folder)


def _with_stored_inputs(spark: SparkSession, source: Source, folder: str) -> Source:
    shares = VersionedTable(spark, f"{folder}/shares").read()
    return with_tables(source, aid_ledger=f"{folder}/ledger", imputed_shares=shares)
