"""The output folder of a table build, with a commit log that tracks finished outputs.

intermediate/<name>/    yearly accounts (Parquet), fund table and imputed detail (CSV)
tables/<name>/          output tables (Parquet)
_progress/              commit log with the run and policy of each finished output
"""

import json
import threading
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from climatally.plans.tables.sheets import (
    SHEETS,
    Sheet,
    union_tables,
    unpivot_table,
    build_wide_table,
)
from climatally.policy import Policy
from climatally.sources.versions import CommitLog
from climatally.workspace import run_concurrently


class IncompleteOutputError(RuntimeError):
    """Raised when reading an output that no run has finished."""


class Delivery:
    """A delivery folder that exposes only committed outputs to readers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._progress = CommitLog(spark, f"{folder}/_progress")
        self._recording = threading.Lock()

    @property
    def finished(self) -> dict[str, int]:
        """A mapping from each finished output to the number of the run that wrote it."""
        return self._progress.latest.get("finished", {})

    @property
    def is_complete(self) -> bool:
        """Whether all eight tables are finished."""
        return self._progress.latest.get("complete", False)

    def start_run(self, policy: Policy, redo: Collection[str]) -> None:
        """Start a new run, invalidating the outputs in `redo` before they are overwritten.

        Retained outputs must have been built with the same policy, or they would be inconsistent
        with the new ones.
        """
        last_commit = self._progress.latest
        policy_json = json.dumps(asdict(policy))
        retained_outputs = {
            name: run for name, run in self.finished.items() if name not in redo
        }
        if retained_outputs and last_commit["policy"] != policy_json:
            raise ValueError(
                f"{self.folder} holds outputs of another policy: {last_commit['policy']}"
            )
        self._record(
            retained_outputs, run=last_commit.get("run", 0) + 1, policy=policy_json
        )

    def produce(self, name: str, write_fn: Callable[[], None]) -> None:
        """Write and commit an output, skipping it if it is already finished."""
        if name in self.finished:
            return
        write_fn()
        with self._recording:
            self._record({**self.finished, name: self._progress.latest["run"]})

    def intermediate_path(self, name: str) -> str:
        """Return the path of an intermediate output."""
        return f"{self.folder}/intermediate/{name}"

    def table_path(self, sheet: Sheet) -> str:
        """Return the path of an output table."""
        return f"{self.folder}/tables/{sheet.name}"

    def produce_tables(self, accounts: DataFrame, sheets: Sequence[Sheet]) -> None:
        """Build and write any unfinished `sheets` from the stored yearly accounts."""

        def produce_table(sheet: Sheet) -> None:
            self.produce(
                sheet.name,
                lambda: self.write_table(sheet, build_wide_table(accounts, sheet)),
            )

        run_concurrently(
            self.spark, (partial(produce_table, sheet) for sheet in sheets)
        )

    def write_table(self, sheet: Sheet, wide_df: DataFrame) -> None:
        """Write one table, overwriting any output from a previous run."""
        wide_df.write.mode("overwrite").parquet(self.table_path(sheet))

    def read_table(self, sheet: Sheet) -> DataFrame:
        """Read a finished table in wide format, inferring its year columns from the files."""
        if sheet.name not in self.finished:
            raise IncompleteOutputError(
                f"{sheet.name} is not finished in {self.folder}"
            )
        return self.spark.read.parquet(self.table_path(sheet))

    def cells(self, sheet: Sheet) -> DataFrame:
        """Read a finished table in long format: label, row_order, year and value."""
        return unpivot_table(self.read_table(sheet), sheet)

    def cells_by_sheet(self, sheets: Sequence[Sheet]) -> dict[Sheet, DataFrame]:
        """Read finished tables in long format, keyed by sheet."""
        tables = run_concurrently(
            self.spark, (partial(self.cells, sheet) for sheet in sheets)
        )
        return dict(zip(sheets, tables))

    def all_cells(self, sheets: Sequence[Sheet] = SHEETS) -> DataFrame:
        """Union finished tables in long format, identified by the table_name and sheet columns."""
        return union_tables(self.cells_by_sheet(sheets))

    def _record(self, finished: dict[str, int], **updates: object) -> None:
        state = {
            "finished": finished,
            "complete": all(sheet.name in finished for sheet in SHEETS),
        }
        self._progress.add({**self._progress.latest, **state, **updates})
