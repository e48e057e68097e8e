"""Versioned tables that support concurrent reads during writes.

Overwriting Parquet in place loses the data if the job fails midway. Instead, each write goes to a
new directory and becomes visible only once recorded in the commit log. Existing directories are
never modified or deleted. They are all under `_versions`, which plain Parquet readers skip, so
versions cannot be mixed by accident. A table supports one writer at a time; a stale writer fails.
"""

import json
import uuid
from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from climatally.sources.buckets import BucketSpec
from climatally.sources.files import Folder

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CommitLog:
    """A directory of numbered JSON commit records. The highest number is the current version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        commit_files = [name for name in self._folder.names() if name.endswith(".json")]
        self.number = int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        self.latest = self.read(self.number) if commit_files else {}

    def read(self, version: int) -> dict[str, Any]:
        """Read the commit record for `version`. Versions start at 1."""
        return json.loads(self._folder.read_text(self._name(version)))

    def add(self, commit: dict[str, Any]) -> None:
        """Append a commit record, making it the current version."""
        self._folder.add_text(self._name(self.number + 1), json.dumps(commit, indent=1))
        self.number, self.latest = self.number + 1, commit

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


class VersionedTable:
    """A Parquet table with atomic commits.

    Each commit may carry metadata (`notes`), such as the last micro-batch ID it includes. Metadata
    is committed atomically with the data, and each value persists until a later commit updates it.
    """

    def __init__(self, spark: SparkSession, path: str, by_year: bool = False) -> None:
        self._spark = spark
        self._path = f"{path}/_versions"
        self._by_year = by_year
        self._journal = CommitLog(spark, f"{path}/_journal")

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist yet."""
        return self._journal.number

    @property
    def notes(self) -> dict[str, Any]:
        """The current commit metadata."""
        return self._journal.latest.get("notes", {})

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec of the year partitions, or None if the table is not bucketed."""
        spec = self._journal.latest.get("buckets")
        return spec and BucketSpec(**spec)

    @property
    def folders(self) -> list[str]:
        """The data directories of the current version."""
        return self._folders(self.version)

    def superseded_folders(self) -> list[str]:
        """Return the full paths of directories referenced only by earlier versions.

        The table owner can expire them from storage once no reader needs an earlier version.
        """
        commits = map(self._journal.read, range(1, self.version))
        previous_folders = {
            folder for commit in commits for folder in commit["folders"]
        }
        return [
            f"{self._path}/{folder}"
            for folder in sorted(previous_folders - set(self.folders))
        ]

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether `batch_id` or a later one is already committed, indicating a replay."""
        return batch_id <= self.notes.get("batch_id", -1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of `version`."""
        return self.read_with_versions(version).drop("version")

    def read_with_versions(
        self, version: int | None = None, after: int = 0
    ) -> DataFrame:
        """Read a snapshot with a `version` column identifying the commit that wrote each row.

        For append-only tables, `after` skips the files written up to and including that version.
        """
        if not self.version:
            raise FileNotFoundError(f"no table has been stored at {self._path}")
        commit = self._journal.read(version) if version else self._journal.latest
        schema = StructType.fromJson(commit["schema"]).add("version", IntegerType())
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        folders = self._folders(version or self.version, after)
        return reader.parquet(*(f"{self._path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def read_by_bucket(self) -> AbstractContextManager[DataFrame]:
        """Read a bucketed table in a `with` block, to join on its key without shuffling it."""
        year_dirs = {
            _parse_partition_year(folder): f"{self._path}/{folder}"
            for folder in self.folders
        }
        schema = StructType.fromJson(self._journal.latest["schema"])
        return self.buckets.read(self._spark, schema, self._path, year_dirs)

    def replace(
        self, df: DataFrame, buckets: BucketSpec | None = None, **metadata: Any
    ) -> None:
        """Overwrite the table with `df`. A table partitioned by year can also specify `buckets`."""
        self._change(df, [], buckets, metadata)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append `df`. The commit record lists only the new directory, regardless of table size."""
        if self.buckets:
            raise ValueError(
                f"the bucketed table at {self._path} changes a whole year at a time"
            )
        self._change(df, [], None, metadata, appends=True)

    def replace_years(
        self, df: DataFrame, years: Collection[int | None], **metadata: Any
    ) -> None:
        """Overwrite the partitions for `years` with `df`, dropping any that have no rows in it."""
        if not self._by_year:
            raise ValueError(f"the table at {self._path} is not laid out by year")
        retained_folders = [
            folder
            for folder in self.folders
            if _parse_partition_year(folder) not in years
        ]
        self._change(df, retained_folders, self.buckets, metadata)

    def _folders(self, version: int, after: int = 0) -> list[str]:
        folders = []
        for commit_no in range(version, after, -1):
            commit = (
                self._journal.latest
                if commit_no == self.version
                else self._journal.read(commit_no)
            )
            folders += commit["folders"]
            if not commit["appends"]:
                break
        return folders

    def _change(
        self,
        df: DataFrame,
        retained_folders: list[str],
        buckets: BucketSpec | None,
        metadata: dict[str, Any],
        appends: bool = False,
    ) -> None:
        folder = f"version={self.version + 1}/attempt={uuid.uuid4()}"
        path = f"{self._path}/{folder}"
        if buckets:
            buckets.write(df, path)
        else:
            df.write.parquet(path, partitionBy="year" if self._by_year else None)
        new_folders = [folder]
        if self._by_year:
            names = Folder(self._spark, path).names()
            new_folders = [
                f"{folder}/{name}" for name in names if name.startswith("year=")
            ]
        self._journal.add(
            {
                "folders": retained_folders + new_folders,
                "appends": appends,
                "buckets": buckets and asdict(buckets),
                "notes": {**self.notes, **metadata},
                "schema": df.schema.jsonValue(),
            }
        )


def _parse_partition_year(folder: str) -> int | None:
    year = folder.rpartition("/year=")[2]
    return None if year == _NULL_PARTITION else int(year)
