"""Parquet tables partitioned by year and bucketed by a join key to avoid shuffling stored rows.

Spark gets bucketing metadata only from its catalog, so the directories are registered as an
external table for the duration of each read or write. Dropping that table leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from climatally.sources.files import Folder

_MOST_BUCKETS_IN_PLACE = 32


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on the column `key` into `count` buckets."""

    key: str
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Partition `df` for `write`, where each task writes a file per bucket and year it holds.

        Skip the shuffle for small bucket counts. Otherwise repartition to one task per bucket.
        """
        if self.count <= _MOST_BUCKETS_IN_PLACE:
            return df
        return df.repartition(self.count, self.key)

    def join(self, bucketed_df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join a table from `read` to `other_df`, shuffling only the latter's keys."""
        keys_df = other_df.select(self.key).repartition(self.count, self.key)
        return bucketed_df.join(keys_df.hint("shuffle_hash"), self.key, how)

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed files to a new directory, partitioned by year, without adding a shuffle."""
        spark = df.sparkSession
        writer = df.write.partitionBy("year").bucketBy(self.count, self.key)
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=Folder(spark, path).address)

    @contextmanager
    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        path: str,
        year_dirs: Mapping[int | None, str],
    ) -> Iterator[DataFrame]:
        """Yield the given partitions under `path` as one table, valid only in the `with` block."""

        def location_clause(directory: str) -> str:
            uri = Folder(spark, directory).address
            return "LOCATION '{}'".format(uri.replace("\\", "\\\\").replace("'", "\\'"))

        partitions = " ".join(
            f"PARTITION (year = {'null' if year is None else year}) {location_clause(directory)}"
            for year, directory in year_dirs.items()
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"PARTITIONED BY (year) CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS "
                f"{location_clause(path)}"
            )
            if partitions:
                spark.sql(f"ALTER TABLE {table_name} ADD {partitions}")
            yield spark.table(table_name).select(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"climatally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
