"""The multilateral climate shares, and other tables, landed from the database that keeps them."""

from pyspark.sql import DataFrame, SparkSession

from climatally.sources.database import CONNECTIONS, read_input_table
from climatally.sources.tables import store_table
from climatally.workspace import resolve_output_folder


def land_shares(
    spark: SparkSession, schema: str, table: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the shares in the data folder `out_dir` from a database table.

    The address, user and password come from the environment; see `climatally.sources.database`.
    Ingesting the shares first ensures that every build step reads the same snapshot.
    """
    return land_from_database(spark, schema, table, "imputed_shares", out_dir)


def land_from_database(
    spark: SparkSession,
    schema: str,
    table: str,
    name: str,
    out_dir: str | None = None,
    num_connections: int = CONNECTIONS,
) -> DataFrame:
    """Overwrite the input table `name`, such as aid_ledger, in `out_dir` from a database table.

    The table is read in range partitions of roughly equal size, using `num_connections` connections.
    """
    df = read_input_table(spark, schema, table, name, num_connections)
    return store_table(df, f"{resolve_output_folder(spark, out_dir)}/{name}.parquet")
