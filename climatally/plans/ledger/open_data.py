"""Export eligible aid rows as an open-data file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from climatally.functions import scopes
from climatally.functions.labels import map_label
from climatally.functions.markers import climate_type, net_mnok
from climatally.functions.numbers import Rounding, decimal_comma, to_whole
from climatally.functions.records import SEMICOLON
from climatally.operators.reshape import map_amounts
from climatally.policy import PUBLISHED_LABELS, STANDARD_POLICY, Policy
from climatally.sources.delimited import write_csv
from climatally.sources.tables import Source, read_table
from climatally.workspace import resolve_output_folder


def publish_rounded_extract(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Publish all aid rows with amounts rounded to whole numbers, report labels and decimal commas.

    The files are semicolon-delimited and avoid scientific notation, so spreadsheets in a
    decimal-comma locale parse the amounts as numbers.
    """
    aid = read_table(spark, source, "aid_ledger").filter(scopes.aid(policy))
    rounded_net = Rounding(as_stored=policy.tenths_as_stored).tenths(net_mnok())
    unrounded = aid.select(
        "entry_id",
        "year",
        map_label(climate_type(), PUBLISHED_LABELS).alias("label"),
        col("disbursed_nok").alias("net_nok"),
        net_mnok().alias("net_mnok"),
        col("amounts_extended_1000_nok").alias("gross_1000_nok"),
        decimal_comma(rounded_net).alias("net_mnok_text"),
    )
    extract = map_amounts(unrounded, to_whole)
    path = f"{resolve_output_folder(spark, out_dir)}/open_data"
    write_csv(map_amounts(extract, decimal_comma), path, SEMICOLON)
    return extract
