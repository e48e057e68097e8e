"""Merge new multilateral share releases and restate the affected figures."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    dense_rank,
    explode,
    isnotnull,
    last,
    lit,
    when,
)

from climatally.functions import scopes
from climatally.functions.labels import (
    BINARY_COLLATION,
    collation_sort_keys,
    level_sort_keys,
)
from climatally.functions.markers import NOK_PER_MNOK
from climatally.functions.sums import or_zero
from climatally.operators.grid_join import many_to_many_join
from climatally.operators.joins import join_null_safe
from climatally.operators.ranking import top_row_per_key
from climatally.operators.reshape import pivot_years
from climatally.plans.analysis.multilateral import core_support
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.schemas import SHARE_KEY
from climatally.sources.tables import Source, read_table, store_table, write_table
from climatally.sources.versions import VersionedTable
from climatally.workspace import run_concurrently, materialise, resolve_output_folder

OFFICIAL = "official"
PROVISIONAL = "provisional"
STORED = "stored"


def upsert_share_releases(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert share releases into the share table in `out_dir` and return the updated table.

    The first run seeds the table from `imputed_shares`. Invalid releases are added to a quarantine
    table. The upsert is idempotent for both tables.
    """
    folder = resolve_output_folder(spark, out_dir)
    share_table = VersionedTable(spark, f"{folder}/shares")
    quarantine_table = VersionedTable(spark, f"{folder}/release_quarantine")
    releases = read_table(spark, source, "share_releases")

    shares = (
        share_table.read()
        if share_table.version
        else read_table(spark, source, "imputed_shares")
    )
    invalid_releases = releases.filter(~_is_valid_release())
    if quarantine_table.version:
        invalid_releases = invalid_releases.unionByName(quarantine_table.read())
    run_concurrently(
        spark,
        [
            lambda: share_table.replace(merge_releases(shares, releases)),
            lambda: quarantine_table.replace(invalid_releases.distinct()),
        ],
    )
    return share_table.read().drop("published_at")


def merge_releases(shares: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the top-ranked share per partner and year, with origin, release_id and published_at.

    Precedence from highest to lowest is: official release, stored share, provisional release,
    stored null. Ties go to the latest release. Because it only ranks rows, the merge is
    order-independent and idempotent.
    """
    if "origin" not in shares.columns:
        shares = shares.select(*SHARE_KEY, "share", lit(STORED).alias("origin"))
    valid_releases = releases.filter(_is_valid_release()).select(
        *SHARE_KEY, "share", col("status").alias("origin"), "release_id", "published_at"
    )
    origin = col("origin")
    precedence = [origin == OFFICIAL, isnotnull("share"), origin == STORED]
    candidates = valid_releases.unionByName(shares, allowMissingColumns=True)
    return top_row_per_key(
        candidates, SHARE_KEY, [*precedence, "published_at", "release_id"]
    )


def restate_imputed_aid(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Restate multilateral climate aid for each partner and year whose share a release changes."""
    shares = read_table(spark, source, "imputed_shares")
    merged_shares = merge_releases(shares, read_table(spark, source, "share_releases"))
    old_share = col("old_share")
    new_share = col("new_share")
    changed_shares = join_null_safe(
        merged_shares.select(*SHARE_KEY, col("share").alias("new_share")),
        shares.select(*SHARE_KEY, col("share").alias("old_share")),
        SHARE_KEY,
        "left",
    ).filter(~old_share.eqNullSafe(new_share))

    core_mnok = or_zero("core_mnok")
    old_mnok = core_mnok * or_zero(old_share)
    new_mnok = core_mnok * or_zero(new_share)
    return changed_shares.join(
        core_support(spark, source, policy), list(SHARE_KEY)
    ).select(
        *SHARE_KEY,
        old_share,
        new_share,
        core_mnok.alias("core_mnok"),
        old_mnok.alias("old_mnok"),
        new_mnok.alias("new_mnok"),
        (new_mnok - old_mnok).alias("change_mnok"),
    )


def share_revaluation_journal(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Record how each share release changes the imputed climate aid of every core contribution.

    Valid releases are replayed in publication order. The journal has one row per release and
    payment with the same partner and year, even if the share is unchanged, and overwrites any
    previous journal. The rows for a partner and year sum to its change in `restate_imputed_aid`.
    Null amounts and shares are treated as 0.
    """
    share_history = replay_releases(
        read_table(spark, source, "imputed_shares"),
        read_table(spark, source, "share_releases"),
    )
    payments = read_table(spark, source, "aid_ledger").filter(scopes.core_aid(policy))
    payments = payments.select("entry_id", *SHARE_KEY, "disbursed_nok")
    change_nok = or_zero("disbursed_nok") * (
        or_zero("share_after") - or_zero("share_before")
    )
    journal = many_to_many_join(payments, materialise(share_history), SHARE_KEY).select(
        "release_id",
        "entry_id",
        *SHARE_KEY,
        "share_before",
        "share_after",
        (change_nok / NOK_PER_MNOK).alias("change_mnok"),
    )
    return store_table(
        journal, f"{resolve_output_folder(spark, out_dir)}/share_revaluation_journal"
    )


def replay_releases(shares: DataFrame, releases: DataFrame) -> DataFrame:
    """Return each valid release with the share `merge_releases` gives just before and after it."""
    valid_releases = releases.filter(_is_valid_release()).distinct()
    stored_shares = shares.select(*SHARE_KEY, col("share").alias("stored_share"))
    release_window = Window.partitionBy(*SHARE_KEY).orderBy(
        "published_at", "release_id"
    )

    def get_effective_share(frame_end: int) -> Column:
        frame = release_window.rowsBetween(Window.unboundedPreceding, frame_end)
        latest_official, latest_provisional = (
            last(when(col("status") == status, col("share")), ignorenulls=True).over(
                frame
            )
            for status in (OFFICIAL, PROVISIONAL)
        )
        return coalesce(latest_official, "stored_share", latest_provisional)

    return valid_releases.join(stored_shares, list(SHARE_KEY), "left").select(
        "release_id",
        *SHARE_KEY,
        get_effective_share(frame_end=-1).alias("share_before"),
        get_effective_share(frame_end=Window.currentRow).alias("share_after"),
    )


def share_review_sheet(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    alphabet: str = BINARY_COLLATION,
) -> DataFrame:
    """Write a sheet of stored and newly released shares, pivoted by year, for pre-merge review.

    Each partner has one row per origin: 'stored', or the status of a release, valid or not. A cell
    shows a share only if all its entries agree. Conflicting entries are written to a separate table
    for manual resolution. Returns every cell with its count of distinct shares. Partners and
    unrecognised origins are sorted by code point, or by the locale in `alphabet`, such as 'nb'.
    """
    row_keys = ["agreement_partner", "origin"]
    cell_keys = [*SHARE_KEY, "origin"]
    stored_shares = read_table(spark, source, "imputed_shares").select(
        *SHARE_KEY, "share"
    )
    releases = read_table(spark, source, "share_releases").withColumnRenamed(
        "status", "origin"
    )
    entries = releases.unionByName(
        stored_shares.withColumn("origin", lit(STORED)), allowMissingColumns=True
    ).dropna(subset=["year", "share"])

    num_shares = count_distinct("share")
    origin_order = level_sort_keys(
        col("origin"), (STORED, OFFICIAL, PROVISIONAL), alphabet
    )
    row_order = dense_rank().over(
        Window.partitionBy("agreement_partner").orderBy(*origin_order)
    )
    cells = materialise(
        entries.groupBy(*cell_keys)
        .agg(
            num_shares.alias("value_count"),
            when(num_shares == 1, F.max("share")).alias("share"),
        )
        .withColumn("row_order", row_order)
    )
    years = sorted(cells.select(collect_set("year")).first()[0])

    wide_df = pivot_years(cells, [*row_keys, "row_order"], "share", years)
    partner_order = collation_sort_keys(col("agreement_partner"), alphabet)
    sheet = wide_df.orderBy(*partner_order, "row_order").drop("row_order")
    conflicting_cells = cells.filter("value_count > 1").select(*cell_keys)
    conflicting_entries = join_null_safe(
        entries.distinct(), conflicting_cells, cell_keys, "left_semi"
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/share_review"
    run_concurrently(
        spark,
        [
            lambda: write_table(sheet, f"{folder}/sheet"),
            lambda: write_table(conflicting_entries, f"{folder}/competing_entries"),
        ],
    )

    exploded_years = explode(lit(years).cast("array<int>"))
    grid = (
        cells.select(*row_keys, "row_order")
        .distinct()
        .withColumn("year", exploded_years)
    )
    dense_cells = join_null_safe(grid, cells.drop("row_order"), cell_keys, "left")
    return dense_cells.withColumn("value_count", or_zero("value_count"))


def _is_valid_release() -> Column:
    """Check for a partner, a year, a share in [0, 1] and a published status. Never null."""
    has_keys = isnotnull("agreement_partner") & isnotnull("year")
    has_valid_values = col("share").between(0, 1) & col("status").isin(
        OFFICIAL, PROVISIONAL
    )
    return coalesce(has_keys & has_valid_values, lit(False))
