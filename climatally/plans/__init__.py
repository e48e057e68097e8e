"""Batch job entry points.

Each job takes a SparkSession and usually a source: a folder of Parquet tables, or a mapping from
table names to DataFrames. It returns a DataFrame. Jobs that write output also take `out_dir`, which
defaults to a new folder under `spark.checkpoint.dir`.
"""

from climatally.plans.analysis.agencies import agency_finance_tables, agency_report_data
from climatally.plans.analysis.agreements import (
    agreement_year_matrix,
    agreement_year_panel,
    top_climate_agreements,
)
from climatally.plans.analysis.changes import climate_aid_change_breakdown
from climatally.plans.analysis.estimates import (
    approx_agreement_counts,
    approx_payment_quantiles,
)
from climatally.plans.analysis.fund import fund_portfolio_split, fund_share_by_investee
from climatally.plans.analysis.method import (
    aid_to_finance_bridge,
    gross_imputed_climate_finance,
    marker_weight_sensitivity,
    sector_marker_overlap,
)
from climatally.plans.analysis.multilateral import (
    imputed_by_body,
    provisional_imputed_aid,
)
from climatally.plans.analysis.partners import (
    partner_climate_share,
    partner_finance_by_channel,
)
from climatally.plans.analysis.recipients import (
    convention_climate_finance,
    income_group_allocation,
    recipient_key_figures,
    recipient_trend_forecast,
    recipient_type_totals,
    region_climate_rollup,
)
from climatally.plans.audit.ledger_rows import (
    ledger_quality_report,
    missing_amount_trace,
    repeated_entry_impact,
    scope_exclusion_waterfall,
)
from climatally.plans.audit.lists_and_shares import (
    agreement_list_audit,
    share_coverage_gaps,
)
from climatally.plans.audit.markers import (
    marker_audit_sample,
    marker_change_history,
    register_marker_conflicts,
)
from climatally.plans.audit.reconciliation import (
    check_delivery,
    delivered_table_checks,
    reconcile_ledgers,
)
from climatally.plans.audit.trail import delivered_cell_trail, fund_share_trail
from climatally.plans.intake.agreement_lists import land_agreement_lists
from climatally.plans.intake.export_files import build_from_exports
from climatally.plans.intake.exports import (
    clean_export_headings,
    ingest_ledger_export,
    quarantine_export_lines,
)
from climatally.plans.intake.guessed_types import (
    guess_export_types,
    land_csv,
    read_guessed_export,
)
from climatally.plans.intake.register import land_agreement_register
from climatally.plans.intake.shares import land_from_database, land_shares
from climatally.plans.ledger.open_data import publish_rounded_extract
from climatally.plans.ledger.summary import reusable_ledger_summary
from climatally.plans.ledger.weighting import eligible_ledger_views, weighted_ledger
from climatally.plans.register.lineage import (
    agreement_lineage,
    framework_climate_rollup,
)
from climatally.plans.register.marker_model import (
    predict_missing_markers,
    score_agreements,
    suspect_marker_review,
)
from climatally.plans.report.annex import partner_annex
from climatally.plans.report.jobs import (
    build_report_data,
    report_finance_series,
    report_from_delivery,
    report_key_figures,
    report_kind_series,
    report_share_of_all_aid,
    report_total_series,
    report_transposed_totals,
    report_type_amounts,
    report_type_pct_of_climate,
    report_type_pct_of_earmarked,
)
from climatally.plans.revisions.corrections import merge_ledger_corrections
from climatally.plans.revisions.editions import annual_update
from climatally.plans.revisions.impact import pending_revision_impact
from climatally.plans.revisions.share_releases import (
    restate_imputed_aid,
    share_revaluation_journal,
    share_review_sheet,
    upsert_share_releases,
)
from climatally.plans.revisions.yearly_totals import (
    climate_aid_vintages,
    refresh_changed_years,
)
from climatally.plans.tables.build import build_all_tables, resume_build
from climatally.plans.tables.intermediates import (
    fund_capitalisation_share,
    imputed_multilateral_detail,
)
from climatally.plans.tables.single_tables import (
    climate_finance,
    climate_finance_type_2levs,
    climate_finance_type_3levs,
    oda_climate,
    oda_climate_type_2levs,
    oda_climate_type_2levs_pst,
    oda_climate_type_3levs,
    oda_climate_type_3levs_pst,
)

__all__ = [
    "agency_finance_tables",
    "agency_report_data",
    "agreement_lineage",
    "agreement_list_audit",
    "agreement_year_matrix",
    "agreement_year_panel",
    "aid_to_finance_bridge",
    "annual_update",
    "approx_agreement_counts",
    "approx_payment_quantiles",
    "build_all_tables",
    "build_from_exports",
    "build_report_data",
    "check_delivery",
    "clean_export_headings",
    "climate_aid_change_breakdown",
    "climate_aid_vintages",
    "climate_finance",
    "climate_finance_type_2levs",
    "climate_finance_type_3levs",
    "convention_climate_finance",
    "delivered_cell_trail",
    "delivered_table_checks",
    "eligible_ledger_views",
    "framework_climate_rollup",
    "fund_capitalisation_share",
    "fund_portfolio_split",
    "fund_share_by_investee",
    "fund_share_trail",
    "gross_imputed_climate_finance",
    "guess_export_types",
    "imputed_by_body",
    "imputed_multilateral_detail",
    "income_group_allocation",
    "ingest_ledger_export",
    "land_agreement_lists",
    "land_agreement_register",
    "land_csv",
    "land_from_database",
    "land_shares",
    "ledger_quality_report",
    "marker_audit_sample",
    "marker_change_history",
    "marker_weight_sensitivity",
    "merge_ledger_corrections",
    "missing_amount_trace",
    "oda_climate",
    "oda_climate_type_2levs",
    "oda_climate_type_2levs_pst",
    "oda_climate_type_3levs",
    "oda_climate_type_3levs_pst",
    "partner_annex",
    "partner_climate_share",
    "partner_finance_by_channel",
    "pending_revision_impact",
    "predict_missing_markers",
    "provisional_imputed_aid",
    "publish_rounded_extract",
    "quarantine_export_lines",
    "read_guessed_export",
    "recipient_key_figures",
    "recipient_trend_forecast",
    "recipient_type_totals",
    "reconcile_ledgers",
    "refresh_changed_years",
    "region_climate_rollup",
    "register_marker_conflicts",
    "repeated_entry_impact",
    "report_finance_series",
    "report_from_delivery",
    "report_key_figures",
    "report_kind_series",
    "report_share_of_all_aid",
    "report_total_series",
    "report_transposed_totals",
    "report_type_amounts",
    "report_type_pct_of_climate",
    "report_type_pct_of_earmarked",
    "restate_imputed_aid",
    "resume_build",
    "reusable_ledger_summary",
    "scope_exclusion_waterfall",
    "score_agreements",
    "sector_marker_overlap",
    "share_coverage_gaps",
    "share_revaluation_journal",
    "share_review_sheet",
    "suspect_marker_review",
    "top_climate_agreements",
    "upsert_share_releases",
    "weighted_ledger",
]
