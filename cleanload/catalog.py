"""Every query of the library by name, each a function of ``(spark, root)``
where ``root`` holds the tables as ``<name>.parquet``."""

from __future__ import annotations

from .plans import assessment, cutover, entity, history, merges, migration, rebuild, repairs, reporting, runs, validation
from .streaming import checks, incremental, monitors, profiles

QUERIES = {
    "cleanse_customers": assessment.cleanse_customers,
    "cleanse_orders": assessment.cleanse_orders,
    "sql_cleanser_functions": assessment.sql_cleanser_functions,
    "primary_key_violations": assessment.primary_key_violations,
    "column_violations": assessment.column_violations,
    "foreign_key_violations": assessment.foreign_key_violations,
    "null_profile": assessment.null_profile,
    "blank_profile": assessment.blank_profile,
    "duplicate_customer_groups": assessment.duplicate_customer_groups,
    "invalid_emails": assessment.invalid_emails,
    "phone_formats": assessment.phone_formats,
    "phone_format_counts": assessment.phone_format_counts,
    "invalid_amounts": assessment.invalid_amounts,
    "invalid_order_dates": assessment.invalid_order_dates,
    "invalid_created_dates": assessment.invalid_created_dates,
    "doubtful_conversions": assessment.doubtful_conversions,
    "source_orphan_orders": assessment.source_orphan_orders,
    "status_distribution": assessment.status_distribution,
    "cleansing_impact": assessment.cleansing_impact,
    "date_text_formats": assessment.date_text_formats,
    "status_mapping": assessment.status_mapping,
    "target_null_profile": assessment.target_null_profile,
    "orphan_orders_by_customer": assessment.orphan_orders_by_customer,
    "legacy_assessment": assessment.legacy_assessment,
    "row_counts": assessment.row_counts,
    "missing_customers": validation.missing_customers,
    "missing_orders": validation.missing_orders,
    "target_orphan_orders": validation.target_orphan_orders,
    "lost_order_dates": validation.lost_order_dates,
    "lost_created_dates": validation.lost_created_dates,
    "lost_amounts": validation.lost_amounts,
    "lost_emails": validation.lost_emails,
    "lost_phones": validation.lost_phones,
    "target_integrity_audit": validation.target_integrity_audit,
    "customer_value_mismatches": validation.customer_value_mismatches,
    "order_value_mismatches": validation.order_value_mismatches,
    "cumulative_load_counts": validation.cumulative_load_counts,
    "validate_migration": validation.validate_migration,
    "validation_verdict": validation.validation_verdict,
    "validation_report": validation.validation_report,
    "load_run_history": runs.load_run_history,
    "reconcile_counts": validation.reconcile_counts,
    "customer_summary": reporting.customer_summary,
    "order_summary": reporting.order_summary,
    "legacy_customer_spend": reporting.legacy_customer_spend,
    "customers_without_orders": reporting.customers_without_orders,
    "duplicate_groups_with_spend": reporting.duplicate_groups_with_spend,
    "monthly_order_totals": reporting.monthly_order_totals,
    "state_order_totals": reporting.state_order_totals,
    "publish_reporting_views": reporting.publish_reporting_views,
    "migrate_customers": migration.migrate_customers,
    "migrate_customers_strict": migration.migrate_customers_strict,
    "migrate_orders": migration.migrate_orders,
    "migrate_customers_quarantine": migration.migrate_customers_quarantine,
    "migrate_orders_quarantine": migration.migrate_orders_quarantine,
    "rejected_customer_rows": migration.rejected_customer_rows,
    "rejected_order_rows": migration.rejected_order_rows,
    "source_row_outcomes": migration.source_row_outcomes,
    "load_audit_log": migration.load_audit_log,
    "run_migration": migration.run_migration,
    "resume_interrupted_migration": migration.resume_interrupted_migration,
    "quarantine_review": migration.quarantine_review,
    "rebuild_reporting_store": rebuild.rebuild_reporting_store,
    "legacy_cutover": cutover.legacy_cutover,
    "load_into_layout": cutover.load_into_layout,
    "apply_order_corrections": repairs.apply_order_corrections,
    "restore_lost_values": repairs.restore_lost_values,
    "customer_history": history.customer_history,
    "customer_merge_proposals": merges.customer_merge_proposals,
    "apply_customer_merges": merges.apply_customer_merges,
    "feed_backlog_by_customer": incremental.feed_backlog_by_customer,
    "delivery_profile_history": profiles.delivery_profile_history,
    "validate_feed_loads": checks.validate_feed_loads,
    "incremental_customer_migration": incremental.incremental_customer_migration,
    "incremental_order_migration": incremental.incremental_order_migration,
    "feed_redelivery_dedup": monitors.feed_redelivery_dedup,
    "feed_order_corrections": monitors.feed_order_corrections,
    "feed_quality_by_hour": monitors.feed_quality_by_hour,
    "late_order_arrivals": monitors.late_order_arrivals,
    "orders_waiting_for_customer": monitors.orders_waiting_for_customer,
    "running_customer_totals": monitors.running_customer_totals,
    "approx_distinct_profile": assessment.approx_distinct_profile,
    "approx_amount_quantiles": assessment.approx_amount_quantiles,
    "approx_top_customers": assessment.approx_top_customers,
    "layout_reporting_orders": reporting.layout_reporting_orders,
    "duplicate_customer_clusters": entity.duplicate_customer_clusters,
    "near_duplicate_customers": entity.near_duplicate_customers,
    "duplicate_match_model": entity.duplicate_match_model,
    "duplicate_match_agreement": entity.duplicate_match_agreement,
}
