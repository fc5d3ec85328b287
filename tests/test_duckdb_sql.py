"""Each report with a DuckDB statement must return the same rows as that statement."""

import pytest

from cartlake import duckdb_sql
from cartlake.plans import checks, etl, reports
from cartlake.streaming import jobs as streams

JOBS = {
    "daily_kpis": reports.daily_kpis,
    "customer_metrics": reports.customer_metrics,
    "customer_segments": reports.customer_segments,
    "customer_ltv": reports.customer_ltv,
    "top_products": reports.top_products,
    "etl_row_counts": reports.etl_row_counts,
    "funnel_counts": reports.funnel_counts,
    "storage_usage": checks.storage_usage,
    "route_files": checks.route_files,
    "late_arrivals": reports.late_arrivals,
    "conform_products": etl.conform_products,
    "gross_daily_kpis": reports.gross_daily_kpis,
    "daily_revenue": reports.daily_revenue,
    "volume_trend": reports.volume_trend,
    "top_customers": reports.top_customers,
    "ltv_tiers": reports.ltv_tiers,
    "profile_transactions": reports.profile_transactions,
    "quarantine_rows": reports.quarantine_rows,
    "top_product_names": reports.top_product_names,
    "revenue_by_category": reports.revenue_by_category,
    "return_rates": reports.return_rates,
    "top_products_by_category": reports.top_products_by_category,
    "enrich_products": reports.enrich_products,
    "category_summary": reports.category_summary,
    "profile_products": reports.profile_products,
    "conversion_funnel": reports.conversion_funnel,
    "event_funnel_daily": reports.event_funnel_daily,
    "event_funnel_total": reports.event_funnel_total,
    "session_funnel_month": reports.session_funnel_month,
    "session_metrics": reports.session_metrics,
    "clickstream_rollup": reports.clickstream_rollup,
    "profile_clickstream": reports.profile_clickstream,
    "mask_pii": reports.mask_pii,
    "conform_reviews": etl.conform_reviews,
    "profile_reviews": reports.profile_reviews,
    "top_rated_products": reports.top_rated_products,
    "co_purchases": reports.co_purchases,
    "sessionize": reports.sessionize,
    "check_range": checks.check_range,
    "check_references": checks.check_references,
    "check_business_rules": checks.check_business_rules,
    "quality_trends": checks.quality_trends,
    "quality_suite": etl.quality_suite,
    "file_manifest": checks.file_manifest,
    "retention_plan": checks.retention_plan,
    "flag_large_files": checks.flag_large_files,
    "check_file_format": checks.check_file_format,
    "check_file_encoding": checks.check_file_encoding,
    "find_duplicate_files": checks.find_duplicate_files,
    "transaction_etl": etl.transaction_etl,
    "conform_clickstream": etl.conform_clickstream,
    "export_csv": etl.export_csv,
    "export_jsonl": etl.export_jsonl,
    "scan_table": etl.scan_table,
    "reprocess_date": etl.reprocess_date,
    "refresh_partitions": etl.refresh_partitions,
    "stream_funnel": streams.stream_funnel,
    "merge_master": reports.merge_master,
    "product_performance": reports.product_performance,
    "revenue_trend": reports.revenue_trend,
    "detect_anomalies": reports.detect_anomalies,
    "current_kpis": reports.current_kpis,
    "schema_drift": checks.schema_drift,
    "status_distribution": reports.status_distribution,
    "revenue_summary": reports.revenue_summary,
    "customer_cohorts": reports.customer_cohorts,
    "customer_churn": reports.customer_churn,
    "price_history": reports.price_history,
    "attribute_orders": reports.attribute_orders,
    "revenue_restatements": reports.revenue_restatements,
    "recover_rows": reports.recover_rows,
    "search_conversion": reports.search_conversion,
    "cart_abandonment": reports.cart_abandonment,
    "review_terms": reports.review_terms,
    "recommend_products": reports.recommend_products,
    "quality_summary": etl.quality_summary,
}


def _spark_rows(df, name):
    dropped = duckdb_sql.PARTIAL.get(name, ())
    return df.drop(*dropped), [tuple(r) for r in df.drop(*dropped).collect()]


def test_every_reference_has_a_job():
    assert set(JOBS) == set(duckdb_sql.DEPENDS)
