"""DuckDB statements of what some reports return, written independently of the Spark
code and used to test it. Each file in ``operators/sql`` holds one query body; reports
built on cleaned transactions or on other reports get those as common table expressions.
Tables are read under their raw names (transactions, products, clickstream, ...)."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"

# query -> what it reads as CTEs: "clean" (cleaned transactions), "products" (the
# conformed catalog) or another report
DEPENDS = {
    "daily_kpis": ["clean"],
    "customer_metrics": ["clean"],
    "customer_segments": ["clean", "customer_metrics"],
    "customer_ltv": ["clean", "customer_metrics", "customer_segments"],
    "top_products": ["clean"],
    "etl_row_counts": ["clean"],
    "funnel_counts": [],
    "storage_usage": [],
    "route_files": [],
    "late_arrivals": [],
    "conform_products": ["products"],
    "gross_daily_kpis": ["clean"],
    "daily_revenue": ["clean"],
    "volume_trend": ["clean"],
    "top_customers": ["clean"],
    "ltv_tiers": ["clean"],
    "profile_transactions": ["clean"],
    "quarantine_rows": [],
    "top_product_names": ["clean"],
    "revenue_by_category": ["clean", "products"],
    "return_rates": ["clean", "products"],
    "top_products_by_category": ["clean", "products"],
    "enrich_products": ["clean", "products"],
    "category_summary": ["products"],
    "profile_products": ["products"],
    "conversion_funnel": ["funnel_counts"],
    "event_funnel_daily": ["funnel_counts"],
    "event_funnel_total": [],
    "session_funnel_month": [],
    "session_metrics": [],
    "clickstream_rollup": [],
    "profile_clickstream": [],
    "mask_pii": [],
    "conform_reviews": [],
    "profile_reviews": [],
    "top_rated_products": [],
    "co_purchases": ["clean"],
    "sessionize": [],
    "check_range": [],
    "check_references": ["clean"],
    "check_business_rules": ["clean"],
    "quality_trends": [],
    "quality_suite": ["clean", "products"],
    "file_manifest": [],
    "retention_plan": [],
    "flag_large_files": [],
    "check_file_format": [],
    "check_file_encoding": [],
    "find_duplicate_files": [],
    "transaction_etl": ["clean"],
    "conform_clickstream": [],
    "export_csv": ["clean"],
    "export_jsonl": [],
    "scan_table": ["clean"],
    "reprocess_date": ["clean"],
    "refresh_partitions": ["clean"],
    "stream_funnel": [],
    "merge_master": ["clean", "products"],
    "product_performance": ["clean", "products"],
    "revenue_trend": ["clean"],
    "detect_anomalies": ["clean"],
    "current_kpis": ["clean"],
    "schema_drift": [],
    "status_distribution": ["clean"],
    "revenue_summary": ["clean"],
    "customer_cohorts": ["clean"],
    "customer_churn": ["clean"],
    "price_history": ["clean"],
    "attribute_orders": ["clean"],
    "revenue_restatements": ["clean"],
    "recover_rows": ["clean"],
    "search_conversion": [],
    "cart_abandonment": [],
    "review_terms": ["products"],
    "recommend_products": ["clean", "co_purchases"],
    "quality_summary": ["clean", "products", "quality_suite_rows"],
}

# Reports read under another CTE name than their own file.
ALIASES = {"quality_suite_rows": "quality_suite"}

# Statements that leave out a free-text column of the query (its derived id); tests
# compare the other columns, and they are not offered as whole-result statements.
PARTIAL = {"sessionize": ("derived_session_id",), "quality_suite": ("reason",)}


def _read(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def query(name: str) -> str:
    ctes = []
    for dep in DEPENDS[name]:
        if dep == "clean":
            ctes.append(_read("clean_transactions"))
        elif dep == "products":
            ctes.append(f"conformed_products AS (\n{_read('conformed_products')}\n)")
        else:
            body = _read(ALIASES.get(dep, dep))
            if body.upper().startswith("WITH "):
                # a report with CTEs of its own becomes a subquery
                body = f"SELECT * FROM ({body})"
            ctes.append(f"{dep} AS (\n{body}\n)")
    body = _read(name)
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        # the report's own CTEs follow the shared ones in a single WITH clause
        return f"WITH {',\n'.join(ctes)},\n{body[5:]}"
    return f"WITH {',\n'.join(ctes)}\n{body}"


def all_queries() -> dict[str, str]:
    return {name: query(name) for name in DEPENDS if name not in PARTIAL}
