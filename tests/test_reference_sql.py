"""Queries compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from mailfold.plans import attempts, brands, campaigns, coverage, mail, signups, streams
from mailfold.plans import sql as sql_files
from mailfold.sources.tables import TABLES

from .compare import duck_rows, spark_rows

QUERIES = {
    "revenue_band_report": coverage.revenue_band_report,
    "revenue_band_summary": coverage.revenue_band_summary,
    "unknown_sender_summary": coverage.unknown_sender_summary,
    "classify_subjects": mail.classify_subjects,
    "promo_signals": mail.promo_signals,
    "gate_legitimate_brands": mail.gate_legitimate_brands,
    "gate_marketing": mail.gate_marketing,
    "asset_stats": brands.asset_stats,
    "expired_assets": brands.expired_assets,
    "activity_summary": attempts.activity_summary,
    "daily_signup_summary": attempts.daily_signup_summary,
    "industry_performance": attempts.industry_performance,
    "failure_analysis": attempts.failure_analysis,
    "recent_failures": attempts.recent_failures,
    "domain_tracking": attempts.domain_tracking,
    "brand_profile": brands.brand_profile,
    "top_sender_domains": brands.top_sender_domains,
    "first_seen_messages": brands.first_seen_messages,
    "recent_per_mailbox": brands.recent_per_mailbox,
    "ingest_health": brands.ingest_health,
    "effective_campaigns": campaigns.effective_campaigns,
    "normalize_brand_names": signups.normalize_brand_names,
    "derive_brand_names": brands.derive_brand_names,
    "sender_census": brands.sender_census,
    "asset_keys": brands.asset_keys,
    "brand_rollup": brands.brand_rollup,
    "uncovered_stores": coverage.uncovered_stores,
    "unknown_sender_domains": coverage.unknown_sender_domains,
    "category_shares": mail.category_shares,
    "domain_overlap": attempts.domain_overlap,
    "pending_analysis": brands.pending_analysis,
    "latest_email_per_domain": brands.latest_email_per_domain,
    "select_folders": brands.select_folders,
    "watchlist_hits": brands.watchlist_hits,
    "failure_reasons": attempts.failure_reasons,
    "classify_errors": attempts.classify_errors,
    "triage_failures": attempts.triage_failures,
    "run_progress": attempts.run_progress,
    "unprocessed_domains": attempts.unprocessed_domains,
    "brand_volume_distribution": brands.brand_volume_distribution,
    "mailbox_volume": brands.mailbox_volume,
    "register_signups": signups.register_signups,
    "gap_analysis": signups.gap_analysis,
    "gap_summary": signups.gap_summary,
    "match_domains_tiered": signups.match_domains_tiered,
    "domain_match_rates": signups.domain_match_rates,
    "score_marketing": mail.score_marketing,
    "categorize_emails": mail.categorize_emails,
    "flag_noise": mail.flag_noise,
    "confirmation_emails": mail.confirmation_emails,
    "resolve_brands": brands.resolve_brands,
    "normalize_domains": signups.normalize_domains,
    "activity_due": attempts.activity_due,
    "explode_content_blocks": campaigns.explode_content_blocks,
    "top_stores_by_sales": coverage.top_stores_by_sales,
    "extract_links": mail.extract_links,
    "email_link_stats": mail.email_link_stats,
    "content_links": mail.content_links,
    "confirmation_links": mail.confirmation_links,
    "classify_link_intent": mail.classify_link_intent,
    "extract_campaign_attributes": campaigns.extract_campaign_attributes,
    "build_campaign_mart": campaigns.build_campaign_mart,
    "campaign_stats": campaigns.campaign_stats,
    "campaign_facets": campaigns.campaign_facets,
    "campaign_page": campaigns.campaign_page,
    "campaign_detail": campaigns.campaign_detail,
    "present_campaigns": campaigns.present_campaigns,
    "compare_signups": signups.compare_signups,
    "comparison_summary": signups.comparison_summary,
    "load_attempt_logs": attempts.load_attempt_logs,
    "page_signals": attempts.page_signals,
    "refresh_signup_receipts": signups.refresh_signup_receipts,
    "failure_report": attempts.failure_report,
    "stream_attempt_progress": streams.stream_attempt_progress,
    "stream_signup_receipts": streams.stream_signup_receipts,
    "compare_tables": attempts.compare_tables,
    "quarantined_log_lines": attempts.quarantined_log_lines,
    "rejected_signups": signups.rejected_signups,
    "attempt_throughput": attempts.attempt_throughput,
    "sender_domain_history": brands.sender_domain_history,
    "attempts_snapshot": attempts.attempts_snapshot,
    "attempt_load_ledger": attempts.attempt_load_ledger,
    "store_funnel": coverage.store_funnel,
    "signup_mail_series": signups.signup_mail_series,
    "brand_benchmark": campaigns.brand_benchmark,
    "reconcile_screenshots": campaigns.reconcile_screenshots,
    "warehouse_campaign_search": campaigns.warehouse_campaign_search,
    "append_signups": signups.append_signups,
    "stream_attempt_throughput": streams.stream_attempt_throughput,
    "campaign_sends": brands.campaign_sends,
    "store_history": coverage.store_history,
    "attribute_unknown_senders": coverage.attribute_unknown_senders,
    "campaign_calendar": campaigns.campaign_calendar,
    "verify_signup_mail": signups.verify_signup_mail,
}


def duck_for(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_sessions_match_the_session_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = duck_rows(duck_for(base), sql_files.read("stream_attempt_progress"))
    assert spark_rows(attempts.attempt_sessions(spark, base)) == expected
