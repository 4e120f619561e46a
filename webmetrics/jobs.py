"""Catalogue of the jobs by name, each a function of ``(spark, folder)``.

``folder`` holds the landed tables as ``<name>.parquet``.  Run one job from
the command line with ``python -m webmetrics <job> <folder>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from webmetrics.plans import ads, analytics, coverage, cross, geo, inspection, keywords, links, quality, search, search_daily, traffic, visitors
from webmetrics.sources import csv_export
from webmetrics.streaming import hits as stream_hits
from webmetrics.streaming import search as stream_search

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "traffic_report": traffic.run_traffic_report,
    "traffic_flags": traffic.run_traffic_flags,
    "flags_to_int": traffic.run_flags_to_int,
    "fill_zeros": traffic.run_fill_zeros,
    "filter_google_organic": traffic.run_filter_google_organic,
    "filter_clauses": traffic.run_filter_clauses,
    "label_brand": traffic.run_label_brand,
    "label_category": traffic.run_label_category,
    "clean_product_name": traffic.run_clean_product_name,
    "landing_page_split": traffic.run_landing_page_split,
    "path_sections": traffic.run_path_sections,
    "source_medium_split": traffic.run_source_medium_split,
    "parse_date_hour": traffic.run_parse_date_hour,
    "country_iso3": traffic.run_country_iso3,
    "row_id": traffic.run_row_id,
    "top_by_revenue": traffic.run_top_by_revenue,
    "late_hit_share": traffic.run_late_hit_share,
    "join_on_dimensions": traffic.run_join_on_dimensions,
    "revenue_by_brand_month": traffic.run_revenue_by_brand_month,
    "new_vs_returning_by_channel": traffic.run_new_vs_returning_by_channel,
    "approx_users_by_landing_page": traffic.run_approx_users_by_landing_page,
    "analytics_report": traffic.run_analytics_report,
    "ingest_search_reports": search.run_ingest_search_reports,
    "scan_search": search.run_scan_search,
    "search_report": search.run_search_report,
    "position_bins": search.run_position_bins,
    "question_position_bands": search.run_question_position_bands,
    "report_slice": search.run_report_slice,
    "intent_flags": search.run_intent_flags,
    "flag_branded": search.run_flag_branded,
    "brand_share_by_site_month": search.run_brand_share_by_site_month,
    "approx_distinct_queries": search.run_approx_distinct_queries,
    "search_refetch_changes": search.run_search_refetch_changes,
    "join_search_analytics": cross.run_join_search_analytics,
    "scan_ga4": analytics.run_scan_ga4,
    "scan_ga3": analytics.run_scan_ga3,
    "response_summary": analytics.run_response_summary,
    "merge_metric_batches": analytics.run_merge_metric_batches,
    "snake_case_columns": analytics.run_snake_case_columns,
    "stamp_date_range": analytics.run_stamp_date_range,
    "parse_report_date": analytics.run_parse_report_date,
    "parse_year_week": analytics.run_parse_year_week,
    "scan_detect_type": analytics.run_scan_detect_type,
    "scan_csv_export": csv_export.run_scan_csv_export,
    "analytics_report_catalogue": analytics.run_analytics_report_catalogue,
    "ingest_analytics_reports": analytics.run_ingest_analytics_reports,
    "ingest_url_inspections": inspection.run_ingest_url_inspections,
    "url_parts": inspection.run_url_parts,
    "upsert_url_index_status": inspection.run_upsert_url_index_status,
    "index_coverage_by_site": inspection.run_index_coverage_by_site,
    "indexed_pages_without_clicks": inspection.run_indexed_pages_without_clicks,
    "clean_keywords": keywords.run_clean_keywords,
    "keyword_eligible": keywords.run_keyword_eligible,
    "scan_keyword_history": keywords.run_scan_keyword_history,
    "volume_trend_coef": keywords.run_volume_trend_coef,
    "union_markets": keywords.run_union_markets,
    "volume_lags": keywords.run_volume_lags,
    "volume_averages": keywords.run_volume_averages,
    "keyword_monthly_volume": keywords.run_keyword_monthly_volume,
    "keyword_variants": keywords.run_keyword_variants,
    "keyword_history_metrics": keywords.run_keyword_history_metrics,
    "keyword_history_monthly": keywords.run_keyword_history_monthly,
    "keyword_plan_metrics": keywords.run_keyword_plan_metrics,
    "keyword_plan_monthly": keywords.run_keyword_plan_monthly,
    "keyword_ideas_report": keywords.run_keyword_ideas_report,
    "keyword_forecast_report": keywords.run_keyword_forecast_report,
    "keyword_variant_families": keywords.run_keyword_variant_families,
    "keyword_demand_vs_search": keywords.run_keyword_demand_vs_search,
    "keyword_volume_forecast": keywords.run_keyword_volume_forecast,
    "ads_campaigns": ads.run_ads_campaigns,
    "ads_ad_groups": ads.run_ads_ad_groups,
    "ads_keyword_plans": ads.run_ads_keyword_plans,
    "ads_plan_ad_groups": ads.run_ads_plan_ad_groups,
    "ads_plan_keywords": ads.run_ads_plan_keywords,
    "ads_monthly_cpc": ads.run_ads_monthly_cpc,
    "ads_report": ads.run_ads_report,
    "geo_target_table": geo.run_geo_target_table,
    "sink_csv": geo.run_sink_csv,
    "resolve_locations": geo.run_resolve_locations,
    "resolve_seed_urls": geo.run_resolve_seed_urls,
    "date_coverage": coverage.run_date_coverage,
    "available_dates": coverage.run_available_dates,
    "hourly_traffic_report": traffic.run_hourly_traffic_report,
    "search_reports_by_dimensions": search_daily.run_search_reports_by_dimensions,
    "search_demand_by_category": search_daily.run_search_demand_by_category,
    "competing_pages": search_daily.run_competing_pages,
    "expected_search_clicks": search_daily.run_expected_search_clicks,
    "search_year_comparison": search_daily.run_search_year_comparison,
    "revenue_by_query": cross.run_revenue_by_query,
    "site_monthly_overview": cross.run_site_monthly_overview,
    "index_status_changes": inspection.run_index_status_changes,
    "internal_link_rank": links.run_internal_link_rank,
    "revenue_by_first_channel": visitors.run_revenue_by_first_channel,
    "visitor_retention": visitors.run_visitor_retention,
    "quarantine_bad_pages": quality.run_quarantine_bad_pages,
    "upsert_search_daily": search.run_upsert_search_daily,
    "stream_search_ingest": stream_search.run_stream_search_ingest,
    "stream_traffic_hits_dedupe": stream_hits.run_stream_traffic_hits_dedupe,
    "stream_hourly_traffic": stream_hits.run_stream_hourly_traffic,
}
