"""Every query with a SQL statement of its result matches DuckDB on the test tables."""

from __future__ import annotations

import os

import pytest

from rowmill.plans import access, corpus, jobs, orders, patterns, phrases, traffic, usage
from tests.conftest import assert_same_rows, duck, odd_dir, table_dir

CASES = [
    (traffic.traffic_parse, traffic.TRAFFIC_PARSE_SQL),
    (traffic.traffic_quarantine, traffic.TRAFFIC_QUARANTINE_SQL),
    (traffic.traffic_field_profile, traffic.TRAFFIC_FIELD_PROFILE_SQL),
    (traffic.traffic_totals, traffic.PHONE_TOTALS_SQL),
    (traffic.traffic_totals_by_prefix, traffic.PHONE_TOTALS_BY_PREFIX_SQL),
    (traffic.phone_prefix_buckets, traffic.PHONE_BUCKETS_SQL),
    (traffic.traffic_sorted_records, traffic.SORTED_RECORDS_SQL),
    (traffic.traffic_totals_ranked, traffic.RANKED_TOTALS_SQL),
    (traffic.top_phones_by_traffic, traffic.TOP_PHONES_SQL),
    (traffic.prefix_bucket_summary, traffic.PREFIX_BUCKET_SUMMARY_SQL),
    (traffic.traffic_by_status, traffic.TRAFFIC_BY_STATUS_SQL),
    (traffic.host_traffic_totals, traffic.HOST_TOTALS_SQL),
    (traffic.traffic_hourly_totals, traffic.HOURLY_TOTALS_SQL),
    (traffic.phone_activity_span, traffic.ACTIVITY_SPAN_SQL),
    (traffic.traffic_dedup, traffic.LINE_COPIES_SQL),
    (traffic.traffic_duplicate_report, traffic.DUPLICATE_REPORT_SQL),
    (traffic.late_traffic_report, traffic.LATE_REPORT_SQL),
    (traffic.traffic_reject_summary, traffic.REJECT_SUMMARY_SQL),
    (traffic.phone_daily_totals, traffic.DAILY_TOTALS_SQL),
    (orders.order_parse, orders.ORDER_PARSE_SQL),
    (orders.order_quarantine, orders.ORDER_QUARANTINE_SQL),
    (orders.product_current, orders.PRODUCT_CURRENT_SQL),
    (orders.product_renames, orders.PRODUCT_RENAMES_SQL),
    (orders.split_sources, orders.SOURCE_SPLIT_SQL),
    (orders.order_enrich_shuffle, orders.ENRICHED_ORDERS_SQL),
    (orders.order_enrich_broadcast, orders.ENRICHED_ORDERS_SQL),
    (orders.hot_key_order_enrich, orders.ENRICHED_ORDERS_SQL),
    (orders.order_amount_by_product, orders.AMOUNT_BY_PRODUCT_SQL),
    (orders.order_misses, orders.ORDER_MISSES_SQL),
    (orders.unused_products, orders.UNUSED_PRODUCTS_SQL),
    (orders.order_amount_by_day, orders.AMOUNT_BY_DAY_SQL),
    (corpus.corpus_line_tokens, corpus.LINE_TOKENS_SQL),
    (corpus.corpus_word_count, corpus.WORD_COUNT_SQL),
    (corpus.word_count_per_file, corpus.WORD_COUNT_PER_FILE_SQL),
    (corpus.word_document_frequency, corpus.DOCUMENT_FREQUENCY_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (corpus.corpus_summary, corpus.CORPUS_SUMMARY_SQL),
    (access.routed_lines, access.ROUTED_LINES_SQL),
    (access.cleaned_lines, access.CLEANED_LINES_SQL),
    (access.log_clean_rejects, access.CLEAN_REJECTS_SQL),
    (access.log_clean_then_route, access.CLEAN_THEN_ROUTE_SQL),
    (access.access_route_counts, access.ROUTE_COUNTS_SQL),
    (access.access_field_profile, access.FIELD_PROFILE_SQL),
    (access.access_daily_route_counts, access.DAILY_ROUTE_COUNTS_SQL),
    (corpus.file_keywords, corpus.FILE_KEYWORDS_SQL),
    (usage.phone_top_hosts, usage.TOP_HOSTS_SQL),
    (usage.traffic_sessions_job, usage.SESSIONS_SQL),
    (usage.traffic_quota_job, usage.QUOTA_SQL),
    (jobs.traffic_quarantine_job, traffic.TRAFFIC_QUARANTINE_SQL),
    (jobs.order_quarantine_job, orders.ORDER_QUARANTINE_SQL),
    (patterns.access_templates, patterns.TEMPLATES_SQL),
    (patterns.hosts_in_access_lines, patterns.HOSTS_IN_LINES_SQL),
    (phrases.phrase_search, phrases.PHRASE_PLACES_SQL),
]


def _folders():
    return ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    path = odd_dir() if folder == "odd" else table_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    assert_same_rows(query(spark, path), duck(path), sql)
